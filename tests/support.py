"""Test helpers for building input tables, computing expected rows and comparing results."""

import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from repocatalog import queries
from repocatalog.sources import tables
from tests.model import catalog, harvest, items, networks
from tests.model.dataset import Dataset

INPUT_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.Table)
]

QUERIES = queries.all_queries()
PLAIN_SQL = queries.plain_sql()
MODELS = {
    name: function
    for module in (catalog, harvest, items, networks)
    for name, function in vars(module).items()
    if name in QUERIES
}
EXACT_QUERIES = sorted(PLAIN_SQL.keys() | MODELS.keys())


START_TIME = datetime(2026, 9, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table, rows):
    """Build an Arrow table from tuples or dictionaries, filling omitted columns with nulls."""
    table = tables.Table("rows", table) if isinstance(table, str) else table
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_data_dir(data_dir, rows_by_table):
    """Write all input tables to `data_dir` as Parquet; unspecified tables are empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, tables.table_path(data_dir, table))
    return str(data_dir)


def evaluate_expression(spark, expression, values, dtype="string"):
    """Evaluate a SQL expression over the `value` column and return the results in input order."""
    df = make_df(spark, f"at int, value {dtype}", enumerate(values)).repartition(2)
    results = collect_records(df.selectExpr("at", f"{expression} AS result"))
    return [row["result"] for row in sorted(results, key=lambda row: row["at"])]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def item_url(item_id):
    return f"https://repo.test/handle/99901/{item_id}"


def make_capture(page_id, url, html, hours=0):
    url = item_url(url) if isinstance(url, int) else url
    return page_id, url, START_TIME + timedelta(hours=hours), html


def make_item_page(*fields, trail=()):
    """Build item page HTML with a meta tag for each `label=value` field."""
    tags = (
        '<meta name="{}" content="{}">'.format(*field.split("=", 1)) for field in fields
    )
    breadcrumbs = "".join(f"<a>{label}</a>" for label in trail)
    return f'<html><head>{"".join(tags)}</head><body><span class="trail">{breadcrumbs}</span>'


def make_result_row(item_id, date="5.6.2019", title="A title", authors="Anna Berg"):
    link = f'<a href="/handle/99901/{item_id}">{title}</a>'
    return f"<tr><td>{date}</td><td>{link}</td><td>{authors}</td></tr>"


def make_result_page(*rows, next_url=None):
    rows = (row if isinstance(row, str) else make_result_row(row) for row in rows)
    next_link = "" if next_url is None else f'<a href="{next_url}">Næsta</a>'
    return f"<table>{''.join(rows)}</table>{next_link}"


def expected_rows(query_name, data_dir):
    """Compute a query's expected rows from its SQL in DuckDB, falling back to the Python model."""
    if query_name not in PLAIN_SQL:
        return list(MODELS[query_name](Dataset(data_dir)))
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = tables.table_path(data_dir, table)
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
        result = connection.sql(PLAIN_SQL[query_name])
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    df = df.select(*columns) if columns else df
    return _to_sorted_tuples(collect_records(df), df.columns)


def assert_same_rows(df, expected_records):
    """Assert that `df` has exactly the expected rows, in any order, with a tolerance for floats."""
    actual = collect_sorted_rows(df)
    expected = _to_sorted_tuples(expected_records, df.columns)
    for got, want in zip(actual, expected):
        assert all(map(_values_match, got, want)), f"{df.columns}\n{got}\n{want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_sorted_tuples(records, columns):
    rows = [tuple(_to_utc(record[column]) for column in columns) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(want) and got == want
