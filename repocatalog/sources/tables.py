"""Schemas of the input and catalog tables, and helpers to read them from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage options.

    `key` is the column used for upserts and deletes. `lookup` is a `bigint` or `string` column
    used for random point lookups. `file_rows` is the target number of rows per file.
    """

    name: str
    schema: str
    key: str | None = None
    lookup: str | None = None
    file_rows: int = 1_000_000

    @property
    def order(self) -> str | None:
        """The column used to sort files and prune reads."""
        return self.lookup or self.key

    @property
    def has_pages(self) -> bool:
        """Whether rows contain HTML, making them large enough to justify scanning keys first."""
        return "html" in self.columns

    @property
    def column_types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)


PAGES_PER_FILE = 10_000

_CAPTURE_LOG_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"

COLLECTIONS = Table("collections", "name string, location string")
SEARCHES = Table(
    "searches",
    "search_id bigint, location string, year int, rpp int, url string, paginate boolean",
)
LOAD_REQUESTS = Table("load_requests", "request_id bigint, ids string, urls string")
LISTING_PAGES = Table("listing_pages", _CAPTURE_LOG_SCHEMA)
ITEM_PAGES = Table("item_pages", _CAPTURE_LOG_SCHEMA)
CACHED_PAGES = Table(
    "cached_pages",
    "file_name string, html string",
    lookup="file_name",
    file_rows=PAGES_PER_FILE,
)

# The text columns of a metadata record.
RECORD_FIELDS = (
    "title_is",
    "title_en",
    "abstract_is",
    "abstract_en",
    "degree_level",
    "thesis_type",
    "sponsor",
    "note",
    "related_url",
    "raw_keywords",
    "pdf_url",
    "institution",
    "school",
    "university",
    "faculty",
    "study_category",
    "thesis_type_label",
)

THESIS = Table(
    "thesis", "id bigint, date_accepted date, title string, authors string", key="id"
)
THESIS_METADATA = Table(
    "thesis_metadata",
    ", ".join(["thesis_id bigint", *(f"{field} string" for field in RECORD_FIELDS)]),
    key="thesis_id",
    file_rows=200_000,
)
PEOPLE = Table(
    "people", "id bigint, name string, year_born int, year_died int", lookup="name"
)
THESIS_PEOPLE = Table(
    "thesis_people",
    "thesis_id bigint, person_id bigint, role string, sort_order int",
    key="thesis_id",
)
KEYWORDS = Table(
    "keywords", "id bigint, keyword string, keyword_norm string", lookup="keyword_norm"
)
THESIS_KEYWORDS = Table(
    "thesis_keywords",
    "thesis_id bigint, keyword_id bigint, sort_order int",
    key="thesis_id",
)

# The tables written when loading an item page, and the full set of catalog tables.
RECORD_TABLES = (THESIS_METADATA, PEOPLE, THESIS_PEOPLE, KEYWORDS, THESIS_KEYWORDS)
CATALOG_TABLES = (THESIS, *RECORD_TABLES)


@dataclass(frozen=True)
class Dimension:
    """A dimension table (`entries`), its natural key (`identity`) and bridge table (`links`)."""

    entries: Table
    identity: tuple[str, ...]
    links: Table
    reference: str


DIMENSIONS = (
    Dimension(PEOPLE, ("name", "year_born"), THESIS_PEOPLE, "person_id"),
    Dimension(KEYWORDS, ("keyword_norm",), THESIS_KEYWORDS, "keyword_id"),
)


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under `data_dir`, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table from `data_dir` as a streaming file source."""
    # File streams accept a directory or a glob but not a single file; a glob covers both layouts.
    pattern = table_path(data_dir, table).removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
