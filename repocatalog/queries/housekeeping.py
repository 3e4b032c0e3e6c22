"""Maintenance queries for a stored catalog: repair, in-place reporting and publishing."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from repocatalog.functions.sql import alias_expressions, quote
from repocatalog.operators.ordering import with_row_number
from repocatalog.plans import load, publishing, repair, reports
from repocatalog.queries.workspace import create_working_cache, create_working_catalog
from repocatalog.runtime.scratch import new_scratch_folder
from repocatalog.runtime.session import run_concurrently
from repocatalog.sources.tables import CATALOG_TABLES, ITEM_PAGES, read_table

# Each report is sorted by its columns from left to right, nulls last.
STANDARD_REPORTS = (
    "counts_per_year",
    "metadata_coverage",
    "missing_metadata",
    "completeness_flags",
    "degree_trend",
)


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair audit findings and return the action taken for each table and id."""
    catalog = create_working_catalog(spark, data_dir, *CATALOG_TABLES)
    captures = read_table(spark, data_dir, ITEM_PAGES)
    return repair.repair_catalog(
        captures, catalog.folder, create_working_cache(spark, data_dir)
    ).actions


def run_catalog_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending items, run the standard reports and return their rows as text."""
    folder = create_working_catalog(spark, data_dir, *CATALOG_TABLES).folder
    captures = read_table(spark, data_dir, ITEM_PAGES)
    load.load_pending_items(captures, folder, create_working_cache(spark, data_dir))
    results = reports.run_reports(spark, folder, STANDARD_REPORTS)
    formatted = run_concurrently(
        spark, *(partial(_format_report_as_text, *result) for result in results.items())
    )
    return reduce(DataFrame.union, formatted)


def publish_thesis_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded theses as CSV files partitioned by year, and read the records back."""
    catalog = create_working_catalog(spark, data_dir, *CATALOG_TABLES)
    output_folder = new_scratch_folder(spark, "dataset")
    publishing.publish_dataset(spark, catalog.folder, output_folder)
    return publishing.read_dataset(spark, output_folder)


def _format_report_as_text(name: str, report: DataFrame) -> DataFrame:
    numbered = with_row_number(report, *map(asc_nulls_last, report.columns))
    cells_expr = f"array({', '.join(f'string({column})' for column in report.columns)})"
    return numbered.selectExpr(
        *alias_expressions(report=quote(name), row_no="row_no - 1", cells=cells_expr)
    )
