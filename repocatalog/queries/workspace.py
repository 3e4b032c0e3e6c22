"""Working copies of a data folder's catalog and page cache, and helpers to flag changed rows."""

from pyspark.sql import DataFrame, SparkSession

from repocatalog.runtime.scratch import new_scratch_folder
from repocatalog.sources.catalog import adopt_into_catalog, open_catalog
from repocatalog.sources.page_cache import adopt_files
from repocatalog.sources.page_files import write_page_files
from repocatalog.sources.store import Snapshot
from repocatalog.sources.tables import CACHED_PAGES, Table, read_table, table_path


def create_working_catalog(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Snapshot:
    """Create a catalog seeded with the given tables from the data folder."""
    return adopt_into_catalog(
        open_catalog(spark, new_scratch_folder(spark, "catalog")), data_dir, *tables
    )


def create_working_cache(spark: SparkSession, data_dir: str) -> str:
    """Create a page cache seeded with the data folder's `cached_pages` and return its folder."""
    source_path = table_path(data_dir, CACHED_PAGES)
    return adopt_files(
        spark, new_scratch_folder(spark, "page-cache"), source_path
    ).folder


def export_cache_as_files(spark: SparkSession, data_dir: str) -> str:
    """Export `cached_pages` to a new folder, one file per row, and return that folder."""
    folder = new_scratch_folder(spark, "page-files")
    write_page_files(read_table(spark, data_dir, CACHED_PAGES), folder)
    return folder


def read_with_new_flag(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Read a table that was append-only between two snapshots, flagging added rows as `is_new`."""
    existing = before.read(table).selectExpr("*", "false AS is_new")
    return existing.union(after.read_added(table, before).selectExpr("*", "true"))


def with_membership_flag(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Flag whether each row's key is in `keys`, which must be a column of distinct values."""
    flagged = df.join(
        keys.selectExpr("*", f"true AS {flag_column}"), keys.columns, "left"
    )
    return flagged.fillna(False, flag_column)
