"""The stored catalog: six core tables, two views, and tables of rejected or missing records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repocatalog.operators.views import metadata_view, thesis_view
from repocatalog.runtime.session import run_concurrently
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.store import Snapshot, open_store
from repocatalog.sources.tables import (
    CATALOG_TABLES,
    RECORD_TABLES,
    SEARCHES,
    THESIS,
    Table,
    table_path,
)

# Searches with neither a URL nor a location.
REJECTED_SEARCHES = Table("rejected_searches", SEARCHES.schema)
# Listing rows whose link contains no item ID.
REJECTED_LISTINGS = Table(
    "rejected_listings",
    "page_id bigint, row_pos int, date_text string, title string, authors string, item_url string",
)
# Items whose page was missing during a load. Rows are removed once a later load finds the page.
MISSING_PAGES = Table(
    "missing_pages", "thesis_id bigint, item_url string", key="thesis_id"
)


def open_catalog(spark: SparkSession, catalog_dir: str) -> Snapshot:
    """Open the catalog, creating missing tables as empty and leaving existing ones unchanged."""
    txn = open_store(spark, catalog_dir).begin()
    for table in CATALOG_TABLES:
        txn.create(table)
    return txn.commit()


def copy_into_catalog(
    catalog: Snapshot, dfs_by_table: Mapping[Table, DataFrame]
) -> Snapshot:
    """Append each DataFrame to its table as is, in a single transaction."""
    txn = catalog.begin()
    run_concurrently(
        catalog.spark, *(partial(txn.append, *entry) for entry in dfs_by_table.items())
    )
    return txn.commit()


def adopt_into_catalog(catalog: Snapshot, data_dir: str, *tables: Table) -> Snapshot:
    """Register external tables from `data_dir` without copying or ever modifying their files."""
    txn = catalog.begin()
    for table in tables:
        txn.adopt(table, table_path(data_dir, table))
    return txn.commit()


def export_catalog(catalog: Snapshot, data_dir: str) -> None:
    """Export the six core tables as plain Parquet. They must not already exist in `data_dir`."""
    write_jobs = (
        partial(catalog.read(table).write.parquet, table_path(data_dir, table))
        for table in CATALOG_TABLES
    )
    run_concurrently(catalog.spark, *write_jobs)


def build_wide_view(catalog: Snapshot) -> DataFrame:
    """Build `v_thesis_metadata`: each record with its authors, advisors and keywords."""
    return metadata_view(*map(catalog.read, RECORD_TABLES))


def register_catalog(catalog: Snapshot, site: Site = DEFAULT_SITE) -> list[str]:
    """Register the tables and both views as temporary views, and return their names."""
    relations = {table.name: catalog.read(table) for table in catalog.tables}
    relations["v_thesis"] = thesis_view(relations[THESIS.name], site)
    relations["v_thesis_metadata"] = metadata_view(
        *(relations[t.name] for t in RECORD_TABLES)
    )
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)
