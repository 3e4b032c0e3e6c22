"""Queries that load item pages into the catalog (second pass) or run the end-to-end pipeline."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from repocatalog.functions.sql import array_of, quote
from repocatalog.operators.captures import earliest_per_key
from repocatalog.operators.prefilter import Keys
from repocatalog.operators.records import parse_item_records
from repocatalog.operators.views import with_link_counts
from repocatalog.plans import load, refresh
from repocatalog.queries.workspace import (
    export_cache_as_files,
    with_membership_flag,
    read_with_new_flag,
    create_working_cache,
    create_working_catalog,
)
from repocatalog.runtime.scratch import checkpoint, new_scratch_folder
from repocatalog.sources.catalog import (
    copy_into_catalog,
    open_catalog,
    register_catalog,
    build_wide_view,
)
from repocatalog.sources.page_files import read_page_files
from repocatalog.sources.store import Change, Snapshot
from repocatalog.sources.tables import (
    CATALOG_TABLES,
    COLLECTIONS,
    ITEM_PAGES,
    KEYWORDS,
    LISTING_PAGES,
    LOAD_REQUESTS,
    PEOPLE,
    RECORD_TABLES,
    THESIS,
    THESIS_KEYWORDS,
    THESIS_METADATA,
    THESIS_PEOPLE,
    read_table,
    read_tables,
)


def create_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six tables into a new catalog and return each SQL relation's row count and columns.

    The catalog is reopened before it is read, which reruns its creation as any later job would.
    """
    folder = new_scratch_folder(spark, "catalog")
    tables = {table: read_table(spark, data_dir, table) for table in CATALOG_TABLES}
    copy_into_catalog(open_catalog(spark, folder), tables)
    summary_queries = (f"""SELECT {quote(name)} AS relation, count(*) AS n_rows,
                   {array_of(spark.table(name).columns)} AS column_names
            FROM {name}""" for name in register_catalog(open_catalog(spark, folder)))
    return spark.sql(" UNION ALL ".join(summary_queries))


def load_pending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed thesis without metadata and return the metadata with new rows flagged."""
    before = create_working_catalog(spark, data_dir, *CATALOG_TABLES)
    captures = read_table(spark, data_dir, ITEM_PAGES)
    report = load.load_pending_items(
        captures, before.folder, create_working_cache(spark, data_dir)
    )
    return with_membership_flag(
        report.catalog.read(THESIS_METADATA), report.loaded, "is_new"
    )


def reload_requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the requested items and return the wide view with reloaded rows flagged."""
    before = create_working_catalog(spark, data_dir, *RECORD_TABLES)
    requests, captures = read_tables(spark, data_dir, LOAD_REQUESTS, ITEM_PAGES)
    report = load.reload_items(
        requests, captures, before.folder, create_working_cache(spark, data_dir)
    )
    return with_membership_flag(
        build_wide_view(report.catalog), report.loaded, "reloaded"
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a load of pending items between writes, then restart it.

    The first run populates the cache and writes the metadata, but no links. The runs share no state
    except the two folders. Return each listed thesis with its status and final link counts.
    """
    before = create_working_catalog(spark, data_dir, *CATALOG_TABLES)
    load_args = (
        read_table(spark, data_dir, ITEM_PAGES),
        before.folder,
        create_working_cache(spark, data_dir),
    )
    with load.prepare_pending_load(*load_args) as interrupted_load:
        interrupted_load.write("cache", "metadata")
    if open_catalog(spark, before.folder) != before:
        raise RuntimeError("Readers can see the writes of an unfinished load.")
    after = load.load_pending_items(*load_args).catalog

    items = after.read(THESIS).filter("id IS NOT NULL").selectExpr("id AS thesis_id")
    items = with_membership_flag(
        items, before.read(THESIS_METADATA).select("thesis_id"), "was_loaded"
    )
    items = with_membership_flag(
        items, after.read(THESIS_METADATA).select("thesis_id"), "is_loaded"
    )
    status_expr = "CASE WHEN was_loaded THEN 'stored' WHEN is_loaded THEN 'loaded' ELSE 'missing' END"
    statuses = items.selectExpr("thesis_id", f"{status_expr} AS status")
    return with_link_counts(
        statuses, after.read(THESIS_PEOPLE), after.read(THESIS_KEYWORDS)
    )


def rebuild_catalog_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cache as files, load them into an empty catalog and return its wide view."""
    pages = read_page_files(spark, export_cache_as_files(spark, data_dir))
    return build_wide_view(
        load.load_pages(pages, new_scratch_folder(spark, "catalog")).catalog
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the collections, load all pending items and return the resulting degree trend."""
    catalog = create_working_catalog(spark, data_dir, *CATALOG_TABLES)
    inputs = read_tables(spark, data_dir, COLLECTIONS, LISTING_PAGES, ITEM_PAGES)
    return refresh.refresh_catalog(
        *inputs, catalog.folder, create_working_cache(spark, data_dir)
    ).trend


def degree_trend_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bachelor's and master's theses per year and university directly from the raw pages."""
    listing_pages = read_table(spark, data_dir, LISTING_PAGES)
    return refresh.degree_trend_from_pages(
        listing_pages, read_table(spark, data_dir, ITEM_PAGES)
    )


def upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new people from all captured items and return `people` with new rows flagged."""
    before = create_working_catalog(spark, data_dir, PEOPLE)
    after, _ = _run_load_step(before, data_dir, load.PEOPLE_COLUMNS, load.add_people)
    return read_with_new_flag(before, after, PEOPLE)


def upsert_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new keywords from all captured items and return `keywords` with new rows flagged."""
    before = create_working_catalog(spark, data_dir, KEYWORDS)
    after, _ = _run_load_step(before, data_dir, load.KEYWORD_COLUMNS, load.add_keywords)
    return read_with_new_flag(before, after, KEYWORDS)


def replace_people_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each captured item's people links and return all links with new ones flagged."""
    before = create_working_catalog(spark, data_dir, PEOPLE, THESIS_PEOPLE)
    after, item_ids = _run_load_step(
        before, data_dir, load.PEOPLE_COLUMNS, load.replace_people
    )
    return with_membership_flag(after.read(THESIS_PEOPLE), item_ids, "reloaded")


def replace_keyword_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each captured item's keyword links and return all links with new ones flagged."""
    before = create_working_catalog(spark, data_dir, KEYWORDS, THESIS_KEYWORDS)
    after, item_ids = _run_load_step(
        before, data_dir, load.KEYWORD_COLUMNS, load.replace_keywords
    )
    return with_membership_flag(after.read(THESIS_KEYWORDS), item_ids, "reloaded")


def _run_load_step(
    catalog: Snapshot,
    data_dir: str,
    columns: Sequence[str],
    step: Callable[[Change, DataFrame, Keys], int],
) -> tuple[Snapshot, DataFrame]:
    """Run one load step on each item's earliest capture and return the catalog and item ids."""
    parsed_records = parse_item_records(
        read_table(catalog.spark, data_dir, ITEM_PAGES), columns
    )
    earliest_records = earliest_per_key(parsed_records, "thesis_id").selectExpr(
        "*", "thesis_id AS item_seq"
    )
    records = checkpoint(earliest_records)
    change = catalog.begin()
    step(change, records.spread, Keys(records.rows, "thesis_id", records.n_rows))
    return change.commit(), records.rows.select("thesis_id")
