"""Harvest queries (first pass): searches, their result pages and the `thesis` table."""

from pyspark.sql import DataFrame, SparkSession

from repocatalog.functions.sql import columns
from repocatalog.operators import listings, paging, searches
from repocatalog.plans import harvest
from repocatalog.queries.workspace import read_with_new_flag, create_working_catalog
from repocatalog.runtime.scratch import new_scratch_folder
from repocatalog.sources.listing_index import (
    INDEXED_PAGES,
    update_listing_index,
    walk_index,
)
from repocatalog.sources.tables import (
    COLLECTIONS,
    LISTING_PAGES,
    SEARCHES,
    THESIS,
    read_table,
    read_tables,
)


def plan_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one search URL per collection and year from 2010 to 2026."""
    return searches.plan_searches(read_table(spark, data_dir, COLLECTIONS))


def build_search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested search and build the URL of its first result page."""
    resolved = searches.resolve_searches(read_table(spark, data_dir, SEARCHES))
    return resolved.select("search_id", "valid", "start_url")


def extract_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, date, title, authors and URL of the theses on each captured result page."""
    captures = read_table(spark, data_dir, LISTING_PAGES)
    return listings.extract_listing_rows(captures).drop("fetched_at")


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-page link from each captured result page."""
    return listings.extract_next_links(read_table(spark, data_dir, LISTING_PAGES))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link on the result pages to an absolute URL and its target handle."""
    return listings.resolve_links(read_table(spark, data_dir, LISTING_PAGES))


def walk_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's captured result pages in pagination order, with their row counts."""
    search_requests, captures = read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)
    pages = paging.read_result_pages(captures)
    visits = paging.walk_pages(searches.resolve_searches(search_requests), pages)
    return visits.join(pages, "page_id").select(
        "search_id", "page_no", "page_id", "url", "n_rows"
    )


def index_listing_pages(
    spark: SparkSession, data_dir: str, n_runs: int = 3
) -> DataFrame:
    """Build a new result page index in several runs, then use it to paginate the searches.

    Return each URL's entry with the `item_ids` that it lists and the `n_searches` that visit it.
    """
    search_requests, captures = read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)
    folder = new_scratch_folder(spark, "listing-index")
    for run in range(n_runs):
        index = update_listing_index(
            captures.filter(f"pmod(page_id, {n_runs}) = {run}"), folder
        )
    visits = walk_index(searches.resolve_searches(search_requests), index)
    search_counts = visits.groupBy("page_id").agg(*columns(n_searches="count(*)"))
    return (
        index.read(INDEXED_PAGES)
        .join(search_counts, "page_id", "left")
        .selectExpr(
            "url",
            "page_id",
            "fetched_at",
            "n_rows",
            "array_compact(row_ids) AS item_ids",
            "next_url",
            "coalesce(n_searches, 0) AS n_searches",
        )
    )


def ingest_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every thesis listed in the capture log and return `thesis` with new rows flagged."""
    before = create_working_catalog(spark, data_dir, THESIS)
    report = harvest.ingest_listings(
        read_table(spark, data_dir, LISTING_PAGES), before.folder
    )
    return read_with_new_flag(before, report.catalog, THESIS).filter("id IS NOT NULL")


def harvest_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the theses found by the searches and return `thesis` with new rows flagged."""
    before = create_working_catalog(spark, data_dir, THESIS)
    search_requests, captures = read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)
    report = harvest.harvest_searches(search_requests, captures, before.folder)
    return read_with_new_flag(before, report.catalog, THESIS).filter("id IS NOT NULL")


def harvest_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest every collection by year into `thesis` and return per-search statistics."""
    catalog = create_working_catalog(spark, data_dir, THESIS)
    collections, captures = read_tables(spark, data_dir, COLLECTIONS, LISTING_PAGES)
    return harvest.harvest_collections(collections, captures, catalog.folder).yields
