"""Raw page lookup and storage: work lists, the page cache and folders of page files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from repocatalog.functions.sql import quote
from repocatalog.operators import captures, fetch_plan, work_lists
from repocatalog.queries.workspace import export_cache_as_files, create_working_cache
from repocatalog.runtime.scratch import new_scratch_folder
from repocatalog.sources import page_cache, page_files, url_store
from repocatalog.sources.store import open_store
from repocatalog.sources.tables import (
    CACHED_PAGES,
    ITEM_PAGES,
    LISTING_PAGES,
    LOAD_REQUESTS,
    SEARCHES,
    THESIS,
    THESIS_METADATA,
    read_table,
    read_tables,
)

_SIZE_AND_DIGEST = (
    "bigint(octet_length(html)) AS n_bytes",
    "sha2(html, 256) AS sha256",
)


def fingerprint_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured URL with its page store key, item id and capture count."""
    return captures.fingerprint_urls(
        *read_tables(spark, data_dir, LISTING_PAGES, ITEM_PAGES)
    )


def select_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load request entries in order, each with its item URL and id."""
    return work_lists.select_items(read_table(spark, data_dir, LOAD_REQUESTS))


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pending item to its page from the cache or capture log, or flag it as missing."""
    pending = work_lists.get_pending_items(
        *read_tables(spark, data_dir, THESIS, THESIS_METADATA)
    )
    cache = open_store(spark, create_working_cache(spark, data_dir))
    capture_log = read_table(spark, data_dir, ITEM_PAGES)
    return page_cache.attach_pages(pending, cache, capture_log).drop("item_seq")


def plan_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result and item pages that harvest and load still need, with failed attempts."""
    pending = work_lists.get_pending_items(
        *read_tables(spark, data_dir, THESIS, THESIS_METADATA)
    )
    cached_files, capture_log = read_tables(spark, data_dir, CACHED_PAGES, ITEM_PAGES)
    item_fetches = fetch_plan.plan_item_fetches(
        pending, page_cache.extract_pages_from_files(cached_files), capture_log
    )
    listing_fetches = fetch_plan.plan_listing_fetches(
        *read_tables(spark, data_dir, SEARCHES, LISTING_PAGES)
    )
    return listing_fetches.selectExpr("'listing' AS kind", "*").union(
        item_fetches.selectExpr("'item'", "*")
    )


def update_page_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly captured items to the page cache and return each entry's size and digest."""
    capture_log = read_table(spark, data_dir, ITEM_PAGES)
    cache = page_cache.update_page_cache(
        capture_log, create_working_cache(spark, data_dir)
    )
    entries = page_cache.read_cache_entries(cache)
    return entries.selectExpr("file_name", *_SIZE_AND_DIGEST, "was_added AS is_new")


def update_url_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one page per result page URL and return each page's key, size and digest."""
    capture_log = read_table(spark, data_dir, LISTING_PAGES)
    store = url_store.update_url_store(
        capture_log, new_scratch_folder(spark, "url-store")
    )
    return store.read(url_store.STORED_PAGES).selectExpr(
        "* EXCEPT (html)", *_SIZE_AND_DIGEST
    )


def serve_from_url_store(
    spark: SparkSession, data_dir: str, second_run_from: str = "2026-10-16T00:00:00Z"
) -> DataFrame:
    """Replay both capture logs as requests to one store in two runs and return the responses."""
    listing_pages, item_pages = read_tables(spark, data_dir, LISTING_PAGES, ITEM_PAGES)
    requests = listing_pages.selectExpr("'listing' AS kind", "*").union(
        item_pages.selectExpr("'item'", "*")
    )
    folder = new_scratch_folder(spark, "url-store")
    in_first_run = f"fetched_at < timestamp({quote(second_run_from)})"
    first_run = url_store.serve_requests(requests.filter(in_first_run), folder)
    second_run = url_store.serve_requests(
        requests.filter(f"NOT {in_first_run}"), folder
    )
    page_expr = f"struct({', '.join(_SIZE_AND_DIGEST)}) AS page"
    outcomes = first_run.outcomes.union(second_run.outcomes)
    outcomes_with_pages = url_store.attach_stored_pages(
        outcomes, second_run.store, page_expr
    )
    responses = outcomes_with_pages.withColumn(
        "page", expr("if(outcome = 'failed', NULL, page)")
    )
    return responses.select("kind", "page_id", "url", "store_key", "outcome", "page.*")


def import_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported cache files into one table and return each page's size and digest."""
    folder = export_cache_as_files(spark, data_dir)
    pages = page_files.import_page_files(
        spark, folder, new_scratch_folder(spark, "pages")
    )
    return pages.selectExpr("thesis_id", "url", *_SIZE_AND_DIGEST)
