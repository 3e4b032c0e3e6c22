"""An append-only cache holding at most one raw page per item.

Pages are stored in tables (see `store`) rather than as individual files, because listing billions
of small files is slow on any file system. A table of `file_name` and `html` that mirrors a legacy
page directory can be registered (adopted) in place as external data. Pages are hash-bucketed and
sorted by item (see `layout`), so read cost is roughly proportional to the pages requested.
"""

from pyspark.sql import DataFrame, SparkSession

from repocatalog.functions import urls
from repocatalog.functions.sql import alias_expressions
from repocatalog.operators import work_lists
from repocatalog.operators.captures import (
    IS_USABLE,
    get_captured_item_ids,
    with_item_id,
)
from repocatalog.operators.late_reads import (
    get_candidate_captures,
    get_earliest_usable_captures,
)
from repocatalog.operators.prefilter import Keys, is_small
from repocatalog.runtime.scratch import Checkpoint, checkpoint
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.store import Change, Snapshot, open_store
from repocatalog.sources.tables import CACHED_PAGES, PAGES_PER_FILE, Table

ADDED_PAGES = Table(
    "added_pages",
    "thesis_id bigint, page_id bigint, html string",
    lookup="thesis_id",
    file_rows=PAGES_PER_FILE,
)


def extract_pages_from_files(files_df: DataFrame) -> DataFrame:
    """Return `thesis_id` and `html` for each file, skipping empty files and unrecognized names."""
    pages_df = files_df.selectExpr(
        *alias_expressions(thesis_id=urls.parse_page_file_id("file_name")), "html"
    )
    return pages_df.filter(f"thesis_id IS NOT NULL AND {IS_USABLE}")


def adopt_files(spark: SparkSession, cache_folder: str, location: str) -> Snapshot:
    """Register a Parquet table of `file_name` and `html` in the cache without copying it."""
    txn = open_store(spark, cache_folder).begin()
    txn.adopt(CACHED_PAGES, location)
    return txn.commit()


def read_adopted_pages(
    cache: Snapshot | Change, item_ids: Keys | None = None
) -> DataFrame:
    """Read `thesis_id` and `html` from the external files registered in the cache."""
    file_names = item_ids and item_ids.mapped(urls.page_file_name("key"))
    return extract_pages_from_files(cache.read(CACHED_PAGES, file_names))


def read_added_pages(
    cache: Snapshot | Change, item_ids: Keys | None = None
) -> DataFrame:
    """Read the appended pages: `thesis_id`, `file_name`, the capture's `page_id`, and `html`."""
    file_name_exprs = alias_expressions(file_name=urls.page_file_name("thesis_id"))
    return cache.read(ADDED_PAGES, item_ids).selectExpr(
        "thesis_id", *file_name_exprs, "page_id", "html"
    )


def cached_pages(cache: Snapshot | Change, item_ids: Keys | None = None) -> DataFrame:
    """Read `thesis_id` and `html` of usable pages. Given `item_ids`, other items may be pruned."""
    return read_adopted_pages(cache, item_ids).union(
        read_added_pages(cache, item_ids).select("thesis_id", "html")
    )


def read_cache_entries(cache: Snapshot) -> DataFrame:
    """Read the cache as one row per page file: `file_name`, `html` and `was_added`."""
    files_df = cache.read(CACHED_PAGES).selectExpr("*", "false AS was_added")
    added_df = read_added_pages(cache).selectExpr(
        "file_name", "html", "true AS was_added"
    )
    unusable_df = files_df.filter(f"NOT {IS_USABLE}").join(
        added_df, "file_name", "left_anti"
    )
    return files_df.filter(IS_USABLE).union(unusable_df).union(added_df)


def find_uncached_items(
    cache: Snapshot | Change, item_ids: Keys, external_ids_df: DataFrame | None = None
) -> Checkpoint:
    """Return the `thesis_id` of each item with no usable page. `item_ids` must be distinct.

    Pass the IDs from `read_adopted_pages` as `external_ids_df` to avoid rescanning external files.
    """
    external_df = (
        read_adopted_pages(cache, item_ids)
        if external_ids_df is None
        else external_ids_df
    )
    cached_ids_df = external_df.select("thesis_id").union(
        read_added_pages(cache, item_ids).select("thesis_id")
    )
    return checkpoint(
        item_ids.rows.toDF("thesis_id").join(cached_ids_df, "thesis_id", "left_anti")
    )


def attach_pages(
    work_list_df: DataFrame,
    cache: Snapshot,
    captures: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Like `work_lists.attach_pages`, but prune cache and log reads to the work list's items."""
    work_list = checkpoint(work_list_df)
    item_ids = Keys(work_list.rows, "thesis_id", work_list.n_rows)
    if item_ids.are_few or not is_small(captures):
        cache_misses = find_uncached_items(cache, item_ids)
        captures = get_candidate_captures(
            with_item_id(captures), cache_misses, "thesis_id"
        )
    return work_lists.attach_pages(
        work_list.rows, cached_pages(cache, item_ids), captures, site
    )


def add_pages(txn: Change, pages_df: DataFrame) -> int:
    """Append pages of uncached items and return the count. Expects one `html` per `thesis_id`."""
    cache_misses = find_uncached_items(txn, Keys(pages_df, "thesis_id"))
    new_pages_df = pages_df.join(cache_misses.lookup, "thesis_id", "left_semi")
    return txn.append(
        ADDED_PAGES,
        new_pages_df.selectExpr("*", "NULL AS page_id"),
        cache_misses.n_rows,
    )


def add_first_captures(
    txn: Change,
    captures: DataFrame,
    item_ids: DataFrame | Keys,
    external_ids_df: DataFrame | None = None,
) -> int:
    """Append the earliest usable capture of each item with no usable page, and return the count.

    Pages that are already cached or not requested, which make up most of a large log, are not
    read. If all items are cached, the log is not scanned at all.
    """
    cache_misses = find_uncached_items(
        txn, Keys.of(item_ids, "thesis_id"), external_ids_df
    )
    pages_df = get_earliest_usable_captures(
        with_item_id(captures), cache_misses, "thesis_id"
    )
    return txn.append(ADDED_PAGES, pages_df, cache_misses.n_rows)


def update_page_cache(captures: DataFrame, cache_folder: str) -> Snapshot:
    """Cache the earliest usable capture of each item with no usable page. Idempotent."""
    txn = open_store(captures.sparkSession, cache_folder).begin()
    item_ids = checkpoint(get_captured_item_ids(captures))
    add_first_captures(txn, captures, Keys(item_ids.rows, "thesis_id", item_ids.n_rows))
    return txn.commit()
