"""A persistent index of result pages, used to follow search pagination without reading HTML.

The index covers the earliest usable capture of each URL and is a directory of tables (see `store`).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.operators.captures import earliest_per_key
from repocatalog.operators.late_reads import read_selected_captures, drop_html
from repocatalog.operators.paging import parse_result_pages, walk_pages
from repocatalog.operators.reach import read_pages_from_index
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import run_concurrently
from repocatalog.site_profile import DEFAULT_SITE, Site
from repocatalog.sources.store import Change, Snapshot, open_store
from repocatalog.sources.tables import Table

# `row_ids` holds the item ID of each result row, or null if the row has none.
INDEXED_PAGES = Table(
    "indexed_pages",
    "url string, page_id bigint, fetched_at timestamp, n_rows bigint, row_ids array<bigint>,"
    " next_url string",
    key="url",
    lookup="url",
    file_rows=250_000,
)
# Failed captures that would otherwise be a URL's earliest. Tracked to avoid reprocessing them.
FAILED_CAPTURES = Table("failed_captures", "page_id bigint", key="page_id")


def update_listing_index(
    captures: DataFrame, index_dir: str, site: Site = DEFAULT_SITE
) -> Snapshot:
    """Upsert captures into the index. The input may include captures from earlier runs.

    A capture is indexed if its URL is new or if it predates the existing entry, which it replaces.
    HTML is read only for those captures, and the update is idempotent.
    """
    txn = open_store(captures.sparkSession, index_dir).begin()
    if extend_index(txn, captures, site):
        txn.merge_recent_parts()
    return txn.commit()


def extend_index(change: Change, captures: DataFrame, site: Site = DEFAULT_SITE) -> int:
    """Stage the writes for `update_listing_index` and return the number of captures read."""
    metadata_df = drop_html(captures)
    index_df = change.read(INDEXED_PAGES, metadata_df).selectExpr(
        "url AS indexed_url", "struct(fetched_at, page_id) AS indexed_at"
    )
    is_already_indexed = expr(
        "url = indexed_url AND struct(fetched_at, page_id) >= indexed_at"
    )
    candidates_df = metadata_df.join(index_df, is_already_indexed, "left_anti").select(
        "page_id", "log_file"
    )
    failed_df = change.read(FAILED_CAPTURES, metadata_df)
    new_captures = checkpoint(
        candidates_df.distinct().join(failed_df, "page_id", "left_anti")
    )
    if not new_captures.n_rows:
        return 0

    parsed_df = parse_result_pages(
        read_selected_captures(new_captures, captures), site, with_ids=True
    )
    pages_df = checkpoint(
        parsed_df.join(new_captures.lookup, "page_id", "left_semi")
    ).rows
    earliest = checkpoint(earliest_per_key(pages_df.filter("is_usable"), "url"))
    run_concurrently(
        captures.sparkSession,
        partial(
            change.replace, INDEXED_PAGES, earliest.rows, earliest.rows, earliest.n_rows
        ),
        partial(change.append, FAILED_CAPTURES, pages_df.filter("NOT is_usable")),
    )
    return new_captures.n_rows


def walk_index(searches_df: DataFrame, index: Snapshot) -> DataFrame:
    """Return one row per resolved search and visited page, with `page_no` and the index entry."""
    pages_df = read_pages_from_index(searches_df, partial(index.read, INDEXED_PAGES))
    return walk_pages(searches_df, pages_df).join(pages_df, "page_id")
