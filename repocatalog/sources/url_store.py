"""A write-once page store keyed by arbitrary URL, such as those of search result pages.

Like the page cache, which is keyed by item ID, it is backed by a table store. Pages are
hash-bucketed and sorted by key (see `layout`), so URL lookups skip most unrelated pages.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from repocatalog.functions import urls
from repocatalog.functions.sql import Sql, alias_expressions
from repocatalog.operators.balance import join_aggregate
from repocatalog.operators.captures import get_earliest_captures
from repocatalog.operators.file_pruning import count_files
from repocatalog.operators.late_reads import get_candidate_captures
from repocatalog.operators.prefilter import Keys
from repocatalog.runtime.scratch import Checkpoint, checkpoint
from repocatalog.sources.store import Change, Snapshot, open_store
from repocatalog.sources.tables import PAGES_PER_FILE, Table

STORED_PAGES = Table(
    "stored_pages",
    "store_key string, url string, page_id bigint, html string",
    lookup="store_key",
    file_rows=PAGES_PER_FILE,
)
# The files also record each page's originating request, to avoid rescanning the log's pages.
_STORED_PAGES_WITH_REQUEST = replace(
    STORED_PAGES, schema=f"{STORED_PAGES.schema}, fetched_at timestamp, kind string"
)

_STORE_KEY = alias_expressions(store_key=urls.store_key("url"))


@dataclass(frozen=True)
class ServeResult:
    """The updated store snapshot, and each request with its `store_key` and `outcome`."""

    store: Snapshot
    outcomes: DataFrame


def serve_requests(captures: DataFrame, folder: str) -> ServeResult:
    """Replay captures as URL requests, ordered by fetch time, `kind` (if present) and page ID.

    The outcome is `hit` if the URL is already stored at that point, otherwise `stored` if the
    capture is usable and `failed` if not. Only early captures of unstored URLs have HTML read.
    """
    change = open_store(captures.sparkSession, folder).begin()
    order_cols = [
        column
        for column in ("fetched_at", "kind", "page_id")
        if column in captures.columns
    ]
    sort_key = f"struct({', '.join(order_cols)})"
    unstored = find_unstored_urls(change, captures)
    candidates = get_candidate_captures(captures, unstored, "url", order_cols)
    new_pages = get_earliest_captures(candidates, "url", order_cols).join(
        unstored.rows, "url", "left_semi"
    )
    default_kind = [] if "kind" in order_cols else ["NULL AS kind"]
    change.append(
        _STORED_PAGES_WITH_REQUEST,
        new_pages.selectExpr("*", *_STORE_KEY, *default_kind),
        unstored.n_rows,
    )
    store = change.commit()

    added_pages = store.read_added(_STORED_PAGES_WITH_REQUEST, change.base)
    first_usable = added_pages.selectExpr(
        "url", *alias_expressions(first_usable=sort_key)
    ).hint("merge")
    new_urls = unstored.rows.selectExpr("url", "true AS is_new").join(
        first_usable, "url", "left"
    )
    outcome = f"""CASE
        WHEN is_new IS NULL OR {sort_key} > first_usable THEN 'hit'
        WHEN {sort_key} = first_usable THEN 'stored'
        ELSE 'failed' END"""
    requests = join_aggregate(
        captures.select("url", *order_cols).distinct(), new_urls, "url", "left"
    )
    outcomes = requests.selectExpr(
        *order_cols[1:], "url", *_STORE_KEY, *alias_expressions(outcome=outcome)
    )
    return ServeResult(store, outcomes)


def find_unstored_urls(store: Snapshot | Change, requests: DataFrame) -> Checkpoint:
    """Return the distinct `url` values in `requests` that have no page in the store."""
    requested_urls = checkpoint(requests.select("url").distinct())
    stored = store.read(
        STORED_PAGES, _build_lookup_keys(requested_urls.rows, requested_urls.n_rows)
    )
    return (
        checkpoint(requested_urls.rows.join(stored, "url", "left_anti"))
        if count_files(stored)
        else requested_urls
    )


def update_url_store(captures: DataFrame, folder: str) -> Snapshot:
    """Store the first usable capture of every URL that has no page yet."""
    return serve_requests(captures, folder).store


def attach_stored_pages(requests: DataFrame, store: Snapshot, *exprs: Sql) -> DataFrame:
    """Left-join the stored `html`, or the given expressions over it, to `requests` on `url`.

    The added columns are null where no page is stored. Expressions are evaluated after pruning
    other URLs and before the shuffle. The input is checkpointed, as pruning and the join reuse it.
    """
    checkpointed = checkpoint(requests, n_urls="approx_count_distinct(url)")
    # The approximate count only selects the pruning strategy; it does not affect correctness.
    keys = _build_lookup_keys(checkpointed.rows, checkpointed.measures["n_urls"])
    pages = store.read(STORED_PAGES, keys).selectExpr("url", *(exprs or ["html"]))
    return checkpointed.rows.join(pages.hint("merge"), "url", "left")


def _build_lookup_keys(df: DataFrame, n_urls: int) -> Keys:
    return Keys(df, urls.store_key("url"), n_urls)
