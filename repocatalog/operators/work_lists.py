"""Select the items to load, their load order and the source page for each.

A work list has one row per item: `thesis_id`, and `item_seq`, any sortable value that determines
the order in which ids are assigned to new people and keywords.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions import urls
from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.functions.text import trim_whitespace
from repocatalog.operators.captures import filter_item_captures
from repocatalog.operators.prefilter import bloom_prefilter
from repocatalog.site_profile import DEFAULT_SITE, Site


def select_items(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per entry in each request's comma-separated `urls`, falling back to `ids`."""
    entries = f"transform(split(if(by_url, urls, ids), ','), entry -> {trim_whitespace('entry')})"
    item_url = f"if(by_url, entry, {urls.item_url('entry', site)})"
    return (
        requests.selectExpr("*", "coalesce(urls != '', false) AS by_url")
        .selectExpr("*", f"posexplode(array_remove({entries}, '')) AS (pos, entry)")
        .selectExpr("request_id", "pos", *alias_expressions(item_url=item_url))
        .selectExpr("*", *alias_expressions(thesis_id=urls.item_id("item_url")))
    )


def get_requested_items(requests: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build a work list from the requests, keeping the first occurrence of each item."""
    return (
        select_items(requests, site)
        .filter("thesis_id IS NOT NULL")
        .groupBy("thesis_id")
        .agg(expr("min(struct(request_id, pos)) AS item_seq"))
    )


def filter_missing_metadata(thesis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the `thesis` rows that have no metadata row."""
    return thesis.join(metadata, expr("id = thesis_id"), "left_anti")


def get_pending_items(thesis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build a work list of the listed theses that have no metadata yet, sequenced by id."""
    pending = filter_missing_metadata(thesis.filter("id IS NOT NULL"), metadata)
    return pending.selectExpr("id AS thesis_id", "id AS item_seq")


def attach_pages(
    work: DataFrame,
    cached_pages: DataFrame,
    captures: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Add each work item's URL and page, preferring the cached page over the earliest capture.

    `cached_pages` has `thesis_id` and `html`. In the result, `source` is `cache`, `capture` (with
    the capture's `page_id`) or `missing`.
    """
    from_cache = cached_pages.selectExpr("thesis_id", "'cache' AS source", "html")
    from_log = filter_item_captures(captures).selectExpr(
        "thesis_id", "'capture' AS source", "html", "page_id", "fetched_at"
    )
    all_pages = from_cache.unionByName(from_log, allowMissingColumns=True)

    # Deduplicate pages before the exact join so that a frequently polled item does not cause skew.
    candidates = bloom_prefilter(all_pages, work, "thesis_id")
    preferred_page = "min_by(struct(source, page_id, html), struct(source != 'cache', fetched_at, page_id))"
    pages = candidates.groupBy("thesis_id").agg(*columns(page=preferred_page))

    page_exprs = alias_expressions(
        item_url=urls.item_url("thesis_id", site),
        source="coalesce(page.source, 'missing')",
        page_id="page.page_id",
        html="page.html",
    )
    # Force a sort-merge join: pages compress well, so they can look small enough to broadcast.
    return work.join(pages.hint("merge"), "thesis_id", "left").selectExpr(
        *work.columns, *page_exprs
    )


def find_items_without_page(
    work: DataFrame,
    cached_pages: DataFrame,
    captures: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the work items that `attach_pages` would mark missing, without shuffling any HTML."""
    ids_with_page = cached_pages.select("thesis_id").union(
        filter_item_captures(captures).select("thesis_id")
    )
    missing = work.join(ids_with_page.distinct(), "thesis_id", "left_anti")
    return missing.selectExpr(
        "*", *alias_expressions(item_url=urls.item_url("thesis_id", site))
    )
