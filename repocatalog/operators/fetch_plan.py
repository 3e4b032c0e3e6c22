"""Plan which pages a fetcher should capture next. The library itself makes no network requests."""

from pyspark.sql import DataFrame

from repocatalog.functions.sql import columns
from repocatalog.operators.captures import with_item_id
from repocatalog.operators.paging import find_unfetched_pages
from repocatalog.operators.reach import read_pages_from_log
from repocatalog.operators.searches import resolve_searches
from repocatalog.operators.work_lists import find_items_without_page
from repocatalog.site_profile import DEFAULT_SITE, Site


def plan_listing_fetches(
    searches: DataFrame, captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the unfetched result pages, with the number of searches blocked on each."""
    resolved = resolve_searches(searches, site)
    unfetched = find_unfetched_pages(
        resolved, read_pages_from_log(resolved, captures, site)
    )
    pending = unfetched.groupBy("url").agg(*columns(n_waiting="count(*)"))
    return _with_failed_attempts(pending, captures, "url")


def plan_item_fetches(
    work_items: DataFrame,
    cached: DataFrame,
    captures: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the pages of work items that have neither a cached copy nor a usable capture.

    Attempts are counted per item, regardless of the host or URL prefix they used.
    """
    missing = find_items_without_page(work_items, cached, captures, site)
    pending = missing.selectExpr("thesis_id", "item_url AS url", "1L AS n_waiting")
    return _with_failed_attempts(pending, with_item_id(captures), "thesis_id").drop(
        "thesis_id"
    )


def _with_failed_attempts(
    pending: DataFrame, captures: DataFrame, key: str
) -> DataFrame:
    """Add each page's failure count and last failure time so that a fetcher can back off."""
    attempts = captures.groupBy(key).agg(
        *columns(n_failed="count(DISTINCT page_id)", last_failed_at="max(fetched_at)")
    )
    return pending.join(attempts, key, "left").fillna(0, "n_failed")
