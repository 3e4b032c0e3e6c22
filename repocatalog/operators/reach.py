"""Find the result pages reachable from a set of searches, avoiding a full scan where possible.

Following pagination links one at a time would take one lookup per page. Instead, each lookup
prefetches all pages a chain is likely to contain, and the next lookup fetches any linked pages not
yet requested. A wrong prediction therefore costs an extra lookup but never drops a page. If
predictions keep failing, all pages are read.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from repocatalog.functions import urls
from repocatalog.functions.sql import Sql, alias_expressions
from repocatalog.operators.late_reads import get_candidate_captures
from repocatalog.operators.paging import NEXT_PAGE_URL_EXPR, read_result_pages
from repocatalog.operators.prefilter import (
    MAX_LISTED_KEYS,
    Keys,
    is_small,
    bloom_prefilter,
)
from repocatalog.runtime.scratch import checkpoint
from repocatalog.site_profile import DEFAULT_SITE, Site

# Above this many searches, a full scan of a small log or index is faster than key lookups.
SMALL_SEARCH_COUNT = 5
MAX_LOOKUPS = 16

# The lookahead grows by this factor with each index lookup.
_LOOKAHEAD_GROWTH_FACTOR = 8
_FRONTIER_COLUMNS = ["url", "rpp", "paginate"]


def read_pages_from_log(
    searches: DataFrame, captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Apply `read_result_pages` to a superset of the pages that the resolved searches visit.

    URLs that differ only in their offset form a series, which is looked up using only the `url`
    column. One lookup covers any number of searches and pagination chains of any length, unless a
    link points outside its series. For a frequently polled URL, only the first few captures are
    parsed.
    """
    url_key = "xxhash64(url, false)"
    start_keys = _starts(searches).selectExpr(
        f"if(paginate, {_series_key('url')}, {url_key}) AS key"
    )
    frontier = checkpoint(start_keys.distinct())
    requested = []
    found = []
    if frontier.n_rows > SMALL_SEARCH_COUNT and is_small(captures):
        return read_result_pages(captures, site)

    keyed_urls = captures.selectExpr(
        "url", f"explode(array({_series_key('url')}, {url_key})) AS key"
    )
    for _ in range(MAX_LOOKUPS):
        candidate_urls = checkpoint(
            bloom_prefilter(keyed_urls, frontier.rows, "key").select("url").distinct()
        )
        pages = read_result_pages(
            get_candidate_captures(captures, candidate_urls, "url"), site
        )
        found.append(pages.join(candidate_urls.lookup, "url", "left_semi"))
        requested.append(frontier.rows)

        link_keys = alias_expressions(
            key=_series_key("url"), onward=_series_key("next_url")
        )
        links = (
            found[-1]
            .dropna(subset="next_url")
            .selectExpr(*link_keys)
            .filter("key != onward")
        )
        next_keys = (
            links.distinct()
            .join(frontier.lookup, "key", "left_semi")
            .selectExpr("onward AS key")
        )
        frontier = checkpoint(next_keys.subtract(reduce(DataFrame.union, requested)))
        if not frontier.n_rows:
            return _union_distinct_pages(found)
    return read_result_pages(captures, site)


def read_pages_from_index(
    searches: DataFrame, read_index: Callable[[Keys | None], DataFrame]
) -> DataFrame:
    """Return index entries for a superset of the pages that the resolved searches visit.

    `read_index` returns at least the entries for the given URLs, or all entries if passed `None`.
    A pagination chain with an increasing offset is assumed to continue with the same stride, so
    500 pages take four lookups.
    """
    all_entries = read_index(None)
    frontier = checkpoint(_starts(searches).selectExpr("*", "0L AS stride").distinct())
    if not frontier.n_rows or (
        frontier.n_rows > SMALL_SEARCH_COUNT and is_small(all_entries)
    ):
        return all_entries

    requested, found = [], []
    while len(found) < MAX_LOOKUPS and frontier.n_rows <= MAX_LISTED_KEYS:
        n_pages = min(
            _LOOKAHEAD_GROWTH_FACTOR ** len(found), MAX_LISTED_KEYS // frontier.n_rows
        )
        candidate_urls = checkpoint(_expand_lookahead(frontier.rows, n_pages))
        entries = read_index(Keys(candidate_urls.rows, "url", candidate_urls.n_rows))
        matched_pages = checkpoint(entries.join(candidate_urls.lookup, "url")).rows
        found.append(matched_pages.select(all_entries.columns))
        requested.append(candidate_urls.rows)

        unvisited = _next_frontier(matched_pages).join(
            reduce(DataFrame.union, requested), _FRONTIER_COLUMNS, "left_anti"
        )
        frontier = checkpoint(unvisited.distinct())
        if not frontier.n_rows:
            return _union_distinct_pages(found)
    return all_entries


def _starts(searches: DataFrame) -> DataFrame:
    return (
        searches.withColumnRenamed("start_url", "url")
        .select(_FRONTIER_COLUMNS)
        .dropna(subset="url")
    )


def _series_key(url: Sql) -> Sql:
    return f"xxhash64({urls.strip_offset(url)})"


def _expand_lookahead(frontier: DataFrame, n_pages: int) -> DataFrame:
    """Return each row's URL, extrapolated to `n_pages` page URLs if its `stride` is positive."""
    n_ahead = f"explode(sequence(0, if(stride > 0, {n_pages - 1}, 0))) AS n_ahead"
    predicted_url = urls.next_offset_url("url", "try_multiply(stride, n_ahead)")
    return (
        frontier.selectExpr("*", n_ahead)
        .selectExpr(
            f"if(n_ahead = 0, url, {predicted_url}) AS url", *_FRONTIER_COLUMNS[1:]
        )
        .dropna(subset="url")
        .distinct()
    )


def _next_frontier(pages: DataFrame) -> DataFrame:
    """Return the next-page URLs of paginated searches, with the offset increment as `stride`."""
    stride = f"try_subtract({urls.extract_offset('onward')}, {urls.extract_offset('url')}) AS stride"
    links = pages.filter("paginate").selectExpr("*", f"{NEXT_PAGE_URL_EXPR} AS onward")
    return links.dropna(subset="onward").selectExpr(
        "onward AS url", *_FRONTIER_COLUMNS[1:], stride
    )


def _union_distinct_pages(found: list[DataFrame]) -> DataFrame:
    return checkpoint(reduce(DataFrame.union, found).distinct()).rows
