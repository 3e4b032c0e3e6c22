"""Traverse each search's pagination chain through the captured result pages.

A page has at most one successor per page size, so chains are resolved by pointer jumping: each
pass quadruples the distance covered, and a chain of a million pages takes ten passes. The passes
operate on page IDs only.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions import urls
from repocatalog.functions.sql import alias_expressions
from repocatalog.operators import page_parts
from repocatalog.operators.balance import spread
from repocatalog.operators.captures import IS_USABLE, TIME_ORDER, earliest_per_key
from repocatalog.operators.page_parts import extract_parts
from repocatalog.runtime.scratch import checkpoint
from repocatalog.site_profile import DEFAULT_SITE, Site

# Searches with the same values in these columns visit the same pages.
ROUTE_COLUMNS = ["start_url", "rpp", "paginate"]
# The URL a search visits after a parsed result page.
NEXT_PAGE_URL_EXPR = (
    f"coalesce(next_url, if(n_rows >= rpp, {urls.next_offset_url('url', 'rpp')}, NULL))"
)

_JUMPS_PER_PASS = 3


def parse_result_pages(
    captures: DataFrame, site: Site, with_ids: bool = False
) -> DataFrame:
    """Parse each log row into `is_usable`, `n_rows`, `next_url` and optionally `row_ids`."""
    parts = {"n_rows": page_parts.n_results(), "next_url": page_parts.next_url(site)}
    if with_ids:
        parts["row_ids"] = page_parts.result_ids(site)
    pages = extract_parts(spread(captures), **parts)
    return pages.selectExpr("url", *TIME_ORDER, f"{IS_USABLE} AS is_usable", *parts)


def read_result_pages(
    captures: DataFrame, site: Site = DEFAULT_SITE, with_ids: bool = False
) -> DataFrame:
    """Return `page_id`, `n_rows` and `next_url` for the earliest usable capture of each `url`."""
    pages = parse_result_pages(captures.filter(IS_USABLE), site, with_ids).drop(
        "is_usable"
    )
    return checkpoint(earliest_per_key(pages, "url").drop("fetched_at")).rows


def walk_pages(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per search and visited page, with the search columns, `page_no` and `page_id`.

    `searches` must have the `ROUTE_COLUMNS`, and `pages` comes from `read_result_pages`. A search
    follows each page's next link, or increments the URL offset if a full page has none. It stops
    at a URL that was not captured or that it has already visited.
    """
    first_pages = pages.selectExpr("url AS start_url", "page_id AS origin")
    started_searches = searches.join(first_pages, "start_url")
    routes = started_searches.filter("paginate").select("origin", "rpp").distinct()

    visited = routes.selectExpr("origin", "rpp", "origin AS page_id", "0L AS page_no")
    jumps = checkpoint(_find_successors(pages, searches))
    stride = 1
    while True:
        state = checkpoint(
            _extend_visited_pages(visited, jumps.lookup, stride),
            last_page="max(page_no)",
        )
        visited = state.rows
        stride = stride * (_JUMPS_PER_PASS + 1)
        # A search can only have pages left if it covered the maximum distance for this pass.
        if state.measures["last_page"] != stride - 1:
            break
        jumps = checkpoint(_compose_jumps(jumps.rows, jumps.lookup))

    chains = state.lookup.selectExpr("*", "true AS paginate")
    return started_searches.join(
        chains, ["origin", "rpp", "paginate"], "left"
    ).selectExpr(
        *searches.columns,
        "CAST(coalesce(page_no, 0) AS int) AS page_no",
        "coalesce(page_id, origin) AS page_id",
    )


def _find_successors(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the captured page that follows each `origin`. A null `rpp` matches any page size."""
    by_link = pages.filter("next_url IS NOT NULL").selectExpr(
        "page_id AS origin", "CAST(NULL AS int) AS rpp", "next_url AS url"
    )
    page_sizes = searches.selectExpr("rpp", "greatest(rpp, 0) AS needed").distinct()
    by_offset = (
        pages.filter("next_url IS NULL")
        .selectExpr("page_id", "url", "explode(sequence(0, n_rows)) AS needed")
        .join(page_sizes, "needed")
        .selectExpr(
            "page_id AS origin",
            "rpp",
            *alias_expressions(url=urls.next_offset_url("url", "rpp")),
        )
    )
    return (
        by_link.unionByName(by_offset)
        .join(pages.select("url", "page_id"), "url")
        .drop("url")
    )


def _follow_jumps(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Follow jumps from each `page_id`, recording pages in `landings` (null past a chain's end)."""
    lookup = jumps.selectExpr(
        "origin AS jump_from", "rpp AS jump_rpp", "page_id AS jump_to"
    )
    join_condition = expr("page_id = jump_from AND coalesce(rpp = jump_rpp, true)")
    paths = paths.selectExpr("*", "array(page_id) AS landings")
    for _ in range(_JUMPS_PER_PASS):
        paths = paths.join(lookup, join_condition, "left").selectExpr(
            "* EXCEPT (page_id, rpp, landings, jump_from, jump_rpp, jump_to)",
            # Keep the current page at the end of a chain to avoid null-key skew in the next join.
            "coalesce(jump_to, page_id) AS page_id",
            "coalesce(rpp, jump_rpp) AS rpp",
            "array_append(landings, jump_to) AS landings",
        )
    return paths


def _compose_jumps(jumps: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the jump table for the next pass, omitting pages too near the end of their chain."""
    is_complete = f"landings[{_JUMPS_PER_PASS}] IS NOT NULL"
    return (
        _follow_jumps(jumps, lookup)
        .filter(is_complete)
        .select("origin", "rpp", "page_id")
    )


def _extend_visited_pages(
    visited: DataFrame, jumps: DataFrame, stride: int
) -> DataFrame:
    """Add pages reached by jumps of `stride` pages. A page in a cycle keeps its lowest number."""
    return (
        _follow_jumps(visited, jumps)
        .selectExpr(
            "origin", "rpp", "page_no", "posexplode(landings) AS (n_jumps, page_id)"
        )
        .filter("page_id IS NOT NULL")
        .groupBy("origin", "rpp", "page_id")
        .agg(expr(f"min(page_no + n_jumps * {stride}L) AS page_no"))
    )


def find_unfetched_pages(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the uncaptured URL that each search is blocked on, with its `page_no`."""
    next_pages = (
        walk_pages(searches.filter("paginate"), pages)
        .join(pages, "page_id")
        .selectExpr(
            *searches.columns, "page_no + 1 AS page_no", f"{NEXT_PAGE_URL_EXPR} AS url"
        )
    )
    required = searches.selectExpr("*", "0 AS page_no", "start_url AS url").unionByName(
        next_pages
    )
    return required.filter("url IS NOT NULL").join(
        pages.select("url"), "url", "left_anti"
    )
