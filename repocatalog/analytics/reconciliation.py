"""End-to-end reconciliation of theses, from collection listings to the degree trend report."""

from functools import reduce

from pyspark.sql import DataFrame

from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.operators.captures import filter_item_captures
from repocatalog.operators.paging import walk_pages

_STAGE_EXPR = """CASE
    WHEN is_dated IS NULL THEN 'not_stored'
    WHEN record IS NULL THEN if(has_page, 'not_loaded', 'no_page')
    WHEN NOT is_dated THEN 'no_date'
    ELSE array('no_degree', 'other_degree', 'counted')[record] END"""


def get_listed_items(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each `thesis_id` listed by a sweep's searches, once per collection `name`.

    `pages` holds result pages and their `row_ids`, in the same format as the listing index.
    """
    visited_pages = (
        walk_pages(searches, pages).select("search_id.name", "page_id").distinct()
    )
    items = visited_pages.join(pages, "page_id").selectExpr(
        "explode(row_ids) AS thesis_id", "name"
    )
    return items.filter("thesis_id IS NOT NULL").distinct()


def reconcile_harvest(
    listed: DataFrame,
    thesis: DataFrame,
    metadata: DataFrame,
    cached: DataFrame,
    captures: DataFrame,
) -> DataFrame:
    """Return each listed, stored or loaded `thesis_id` with `listed_in` collections and `stage`.

    `stage` is the first point at which the thesis drops out: `not_stored` in `thesis`, `no_page` in
    the cache or capture log, `not_loaded`, `no_date`, `no_degree` or `other_degree`. Otherwise it
    is `counted` in the trend. All sources feed a single aggregation, so partial aggregation reduces
    frequently polled items before the shuffle.
    """
    record_status = (
        "coalesce(int(degree_level IN ('bachelor', 'master')) + 1, 0) AS record"
    )
    sources = (
        listed,
        thesis.selectExpr("id AS thesis_id", "isnotnull(date_accepted) AS is_dated"),
        metadata.selectExpr("thesis_id", record_status),
        cached.selectExpr("thesis_id", "true AS has_page"),
        filter_item_captures(captures).selectExpr("thesis_id", "true AS has_page"),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    status_aggs = {
        column: f"max({column})" for column in ("is_dated", "record", "has_page")
    }
    return (
        combined.filter("thesis_id IS NOT NULL")
        .groupBy("thesis_id")
        .agg(*columns(listed_in="sort_array(collect_list(name))", **status_aggs))
        .filter("size(listed_in) > 0 OR is_dated IS NOT NULL OR record IS NOT NULL")
        .selectExpr("thesis_id", "listed_in", *alias_expressions(stage=_STAGE_EXPR))
    )
