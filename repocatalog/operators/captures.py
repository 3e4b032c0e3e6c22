"""Operators for capture logs: one row per fetch, with `page_id`, `url`, `fetched_at` and `html`.

Logs may contain duplicate rows, failed fetches and repeated fetches of the same URL.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions import urls
from repocatalog.functions.sql import alias_expressions

# Failed fetches have null or empty HTML.
IS_USABLE = "(html IS NOT NULL AND html != '')"
TIME_ORDER = ("fetched_at", "page_id")


def deduplicate_captures(df: DataFrame) -> DataFrame:
    """Deduplicate by `page_id`. Call this after extraction to avoid shuffling raw HTML."""
    return df.dropDuplicates(["page_id"])


def with_item_id(captures: DataFrame) -> DataFrame:
    """Add the `thesis_id` parsed from each URL, or null for non-item URLs."""
    return captures.withColumn("thesis_id", expr(urls.item_id("url")))


def get_captured_item_ids(captures: DataFrame) -> DataFrame:
    """Return the distinct `thesis_id` values in a log's URLs, without reading the HTML."""
    return with_item_id(captures).select("thesis_id").dropna().distinct()


def filter_item_captures(captures: DataFrame) -> DataFrame:
    """Return the usable captures of item URLs, with `thesis_id` added."""
    return with_item_id(captures).filter(f"thesis_id IS NOT NULL AND {IS_USABLE}")


def earliest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the row from the earliest capture for each key."""
    return _select_row_per_key(df, key, "min_by", order_by)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row from the latest capture for each key."""
    return _select_row_per_key(df, key, "max_by", TIME_ORDER)


def get_earliest_captures(
    captures: DataFrame, key: str, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the earliest usable capture per key. This shuffles HTML, so filter the input first."""
    return earliest_per_key(
        captures.filter(IS_USABLE).select(key, *order_by, "html"), key, order_by
    )


def get_newer_captures(captures: DataFrame, processed: DataFrame) -> DataFrame:
    """Return each item's latest usable capture, unless `processed` has one at least as recent."""
    watermarks = processed.selectExpr(
        "thesis_id AS seen_id", "struct(fetched_at, page_id) AS seen_at"
    )
    is_stale = expr("thesis_id = seen_id AND struct(fetched_at, page_id) <= seen_at")
    pages = filter_item_captures(captures).select("thesis_id", *TIME_ORDER, "html")
    return latest_per_key(pages, "thesis_id").join(watermarks, is_stale, "left_anti")


def _select_row_per_key(
    df: DataFrame, key: str, agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    # Unlike a window, an aggregate shuffles one row per key per task, even for heavily polled URLs.
    value_columns = ", ".join(column for column in df.columns if column != key)
    agg_expr = (
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS chosen"
    )
    return df.groupBy(key).agg(expr(agg_expr)).select(key, "chosen.*")


def fingerprint_urls(*logs: DataFrame) -> DataFrame:
    """Return each distinct URL in the logs with its page store key, item id and capture count."""
    fetches, *other_dfs = (
        log.selectExpr("url", "page_id", f"{log_idx} AS log")
        for log_idx, log in enumerate(logs)
    )
    for other_df in other_dfs:
        fetches = fetches.unionByName(other_df)
    capture_counts = (
        fetches.distinct().groupBy("url").agg(expr("count(*) AS n_captures"))
    )
    key_exprs = alias_expressions(
        store_key=urls.store_key("url"), item_id=urls.item_id("url")
    )
    return capture_counts.selectExpr("url", *key_exprs, "n_captures")
