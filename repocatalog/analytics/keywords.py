"""Keyword frequency and co-occurrence reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.analytics.trends import get_dated_theses
from repocatalog.functions.sql import columns
from repocatalog.operators.balance import TILE_ROWS, join_in_tiles, join_aggregate
from repocatalog.runtime.scratch import checkpoint

_PAIR_COLUMNS = ["keyword_a", "keyword_b"]


def top_keywords_per_year(
    thesis: DataFrame,
    metadata: DataFrame,
    keywords: DataFrame,
    thesis_keywords: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the most frequent keywords per university and year, with their share of its theses."""
    group_cols = ["university", "year"]
    theses = get_dated_theses(thesis, metadata)
    # Spark applies the rank limit per task first, so the window never processes a full group.
    rank = "row_number() OVER (PARTITION BY university, year ORDER BY n_theses DESC, keyword_id)"
    top_keywords = (
        join_aggregate(thesis_keywords, theses, "thesis_id")
        .groupBy(*group_cols, "keyword_id")
        .agg(*columns(n_theses="count(*)"))
        .join(keywords.selectExpr("id AS keyword_id", "keyword"), "keyword_id")
        .selectExpr("*", f"{rank} AS rank")
        .filter(f"rank <= {limit}")
    )
    return top_keywords.join(theses.groupBy(group_cols).count(), group_cols).selectExpr(
        *group_cols,
        "rank",
        "keyword_id",
        "keyword",
        "n_theses",
        "n_theses / count AS share",
    )


def keyword_cooccurrence(
    keywords: DataFrame,
    thesis_keywords: DataFrame,
    min_theses: int = 3,
    large_thesis: int = TILE_ROWS,
) -> DataFrame:
    """Return keyword pairs that co-occur in at least `min_theses` theses, with their lift.

    Keywords too rare to qualify are pruned first. `large_thesis` is the keyword count at which a
    thesis is handled by lookup instead of pair expansion; it does not affect the result.
    """
    keyword_lookup = keywords.selectExpr("id AS keyword_id", "keyword_norm")
    links = thesis_keywords.select("thesis_id", "keyword_id")
    keyword_counts = links.groupBy("keyword_id").count()
    frequent = keyword_counts.filter(f"count >= {min_theses}").join(
        keyword_lookup, "keyword_id"
    )
    pruned_links = checkpoint(
        join_aggregate(links, frequent, "keyword_id", "left_semi")
    ).rows

    pairs = _count_pairs(pruned_links, min_theses, large_thesis).filter(
        f"n_theses >= {min_theses}"
    )
    pairs = join_aggregate(
        pairs, frequent.toDF("keyword_a", "n_a", "norm_a"), "keyword_a"
    )
    pairs = join_aggregate(
        pairs, frequent.toDF("keyword_b", "n_b", "norm_b"), "keyword_b"
    )
    n_all = (
        links.join(keyword_lookup, "keyword_id")
        .selectExpr("count(DISTINCT thesis_id)")
        .scalar()
    )
    lift = "double(n_theses) * n_all / (double(n_a) * n_b) AS lift"
    return pairs.withColumn("n_all", n_all).selectExpr(
        *_PAIR_COLUMNS, "norm_a", "norm_b", "n_theses", lift
    )


def _count_pairs(links: DataFrame, min_theses: int, large_thesis: int) -> DataFrame:
    """Compute the exact `n_theses` for a superset of the pairs that reach `min_theses`.

    A qualifying pair's smallest thesis is not among the `min_theses - 1` largest of either keyword.
    Links to those largest theses can be deferred during pair generation and looked up afterwards,
    so an outlier record with thousands of keywords is never expanded into all its pairs.
    """
    large_theses = checkpoint(
        links.groupBy("thesis_id").count().filter(f"count >= {large_thesis}")
    )
    if not large_theses.n_rows:
        return _expand_pairs(links, DataFrame.join)

    rank = "row_number() OVER (PARTITION BY keyword_id ORDER BY count DESC, thesis_id)"
    ranked = links.join(large_theses.lookup, "thesis_id").selectExpr(
        *links.columns, f"{rank} AS place"
    )
    deferred_links = checkpoint(
        ranked.filter(f"place < {min_theses}").drop("place")
    ).lookup
    links_to_expand = links.join(deferred_links, links.columns, "left_anti")
    pairs = checkpoint(_expand_pairs(links_to_expand, join_in_tiles)).rows

    def match_deferred_links(deferred_col: str, other_col: str) -> DataFrame:
        candidates = pairs.join(
            deferred_links.withColumnRenamed("keyword_id", deferred_col), deferred_col
        )
        other_links = links.withColumnRenamed("keyword_id", other_col)
        return candidates.join(other_links, ["thesis_id", other_col]).select(
            *_PAIR_COLUMNS, "thesis_id"
        )

    deferred_pairs = (
        match_deferred_links(*_PAIR_COLUMNS)
        .union(match_deferred_links(*reversed(_PAIR_COLUMNS)))
        .distinct()
    )
    counts = pairs.union(deferred_pairs.selectExpr(*_PAIR_COLUMNS, "1L"))
    return counts.groupBy(_PAIR_COLUMNS).agg(expr("sum(n_theses) AS n_theses"))


def _expand_pairs(links: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    left, right = (
        links.withColumnRenamed("keyword_id", name) for name in _PAIR_COLUMNS
    )
    pairs = join_fn(left, right, "thesis_id").filter("keyword_a < keyword_b")
    return pairs.groupBy(_PAIR_COLUMNS).agg(expr("count(*) AS n_theses"))
