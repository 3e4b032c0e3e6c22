"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

from pyspark.sql import DataFrame

from repocatalog.analytics.trends import get_dated_theses
from repocatalog.functions.record_rules import split_keywords
from repocatalog.functions.sql import columns, alias_expressions
from repocatalog.functions.text import match_key, normalize_whitespace
from repocatalog.operators.balance import limit_partitions, join_aggregate

# 2**14 registers give a standard error of 0.8% and nearly exact counts at low cardinality.
_HLL_PRECISION = 14
_PERCENTILES = (10, 50, 90, 99)


def approx_distinct_entities(
    thesis: DataFrame,
    metadata: DataFrame,
    thesis_people: DataFrame,
    thesis_keywords: DataFrame,
) -> DataFrame:
    """Estimate distinct author, advisor and keyword counts per university and year.

    Rows with a null year roll up all years by merging the yearly HyperLogLog sketches.
    """
    entity_types = {
        "n_authors": "author",
        "n_advisors": "advisor",
        "n_keywords": "keyword",
    }
    entities = (
        thesis_people.filter("role IN ('author', 'advisor')")
        .selectExpr("thesis_id", "role AS kind", "person_id AS entity")
        .union(thesis_keywords.selectExpr("thesis_id", "'keyword'", "keyword_id"))
        .union(metadata.selectExpr("thesis_id", "'thesis'", "thesis_id"))
    )
    sketches = {
        name: f"hll_sketch_agg(entity, {_HLL_PRECISION}) FILTER (WHERE kind = '{entity_type}')"
        for name, entity_type in entity_types.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in entity_types
    }
    return (
        join_aggregate(entities, get_dated_theses(thesis, metadata), "thesis_id")
        .groupBy("university", "year")
        .agg(*columns(n_theses="count_if(kind = 'thesis')", **sketches))
        .selectExpr("* EXCEPT (year)", "explode(array(year, NULL)) AS period")
        .groupBy("university", *columns(year="period"))
        .agg(*columns(n_theses="sum(n_theses)", **estimates))
    )


def approx_abstract_lengths(metadata: DataFrame) -> DataFrame:
    """Estimate abstract length percentiles per degree and language, within 0.01% rank error."""
    probabilities = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    percentiles = {
        f"p{percentile}": f"found[{i}]" for i, percentile in enumerate(_PERCENTILES)
    }
    length_is, length_en = (
        f"length({normalize_whitespace(column)})"
        for column in ("abstract_is", "abstract_en")
    )
    return (
        limit_partitions(metadata)
        .selectExpr(
            "coalesce(degree_level, 'unknown') AS degree_level",
            f"stack(2, 'is', {length_is}, 'en', {length_en}) AS (lang, length)",
        )
        .filter("length > 0")
        .groupBy("degree_level", "lang")
        .agg(
            *columns(
                n_abstracts="count(*)",
                max_length="max(length)",
                found=f"approx_percentile(length, array({probabilities}), 10000)",
            )
        )
        .selectExpr("* EXCEPT (found)", *alias_expressions(**percentiles))
    )


def approx_frequent_keywords(
    metadata: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Estimate counts for keywords that make up at least `1 / inverse_support` of all occurrences.

    The sketch tracks enough counters to keep the error below 25% of that threshold. Filtering at
    75% of the threshold therefore keeps every keyword that reaches it and none below half of it.
    """
    normalized = (
        f"transform({split_keywords('raw_keywords')}, piece -> {match_key('piece')})"
    )
    occurrences = metadata.selectExpr(
        f"explode(array_distinct(array_compact({normalized}))) AS norm"
    )
    top_k = f"approx_top_k(norm, {2 * inverse_support}, {16 * inverse_support})"
    return (
        limit_partitions(occurrences)
        .selectExpr("count(*) AS n_uses", f"{top_k} AS leaders")
        .selectExpr("n_uses", "inline(leaders) AS (keyword_norm, n_theses)")
        .filter(f"n_theses * {4 * inverse_support} >= n_uses * 3")
        .drop("n_uses")
    )
