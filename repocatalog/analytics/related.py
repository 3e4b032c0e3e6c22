"""Find related theses with an exact set similarity join on their keywords.

Two theses are related if they share at least three keywords and their keyword sets have a Jaccard
similarity of at least 0.6.

Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With each set sorted rarest keyword first, the first shared keywords of a related
pair lie near the start of both sets. Keywords are hashed into buckets, with more buckets for larger
sets. With c buckets, at least three of the first 2c + 1 shared keywords fall in the same bucket.
Candidates must share such a triple, so a single frequent keyword never produces a candidate pair,
and the number of triples grows only linearly with set size. Identical sets are deduplicated before
comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions.sql import Sql, columns
from repocatalog.operators.balance import join_in_tiles, join_aggregate
from repocatalog.runtime.scratch import Checkpoint, checkpoint

# The bucket count (`n_classes`) doubles when the smaller set has twice this many keywords per bucket.
_KEYWORDS_PER_CLASS = 6

# Minimum overlap with a related set that is at least as large, or at most as large, respectively.
_MIN_OVERLAP_WITH_LARGER = "greatest(3, (3 * size + 3) DIV 4)"
_MIN_OVERLAP_WITH_SMALLER = "greatest(3, (3 * size + 4) DIV 5)"


def related_theses(thesis_keywords: DataFrame) -> DataFrame:
    """Return all pairs of related theses, with `n_shared` keywords and `jaccard` similarity."""
    members = _build_keyword_sets(thesis_keywords)
    sets = members.spread.filter("thesis_id = set_id").selectExpr(
        "*", "size(keywords) AS size"
    )
    self_pairs = sets.filter("n_members > 1").selectExpr(
        "set_id AS small", "set_id AS large", "size AS n_shared", "1D AS jaccard"
    )
    set_pairs = checkpoint(_find_related_sets(sets).unionByName(self_pairs)).lookup
    left = members.rows.join(set_pairs, expr("set_id = small")).selectExpr(
        "thesis_id AS one", *set_pairs.columns
    )
    right = members.rows.selectExpr("thesis_id AS other", "set_id AS large")
    ordered_ids = ("least(one, other) AS thesis_a", "greatest(one, other) AS thesis_b")
    return (
        join_in_tiles(left, right, "large")
        .filter("small != large OR one < other")
        .selectExpr(*ordered_ids, "n_shared", "jaccard")
    )


def _build_keyword_sets(thesis_keywords: DataFrame) -> Checkpoint:
    """Collect each thesis's `keywords`, rarest first, with the set's lowest thesis id as `set_id`."""
    keyword_counts = thesis_keywords.groupBy("keyword_id").count()
    sets = (
        join_aggregate(thesis_keywords, keyword_counts, "keyword_id")
        .groupBy("thesis_id")
        .agg(
            *columns(
                keywords="sort_array(collect_list(struct(count, keyword_id))).keyword_id"
            )
        )
        .filter("size(keywords) >= 3")
    )
    distinct_sets = sets.groupBy("keywords").agg(
        *columns(set_id="min(thesis_id)", n_members="count(*)")
    )
    return checkpoint(join_aggregate(sets, distinct_sets, "keywords"))


def _generate_candidate_pairs(sets: DataFrame) -> DataFrame:
    """Return candidate (`small`, `large`) set pairs, one row per shared signature."""
    small_signatures = _generate_signatures(
        sets, "small", _MIN_OVERLAP_WITH_LARGER, smallest_size="size"
    )
    large_signatures = _generate_signatures(
        sets, "large", _MIN_OVERLAP_WITH_SMALLER, _MIN_OVERLAP_WITH_SMALLER
    )
    return join_in_tiles(small_signatures, large_signatures, "signature")


def _find_related_sets(sets: DataFrame) -> DataFrame:
    """Return related pairs of distinct sets, as `small`, `large`, `n_shared` and `jaccard`."""
    candidates = (
        _generate_candidate_pairs(sets)
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        # Jaccard >= 3/5 is equivalent to an overlap of at least 3/8 of the summed set sizes.
        .filter("8 * least(small_reach, large_reach) >= 3 * (small_size + large_size)")
        .select("small", "large")
        .distinct()
    )
    return (
        candidates.join(
            sets.selectExpr("set_id AS small", "keywords AS small_set"), "small"
        )
        .join(sets.selectExpr("set_id AS large", "keywords AS large_set"), "large")
        .selectExpr("*", "size(array_intersect(small_set, large_set)) AS n_shared")
        .selectExpr("*", "size(small_set) + size(large_set) - n_shared AS n_either")
        .filter("n_shared >= 3 AND 5 * n_shared >= 3 * n_either")
        .selectExpr("small", "large", "n_shared", "n_shared / n_either AS jaccard")
    )


def _generate_signatures(
    sets: DataFrame, side: str, min_overlap: Sql, smallest_size: Sql
) -> DataFrame:
    """Generate one side's join keys for pairs whose smaller set has at least `smallest_size` items.

    `reach` is an upper bound on the overlap, assuming the signature's keywords are among the first
    shared ones.
    """

    def log2_bucket_count(size: Sql) -> Sql:
        return f"length(bin({size} DIV {_KEYWORDS_PER_CLASS})) - 1"

    prefix = f"sequence(0, int(size - {min_overlap}) + 2 * n_classes)"
    bucket_positions = (
        f"filter({prefix}, at -> pmod(xxhash64(keywords[at]), n_classes) = class_no)"
    )
    exponents = (
        f"sequence({log2_bucket_count(smallest_size)}, {log2_bucket_count('size')})"
    )
    buckets = f"transform(sequence(0, n_classes - 1), class_no -> {bucket_positions})"
    max_overlap = "size - places[k] + 2 * n_classes"
    triple = ", ".join(f"keywords[places[{index_col}]]" for index_col in "ijk")
    return (
        sets.selectExpr("*", f"explode({exponents}) AS n")
        .selectExpr("set_id", "size", "keywords", "shiftleft(1, n) AS n_classes")
        .selectExpr("*", f"explode({buckets}) AS places")
        .filter("size(places) >= 3")
        .selectExpr("*", "explode(sequence(2, size(places) - 1)) AS k")
        .selectExpr("*", "explode(sequence(1, k - 1)) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr(f"xxhash64(n_classes, {triple})", "set_id", "size", max_overlap)
        .toDF("signature", side, f"{side}_size", f"{side}_reach")
    )
