"""Quality filtering with fixed base rules, then robust outlier detection per language and source.

Implemented in pure Spark SQL. Texts are read once and never shuffled; only their statistics are
used for fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from repocatalog.functions.sql import (
    Sql,
    let,
    matches,
    alias_expressions,
    quote,
    struct,
)
from repocatalog.llm.robust_covariance import RobustCovariance, chi_square_quantile
from repocatalog.llm.words import WORD_PATTERN, extract_words
from repocatalog.operators.balance import spread
from repocatalog.runtime.scratch import checkpoint

SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `level` is the fraction of normally distributed data kept as inliers."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    support: float = 0.5
    level: float = 0.9999


def _arcsine_transform(count: Sql, total: Sql) -> Sql:
    """Apply the arcsine transform so that proportions near 0 and near 1/2 have similar variance."""
    return f"asin(sqrt({count} / greatest({total}, 1)))"


# Each feature is scaled so that a difference of one unit is too small to indicate quality.
_FEATURE_EXPRS = {
    "word_length": "ln(greatest(word_chars, 1) / greatest(n_words, 1)) / 0.08",
    "symbols": f"{_arcsine_transform('n_symbols', 'word_chars')} / 0.04",
    "capitals": f"{_arcsine_transform('n_capitals', 'word_chars')} / 0.06",
    "dup_lines": f"{_arcsine_transform('n_dup_lines', 'n_lines')} / 0.2",
    "repeats": f"{_arcsine_transform('n_repeat_words', 'n_words')} / 0.2",
}


def evaluate_quality(
    docs: DataFrame,
    cohort_cols: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `distance` for each row of `docs`.

    Documents that are too short or too repetitive fail the base rules. The rest are used to fit a
    minimum covariance determinant estimate of the transformed statistics per cohort, and are kept
    unless their Mahalanobis `distance` exceeds the chi-square cutoff.

    Null and empty texts have no words, so they fail and have a null distance. Null is a valid
    cohort value. Duplicate rows are included in both the fit and the output. The only document in
    a cohort is never an outlier. Long texts are not truncated. Other columns are ignored, and
    empty input gives empty output.
    """
    cohort_key = (
        f"xxhash64(0{''.join(f', `{name}`, `{name}` IS NULL' for name in cohort_cols)})"
    )
    stat_exprs = _text_statistics(rules.repeat_window)
    texts_df = spread(
        docs.selectExpr(
            "doc_id", "coalesce(text, '') AS text", f"{cohort_key} AS cohort"
        )
    )
    tokenized_df = texts_df.selectExpr(
        "*",
        f"{extract_words('text')} AS words",
        rf"filter(split(text, '\n'), line -> {matches('line', WORD_PATTERN)}) AS lines",
    )
    stats_df = checkpoint(
        tokenized_df.selectExpr("doc_id", "cohort", *alias_expressions(**stat_exprs))
    ).rows

    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_df = stats_df.selectExpr(
        "*",
        *alias_expressions(
            base_failed=f"n_words < {rules.min_words} OR {too_repetitive}",
            **_FEATURE_EXPRS,
        ),
    )
    estimator = RobustCovariance(list(_FEATURE_EXPRS), rules.support)
    estimates = estimator.fit(
        features_df.filter("NOT base_failed").select("cohort", *_FEATURE_EXPRS)
    )
    distance = f"if(base_failed, NULL, sqrt(greatest({estimator.squared_distance}, 0)))"
    cutoff = chi_square_quantile(rules.level, len(_FEATURE_EXPRS)) ** 0.5
    return (
        features_df.join(estimates.lookup, "cohort", "left")
        .selectExpr("doc_id", *stat_exprs, "base_failed", f"{distance} AS distance")
        .selectExpr(
            "* EXCEPT (distance)", f"(distance <= {cutoff}) IS TRUE AS kept", "distance"
        )
    )


def _text_statistics(repeat_window: int) -> dict[str, Sql]:
    """Build count expressions over `text`, `words` and `lines` (lines with at least one word)."""
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, {quote(SYMBOL)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words", repeat_window),
        "n_lines": "size(lines)",
        "n_capitals": f"regexp_count(text, {quote(CAPITAL)})",
    }
    return {name: f"bigint({expr})" for name, expr in count_exprs.items()}


def _count_repeated_words(words: Sql, width: int) -> Sql:
    """Count the words covered by repeated n-grams of `width` words, in O(n log n) time.

    Most texts have no duplicate n-gram hashes, which rules out repeats. Otherwise, each hash is
    packed with its start position into one integer and sorted, and only n-grams with a duplicate
    hash are compared by their words.
    """
    starts = f"sequence(1, size({words}) - {width - 1})"
    ngram = f"slice({words}, start, {width})"
    hashes = f"transform({starts}, start -> xxhash64({ngram}))"
    has_duplicate_hash = " OR ".join(
        f"shiftright(code ^ get(codes, i + {n}), 31) = 0" for n in (-1, 1)
    )
    candidate_starts = let(
        "codes",
        "sort_array(transform(hashes, (code, i) -> shiftleft(code, 31) | (i + 1)))",
        f"transform(filter(codes, (code, i) -> {has_duplicate_hash}), code -> int(code & {2**31 - 1}))",
    )
    ngram_struct = struct(phrase=f"array_join({ngram}, ' ')", start="start")
    is_duplicate = "w.phrase IN (get(ranked, i - 1).phrase, get(ranked, i + 1).phrase)"
    repeat_starts = let(
        "ranked",
        f"sort_array(transform({candidate_starts}, start -> {ngram_struct}))",
        f"sort_array(transform(filter(ranked, (w, i) -> {is_duplicate}), w -> w.start))",
    )
    newly_covered = (
        f"transform(found, (start, i) -> least({width}, start - get(found, i - 1)))"
    )
    n_covered = let(
        "found",
        repeat_starts,
        f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
    )
    count_expr = f"if(size(array_distinct(hashes)) < size(hashes), {n_covered}, 0)"
    return f"if(size({words}) > {width}, {let('hashes', hashes, count_expr)}, 0)"
