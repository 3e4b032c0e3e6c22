"""Test base quality statistics against plain Python, and robust estimates against NumPy."""

import re
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from repocatalog.llm import queries
from repocatalog.llm.quality_rules import evaluate_quality
from repocatalog.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import assert_same_rows, collect_records, collect_sorted_rows


def compute_base_statistics(doc_id, text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def make_points_df(spark, *cohorts):
    rows = [
        (cohort_id, *point)
        for cohort_id, cohort in enumerate(cohorts)
        for point in cohort.tolist()
    ]
    return spark.createDataFrame(rows, "cohort bigint, x double, y double")


def test_shared_documents_match_reference(spark, data_dir, shared_rows):
    actual = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_verdicts(spark, data_dir))
    }
    expected = [
        compute_base_statistics(row["doc_id"], row["text"])
        for row in shared_rows("documents")
    ]
    assert len(actual) == len(expected)
    assert all(row.items() <= actual[row["doc_id"]].items() for row in expected)
    assert not any(row["kept"] for row in actual.values() if row["base_failed"])
    labeled = [
        (label["quality"], actual[label["doc_id"]]) for label in shared_rows("labels")
    ]
    assert (
        fmean(
            row["kept"]
            for is_good, row in labeled
            if is_good and not row["base_failed"]
        )
        > 0.98
    )
    assert (
        fmean(
            row["kept"]
            for is_good, row in labeled
            if not is_good and not row["base_failed"]
        )
        < 0.15
    )


def reference_mcd_distances(texts):
    """Return reweighted minimum covariance determinant distances, using exact ranks in each C-step."""

    def extract_features(text):
        counts = compute_base_statistics(0, text)
        n_lines = len(list(filter(words_in, text.split("\n"))))
        n_words = counts["n_words"]
        n_chars = counts["word_chars"]
        numerators = [
            counts["n_symbols"],
            sum(map(str.isupper, text)),
            counts["n_dup_lines"],
        ]
        ratios = np.divide(
            [*numerators, counts["n_repeat_words"]],
            [n_chars, n_chars, n_lines, n_words],
        )
        return [
            np.log(n_chars / n_words) / 0.08,
            *np.arcsin(ratios**0.5) / [0.04, 0.06, 0.2, 0.2],
        ]

    def squared_mahalanobis(subset, consistency_factor):
        scatter = consistency_factor * np.cov(points[subset].T, bias=True) + np.eye(5)
        centered = points - points[subset].mean(axis=0)
        return (centered @ np.linalg.inv(scatter) * centered).sum(axis=1)

    points = np.array(list(map(extract_features, texts)))
    sq_distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    for _ in range(50):
        sq_distances = squared_mahalanobis(
            np.argsort(sq_distances)[: len(points) // 2 + 1], 1.9122
        )
    return squared_mahalanobis(sq_distances <= 12.8325, 1.0555) ** 0.5


def test_distances_and_verdicts_match_numpy_reference(spark, shared_rows):
    rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in shared_rows("documents")
    ]
    actual = {
        row["doc_id"]: row
        for row in collect_records(evaluate_quality(documents(spark, rows)))
    }
    for lang in {row[2] for row in rows}:
        texts = {
            n: text
            for n, text, doc_lang in rows
            if doc_lang == lang and not actual[n]["base_failed"]
        }
        for doc_id, distance in zip(texts, reference_mcd_distances(texts.values())):
            assert actual[doc_id]["distance"] == pytest.approx(
                distance, rel=0.01, abs=0.01
            )
            assert actual[doc_id]["kept"] == (distance**2 <= 25.745)


def test_handles_edge_case_rows(spark):
    eight_gram = "a b c d e f g h"
    rows = make_edge_case_documents() + [
        (20, "a " * 8),
        (21, "a " * 9),
        (22, f"{eight_gram} x {eight_gram} i\n \n \n<p>\n<p>\n<p>\r"),
        (23, f"{eight_gram} i {generate_text(1, 42)} {eight_gram} i"),
    ]
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [compute_base_statistics(*row[:2]) for row in rows]
    assert_same_rows(quality_df.select(*expected[0]), expected)
    assert (
        collect_sorted_rows(
            quality_df.filter("kept = base_failed OR base_failed != (distance IS NULL)")
        )
        == []
    )


def test_handles_empty_input(no_documents):
    assert evaluate_quality(no_documents).isEmpty()


def test_detects_outliers_per_source(spark):
    def make_table_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [
        (n, make_table_text(n) if n < 12 else generate_text(n, 200), "en", "essays")
        for n in range(30)
    ]
    rows += [
        (n, make_table_text(n) if n > 30 else generate_text(n, 200), "en", None)
        for n in range(30, 50)
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (n,) for n in (*range(12), 30)
    ]


def test_fitted_subset_minimizes_covariance_determinant(spark):
    rng = np.random.default_rng(1)
    inliers = rng.normal(0, 30, (7, 2)) @ [[1, 1], [0, 0.3]]
    cohort = np.vstack([inliers, rng.normal(900, 400, (5, 2))])
    subsets = (cohort[list(indices)] for indices in combinations(range(12), 7))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    estimator = RobustCovariance(["x", "y"])
    (actual,) = estimator.fit_subset(make_points_df(spark, cohort)).rows.collect()
    scatter = estimator._consistency(0.5) * np.cov(best_subset.T, bias=True) + np.eye(2)
    assert [actual.mean_x, actual.mean_y] == pytest.approx(best_subset.mean(axis=0))
    assert actual.log_det == pytest.approx(np.log(np.linalg.det(scatter)))
    precision = [actual.precision_x_x, actual.precision_x_y, actual.precision_y_y]
    assert precision == pytest.approx(np.linalg.inv(scatter)[np.triu_indices(2)])


def test_detects_multivariate_outliers_at_one_third_contamination(spark):
    rng = np.random.default_rng(2)
    inliers = rng.multivariate_normal([0, 0], [[10_000, 9900], [9900, 10_000]], 1000)
    cohort = np.vstack([inliers, rng.normal([80, -80], 25, (500, 2))])
    points_df = make_points_df(spark, cohort, np.zeros((5, 2)))
    estimator = RobustCovariance(["x", "y"])
    is_outlier = f"{estimator.squared_distance} > {chi_square_quantile(0.999, 2)}"
    outliers_df = points_df.join(estimator.fit(points_df).rows, "cohort").filter(
        is_outlier
    )
    assert 495 <= outliers_df.filter("x - y > 50").count() <= outliers_df.count() <= 510


@pytest.mark.parametrize(
    ("share", "degrees", "value"), [(0.95, 1, 3.841), (0.975, 5, 12.833)]
)
def test_chi_square_quantiles(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)
