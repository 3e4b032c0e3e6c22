"""Test the subword classifier: held-out accuracy, training/scoring feature parity and edge cases."""

import zlib
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from repocatalog.llm import quality_classifier, queries
from repocatalog.llm.quality_classifier import (
    TrainingConfig,
    score_documents,
    train_classifier,
)
from repocatalog.llm.subword_model import (
    HashedFeatures,
    SubwordModel,
    predict_probabilities,
    softmax,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    words_in,
)
from tests.support import make_df, collect_sorted_rows

FAST_TRAINING = TrainingConfig(n_buckets=1 << 12, epochs=2, min_steps=300)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def test_held_out_accuracy(spark, data_dir, shared_rows):
    labels = {row["doc_id"]: row["quality"] for row in shared_rows("labels")}
    actual = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    doc_ids = sorted(row["doc_id"] for row in shared_rows("documents"))
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in doc_ids
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in actual
    )
    for label in (0, 1):
        held_out = [row for row in actual if row[1] and labels.get(row[0]) == label]
        assert fmean(row[3] == label for row in held_out) > 0.9


def test_scores_match_softmax_classifier_on_mean_embeddings():
    texts = pa.array(["ab ab þú", None, "", generate_text(1, 50)])
    model = SubwordModel.untrained(1 << 16, 4, 2)
    model = model.with_parameters(
        np.random.default_rng(1).normal(size=len(model.parameters))
    )
    buckets, weights = (
        array.to_pylist() for array in HashedFeatures(texts, 1 << 16).bags()
    )
    mean_embeddings = np.array(
        [w @ model.embeddings[indices] for indices, w in zip(buckets, weights)]
    )
    expected = softmax(mean_embeddings @ model.output + model.bias)
    assert predict_probabilities(texts, model.bucket_logits()) == pytest.approx(
        expected, abs=1e-6
    )
    # 24 features: 3 two-letter words with 6 character n-grams each, 2 word bigrams and end-of-text.
    assert sorted(round(weight * 24) for weight in weights[0]) == [1] * 10 + [2] * 7


def test_hashed_features_match_python_reference():
    multiplier, n_buckets = 0x9E3779B97F4A7C15, 1000

    def compute_feature_weights(text):
        word_hashes = [xxh3_64_intdigest(word.encode()) for word in words_in(text)]
        ngram_hashes = [
            sum(
                ord(char) * multiplier**n
                for n, char in enumerate(padded[start : start + size][::-1])
            )
            for padded in (f" {word} " for word in words_in(text))
            for size in (2, 3, 4)
            for start in range(len(padded) - size + 1)
        ]
        hashes = [
            *word_hashes,
            *ngram_hashes,
            *(second - first for first, second in pairwise(word_hashes)),
        ]
        buckets = [
            1,
            *((value * multiplier % 2**64 >> 32) * n_buckets >> 32 for value in hashes),
        ]
        return {
            bucket: count / len(buckets) for bucket, count in Counter(buckets).items()
        }

    texts = [None, "", "a", " Þú 😀\tab ab\n", generate_text(1, 200)]
    buckets, weights = (
        array.to_pylist() for array in HashedFeatures(pa.array(texts), n_buckets).bags()
    )
    for text, actual in zip(texts, map(zip, buckets, weights)):
        assert dict(actual) == pytest.approx(compute_feature_weights(text))


def test_sgd_step_matches_numerical_gradient():
    buckets = np.array([0, 3, 4])
    weights = np.array([0.5, 0.2, 0.3])
    label = 1
    learning_rate = 0.3
    template = SubwordModel.untrained(6, 4, 3)
    initial = np.random.default_rng(2).normal(size=len(template.parameters))

    def loss(parameters):
        model = template.with_parameters(parameters)
        logits = weights @ model.embeddings[buckets] @ model.output + model.bias
        return np.log(np.exp(logits).sum()) - logits[label]

    partials = [
        (loss(initial + d) - loss(initial - d)) / 2e-6
        for d in 1e-6 * np.eye(len(initial))
    ]
    gradient = template.with_parameters(np.array(partials))
    learner = template.with_parameters(initial.copy())
    hidden = weights @ learner.embeddings[buckets]
    learner.learn(buckets, weights, label, learning_rate)
    step = template.with_parameters((initial - learner.parameters) / learning_rate)
    assert step.embeddings == pytest.approx(
        gradient.embeddings / (weights @ weights), abs=1e-6
    )
    assert step.output == pytest.approx(
        0.1 * gradient.output / (1 + hidden @ hidden), abs=1e-6
    )
    assert step.bias == pytest.approx(0.1 * gradient.bias, abs=1e-6)


def test_sharded_training_learns_suffixes_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_SHARD", 20)
    rows = [
        (n, generate_text(n, 20).replace(" ", " " if n % 2 else "$$ "))
        for n in range(100)
    ]
    docs_df = documents(spark, rows)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(60)])
    model = train_classifier(docs_df, labels_df, FAST_TRAINING)
    assert all(
        round(score) == n % 2
        for n, score in collect_sorted_rows(score_documents(docs_df, model))
    )
    retrained = train_classifier(
        docs_df.filter("doc_id < 60").repartition(5), labels_df, FAST_TRAINING
    )
    assert (retrained.parameters == model.parameters).all()


def test_handles_edge_case_rows(spark, awkward):
    labels = [(1, 0), (2, 0), (4, None), (5, 7), (6, 1), (7, 1), (-9, 1), (-9, 0)]
    labels += [(None, 1), (77, 0)]
    model = train_classifier(
        awkward,
        make_labels_df(spark, labels).selectExpr("*", "'' AS text"),
        FAST_TRAINING,
    )
    actual = collect_sorted_rows(score_documents(awkward, model))
    scores = dict(actual)
    assert len(actual) == len(make_edge_case_documents())
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[7] == scores[8]
    assert scores[-9] < 0.5


def test_handles_empty_tables(spark, awkward, no_documents):
    model = train_classifier(no_documents, make_labels_df(spark, []), FAST_TRAINING)
    assert set(collect_sorted_rows(score_documents(awkward, model), "score")) == {
        (0.5,)
    }
    assert score_documents(no_documents, model).isEmpty()


def test_unmatched_labels_do_not_count_toward_max_examples(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 30, "en" if n % 2 else "fi")) for n in range(20)]
    )
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS label")
    model = train_classifier(
        docs_df, labels_df, TrainingConfig(max_examples=20, n_buckets=4096, epochs=2)
    )
    scores = collect_sorted_rows(score_documents(docs_df, model))
    assert [score > 0.5 for _, score in scores] == [False, True] * 10
