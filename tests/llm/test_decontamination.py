"""Test spaced-seed decontamination against brute-force alignment. Benchmark items are synthetic."""

import random

import numpy as np
import pytest
import regex

from repocatalog.llm import decontamination, queries
from repocatalog.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from repocatalog.llm.tables import BENCHMARK
from tests.llm.corpus import make_edge_case_documents, documents, generate_text
from tests.support import make_df, collect_sorted_rows


def reference_tokenize(text):
    return regex.findall(r"(?V1)\p{Han}|[[\p{L}\p{M}\p{N}]--\p{Han}]+", text.lower())


def find_overlap(text, item, rule):
    doc_tokens = reference_tokenize(text)
    item_tokens = reference_tokenize(item)
    width = min(rule.window, len(item_tokens))
    if len(doc_tokens) < width:
        return None
    windows = [
        np.lib.stride_tricks.sliding_window_view(tokens, width)
        for tokens in (doc_tokens, item_tokens)
    ]
    distances = (windows[0][:, np.newaxis] != windows[1]).sum(axis=2).min(axis=1)
    starts = np.flatnonzero(distances / width <= rule.max_substitutions / rule.window)
    return (
        (starts[0], starts[-1] + width, width, distances.min()) if len(starts) else None
    )


@pytest.mark.parametrize("crowded_places", [0, 1000])
@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(11, 3, ("1101",))])
def test_edited_excerpt_overlaps_match_brute_force(
    spark, as_if_large, monkeypatch, rule, crowded_places
):
    monkeypatch.setattr(decontamination, "CROWDED_PLACES", crowded_places)
    rng = random.Random(5)
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate([*range(1, 15), 30, 45])
    ]
    rows = []
    for doc_id in range(250):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 0, 3]) :]
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3])
        edited = " ".join(
            "swapped" if rng.random() < edit_rate else word for word in words
        )
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 1, 20])) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {edited} {suffix}"))
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), make_df(spark, BENCHMARK, items), rule
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in rows
        for item_id, item in items
        if (overlap := find_overlap(text, item, rule))
    ]
    assert collect_sorted_rows(overlaps_df) == expected
    assert {row[-1] for row in expected} == set(range(rule.max_substitutions + 1))


def test_common_phrase_does_not_mask_contamination(spark):
    phrase = "which of the following statements is true"
    n_rows = 522
    items = [(n, f"{phrase} {generate_text(n, 10, 'fi')}") for n in range(n_rows)]
    rows = [
        (n, f"{phrase} {generate_text(n, 10)}") if n % 50 else items[n]
        for n in range(n_rows)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), make_df(spark, BENCHMARK, items)
    )
    assert collect_sorted_rows(overlaps_df) == [
        (n, n, 0, 17, 13, 0) for n in range(0, n_rows, 50)
    ]


@pytest.mark.parametrize("n_shared", [7, 10, 15])
def test_join_output_scales_linearly_despite_common_phrase(spark, work_of, n_shared):
    def make_rows(n_rows, prefix):
        return [
            (n, f"{generate_text(0, n_shared)} " + f"{prefix}{n} " * 9)
            for n in range(n_rows)
        ]

    def count_joined_rows(n_rows):
        tables = documents(spark, make_rows(n_rows, "d")), make_df(
            spark, BENCHMARK, make_rows(n_rows, "q")
        )
        profile = work_of(
            lambda: collect_sorted_rows(
                flag_contamination(*tables), "item_id", "match_tokens"
            )
        )
        assert profile.result == [(0, 13) if n_shared > 10 else (None, 0)] * n_rows
        return profile.rows_from("Join")

    assert count_joined_rows(400) < 2.2 * count_joined_rows(200)


def test_large_benchmark_is_not_broadcast(spark, tmp_path, work_of):
    items = [(n, generate_text(n, 60)) for n in range(3000)]
    make_df(spark, BENCHMARK, items).write.parquet(str(tmp_path / "items"))
    tables = documents(spark, [items[77]]), spark.read.parquet(str(tmp_path / "items"))
    profile = work_of(lambda: collect_sorted_rows(flag_contamination(*tables)))
    assert profile.result == [(77, True, 77, 13)]
    joins = (
        node["simpleString"] for node, _ in profile.nodes if "Join" in node["nodeName"]
    )
    seed_join_strategies = {
        join.split()[0] for join in joins if "[seed#" in join and "Inner" in join
    }
    assert seed_join_strategies == {"SortMergeJoin"}


def test_detects_short_and_chinese_items_and_filters_by_match_length(spark):
    items = [
        "What is the capital city of Australia?",
        "请问下列哪一项最能说明植物在白天进行光合作用时吸收二氧化碳并释放氧气的原因？",
        "Who wrote the novel about a white whale",
        "Green tea",
    ]
    texts = [
        f"A quiz. {items[0]} Send it in.",
        f"今天的作业{items[1].replace('白天', '夜里')}请回答",
        "So who wrote the book about a white whale, then?",
        "They drink green tea.",
        "What is the largest lake of Australia?",
    ]
    tables = documents(spark, enumerate(texts)), make_df(
        spark, BENCHMARK, enumerate(items)
    )
    assert [row[2:] for row in collect_sorted_rows(flag_contamination(*tables))] == [
        (0, 7),
        (1, 13),
        (2, 8),
        (3, 2),
        (None, 0),
    ]
    assert collect_sorted_rows(
        drop_contaminated(*tables, min_match_tokens=5), "doc_id"
    ) == [(3,), (4,)]


def test_shared_documents_match_reference(spark, data_dir, shared_rows):
    items = [
        " ".join(reference_tokenize(row["text"])) for row in shared_rows("benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(reference_tokenize(row["text"]))
        for row in shared_rows("documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
    )
    assert actual == expected and any(flag for _, flag in actual)


def test_handles_edge_case_rows(spark, awkward):
    suffix = " ".join(generate_text(6, 70_000).split()[-13:])
    noisy_text = generate_text(7, 60).upper().replace(" ", "!!\n")
    items = [
        (1, None),
        (2, ""),
        (4, suffix),
        (3, suffix),
        (5, noisy_text),
        (None, generate_text(11, 30)),
    ]
    benchmark_df = make_df(spark, BENCHMARK, items).selectExpr(
        "*", "0 AS doc_id", "0 AS tokens"
    )
    flags = collect_sorted_rows(flag_contamination(awkward, benchmark_df))
    assert len(flags) == len(make_edge_case_documents())
    assert [(row[0], *row[2:]) for row in flags if row[1]] == [
        (None, None, 13),
        (6, 3, 13),
        (7, 5, 13),
        (7, 5, 13),
        (8, 5, 13),
    ]
    overlaps_df = find_benchmark_overlaps(awkward, benchmark_df)
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == [
        (None, None),
        (6, 3),
        (7, 5),
        (8, 5),
    ]
    clean_df = drop_contaminated(awkward, benchmark_df)
    assert clean_df.columns == awkward.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        row[:1] for row in flags if not row[1]
    ]


def test_handles_empty_tables(spark, awkward, no_documents):
    assert (
        drop_contaminated(awkward, make_df(spark, BENCHMARK, [])).count()
        == awkward.count()
    )
    benchmark_df = make_df(spark, BENCHMARK, [(1, generate_text(1, 20))])
    assert flag_contamination(no_documents, benchmark_df).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("1111111",))
