"""Test Lempel-Ziv substring deduplication against a reference that tracks every n-gram seen."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repocatalog.llm import lz_factors, queries
from repocatalog.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    run_sql,
    words_in,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

SHORT_WORDS = st.text("abc", max_size=40).map(" ".join)


def expand_span_positions(spans):
    return [
        span["start"] + offset for span in spans for offset in range(span["length"])
    ]


def flag_repeated_ngrams(texts, width):
    seen = set()
    for words in map(words_in, texts):
        flags = []
        for start in range(len(words) - width + 1):
            flags.append(tuple(words[start : start + width]) in seen)
            seen.add(tuple(words[start : start + width]))
        yield flags


def assert_removes_duplicate_spans(deduplicated_df, rows, width):
    expected = []
    for (doc_id, text), flags in zip(
        rows, flag_repeated_ngrams([text for _, text in rows], width)
    ):
        removed = {
            start + offset
            for start, flag in enumerate(flags)
            if flag
            for offset in range(width)
        }
        kept_words = [
            word for pos, word in enumerate(words_in(text)) if pos not in removed
        ]
        expected.append(
            (
                doc_id,
                kept_words,
                len(kept_words) + len(removed),
                len(removed),
                sorted(removed),
            )
        )
    assert expected == [
        (doc_id, words_in(text), *counts, expand_span_positions(spans))
        for doc_id, text, *counts, spans in collect_sorted_rows(deduplicated_df)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(SHORT_WORDS, min_size=1, max_size=6), st.integers(1, 5))
def test_lz_factorization_flags_exactly_the_repeated_windows(passages, width):
    actual = lz_factors.flag_repeated_windows(pa.array(passages), width)
    assert actual.tolist() == [
        flag for flags in flag_repeated_ngrams(passages, width) for flag in flags
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffix_index_finds_longest_previous_match(symbols):
    index = lz_factors._SuffixIndex(
        np.array(symbols), np.full(len(symbols), len(symbols))
    )
    assert index.longest_match(np.arange(len(symbols))).tolist() == [
        max(
            (len(commonprefix([symbols[n:], symbols[k:]])) for k in range(n)), default=0
        )
        for n in range(len(symbols))
    ]


def test_shared_documents_match_sql_reference(spark, data_dir):
    expected = run_sql(queries.load_sql("repeated_passages"), data_dir)
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("width", "block_passages"), [(20, 1000), (20, 3), (5, 1000), (1, 2)]
)
def test_deduplicates_copied_spliced_and_periodic_text(
    spark, as_if_large, width, block_passages
):
    rng = random.Random(width)
    source_words = generate_text(0, 300).split()
    texts = [" ".join(source_words)] * 40 + [f"w{n} " * n for n in range(18, 24)]
    texts += [
        " ".join(generate_text(n, n).split() * 30)[: 170 + n] for n in range(1, 25)
    ]
    for _ in range(80):
        starts = rng.choices(range(280), k=4)
        excerpts = [
            " ".join(source_words[start : start + rng.randint(8, 30)])
            for start in starts
        ]
        texts.append(
            f" {generate_text(rng.random(), rng.randint(0, 2))}\n".join(excerpts)
        )
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-20))
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), width, block_passages
    )
    assert_removes_duplicate_spans(deduplicated_df, rows, width)


def test_removes_repeat_spanning_lz_factor_boundary(spark):
    docs_df = documents(
        spark, [(1, "a b c d"), (2, "c d e"), (3, " x\ta b  c d e\ny\n\nz ")]
    )
    assert collect_sorted_rows(remove_repeated_passages(docs_df, width=3))[2] == (
        (3, " x\ty\n\nz ", 8, 5, [{"start": 1, "length": 5}])
    )


def test_handles_edge_case_rows(awkward, no_documents):
    texts = dict(row[:2] for row in make_edge_case_documents())
    rows = [(None, texts.pop(None)), *sorted(texts.items())]
    deduplicated_df = remove_repeated_passages(awkward)
    assert_removes_duplicate_spans(deduplicated_df, rows, 20)
    assert (
        collect_sorted_rows(
            deduplicated_df.filter("doc_id BETWEEN 1 AND 3"), "doc_id", "text"
        )
        == rows[2:5]
    )
    assert remove_repeated_passages(no_documents).isEmpty()


def test_full_texts_are_shuffled_once(spark, data_dir, as_if_large):
    assert (
        get_executed_plan(queries.repeated_passages(spark, data_dir)).count(
            "partial_max(text"
        )
        == 1
    )
