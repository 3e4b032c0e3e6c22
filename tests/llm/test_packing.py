"""Test token pieces against direct tokenizer output, and bin packing against a naive reference."""

import os
import zlib
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repocatalog.llm import queries, token_encoder
from repocatalog.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from repocatalog.llm.settings import get_tokenizer_path
from repocatalog.llm.token_encoder import TokenEncoder
from repocatalog.llm.tokens import tokenize_pieces
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.model.dataset import group_by_key
from tests.support import (
    assert_same_rows,
    make_df,
    collect_records,
    collect_sorted_rows,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
EDGE_CASE_TEXT = st.text("aSt'.,!<| \n1İΣÉß\u00a0\u0301\u030c…J")


def split_into_pieces(docs, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = np.array(token_ids[start : start + max_tokens], "<u4")
            metadata = {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": len(piece_tokens),
            }
            yield metadata | {
                "ids": piece_tokens.tobytes(),
                "ids_crc32": zlib.crc32(piece_tokens),
            }


def reference_bin_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        contents = []
        for length in list(unpacked):
            if sum(contents) + length <= capacity:
                contents.append(unpacked.pop(unpacked.index(length)))
        available = capacity - sum(contents[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if contents[-1] < sum(pair) <= available
        ]
        if pairs:
            unpacked = sorted([*unpacked, contents.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                contents.append(unpacked.pop(unpacked.index(length)))
        yield sorted(contents)


def count_gapless_sequences(rows, capacity):
    sequences = group_by_key(
        (row["sequence_id"], (row["offset"], row["length"])) for row in rows
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_histogram_packing_plan_matches_reference(lengths):
    plan = best_two_fit(np.bincount(np.array(lengths, int), minlength=21))
    bins = [
        sorted(contents.elements()) for contents, n_bins in plan for _ in range(n_bins)
    ]
    assert sorted(bins) == sorted(reference_bin_packing(lengths, 20))


def test_replacing_one_piece_with_two_reduces_sequence_count(spark, as_if_large):
    rows = [(n, 0, length) for n, length in enumerate([4, 3, 3] * 3000)]
    packed = collect_records(
        pack_pieces(make_df(spark, PIECES_SCHEMA, rows), capacity=10)
    )
    assert len(packed) == len(rows) and count_gapless_sequences(packed, 10) == 3000


def test_shared_documents_match_reference(spark, data_dir, shared_rows):
    docs = [(row["doc_id"], row["text"]) for row in shared_rows("documents")]
    expected = list(split_into_pieces(docs, get_tokenizer_path(), 4096))
    packed_df = queries.packed_pieces(spark, data_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = sum(row["length"] for row in expected) / 4096
    assert (
        count_gapless_sequences(collect_records(packed_df), 4096)
        < 1.005 * min_sequences + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(awkward, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected = list(
        split_into_pieces(
            (row[:2] for row in make_edge_case_documents()), tokenizer_path, 64
        )
    )
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_pieces(awkward, tokenizer_path, 64, 1)), 64
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    rows = collect_records(packed_df)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_gapless_sequences(rows, 64) == len(sequences)
    for row in rows:
        assert sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=255)),
        min_size=1,
        max_size=5,
    )
)
@example(["<|ENDOFTEXT|> J\u030c a<|endoftext|>.", "x" * 24, "1" * 11])
@example(["x" * 25, "1" * 11, "\x00" * 30])
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.goes_by_word
    assert encoder.encode(pa.array(texts)) == encoder.encode_whole(pa.array(texts))


def test_cache_slot_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(token_encoder, "_N_SLOTS", 16)
    encoder = TokenEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    for seed in range(20):
        texts = pa.array([generate_text(seed, 100)])
        assert encoder.goes_by_word and encoder.encode(texts) == encoder.encode_whole(
            texts
        )


def test_handles_empty_input(no_documents):
    assert pack_pieces(
        tokenize_pieces(no_documents, get_tokenizer_path(), 64, 1), 64
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=10)
