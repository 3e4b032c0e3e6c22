"""Test token alignment against a reference that encodes whole texts and enumerates every link."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from repocatalog.llm import queries, tokenizer_pair
from repocatalog.llm.settings import ALIGNED_TOKENIZER_FILES, get_tokenizer_path
from repocatalog.llm.token_alignment import align_tokenizers, explode_groups
from tests.llm.corpus import make_edge_case_documents, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(b): b for b in PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(NON_PRINTABLE_BYTES)
}


def paths():
    return [get_tokenizer_path(file=file) for file in ALIGNED_TOKENIZER_FILES]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=paths()[1])


def get_aligned_groups(text):
    tokenizer_a, tokenizer_b = tokenizers()
    encoded = tokenizer_a.encode(f" {text or ''}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoded.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (list(accumulate(map(len, side))) for side in (a_bytes, b_bytes))
    shared_boundaries = set(a_ends) & set(b_ends)

    def group_tokens(ids, ends):
        groups = [[]]
        for token, end in zip(ids, ends):
            groups[-1].append(token)
            groups += [[]] if end in shared_boundaries else []
        return groups[:-1]

    return list(
        zip(group_tokens(encoded.ids, a_ends), group_tokens(b_ids, b_ends), strict=True)
    )


def decode_token_bytes(a_ids):
    return bytes(
        CHAR_TO_BYTE[char]
        for token_id in a_ids
        for char in tokenizers()[0].id_to_token(token_id)
    )


def brute_force_alignment(rows):
    """Return the expected per-document metrics and token pair counts."""
    groups = [get_aligned_groups(row[1]) for row in rows]
    links = [
        [link for group in doc_groups for link in product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def compute_metrics(row, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return {
            "doc_id": row[0],
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[0]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups": serialized,
            "group_ends": [
                end - 1
                for end in accumulate(len(decode_token_bytes(a)) for a, _ in groups)
            ],
            "groups_sha256": serialized and sha256(serialized.encode()).hexdigest(),
        }

    pairs = sorted(
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    )
    return list(map(compute_metrics, rows, groups, links)), pairs


def test_query_matches_brute_force(spark, data_dir, shared_rows):
    rows = [(row["doc_id"], row["text"]) for row in shared_rows("documents")]
    assert_same_rows(
        queries.token_alignments(spark, data_dir), brute_force_alignment(rows)[0]
    )


@pytest.mark.parametrize("max_broadcast_pairs", [1, 300, 10**6])
def test_edge_cases_match_brute_force_at_any_broadcast_limit(
    awkward, as_if_large, max_broadcast_pairs
):
    expected, expected_pairs = brute_force_alignment(make_edge_case_documents())
    result = align_tokenizers(awkward, *paths(), max_broadcast_pairs)
    assert_same_rows(result.documents, expected)
    assert collect_sorted_rows(result.pairs) == expected_pairs


def test_per_word_encoding_matches_whole_text_encoding(spark):
    rng = random.Random(1)
    whitespace = [*"     \t\n\r\x0b\x1c\x85\xa0 ᠎   　﻿"]
    parts = [
        *whitespace,
        *"aé1.'\x00—你😀ក",
        "'s",
        "the",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(6000)]
    rows = list(enumerate([*texts, "a▁b c", "a ▁", " ", "a "]))
    result = align_tokenizers(documents(spark, rows), *paths())
    assert_same_rows(result.documents, brute_force_alignment(rows)[0])


@pytest.mark.parametrize("memory_bytes", [0, 20_000, 1 << 20])
def test_word_cache_does_not_change_tokens(monkeypatch, memory_bytes):
    sizes = {"_BYTES_AT_A_TIME": 2000, "_BYTES_PER_SLICE": 700, "_BYTES_PER_PART": 5000}
    for name, n_bytes in (sizes | {"_MEMORY_BYTES": memory_bytes}).items():
        monkeypatch.setattr(tokenizer_pair, name, n_bytes)
    a_file, b_file = map(Path, paths())
    pair = tokenizer_pair.TokenizerPair(a_file.read_text("utf-8"), b_file.read_bytes())
    texts = [generate_text(n % 40, 50) for n in range(100)]
    slices = pair.encode([pa.record_batch({"text": texts})])
    assert [ids for _, a, b in slices for ids in zip(a.to_pylist(), b.to_pylist())] == [
        tuple(sum(side, []) for side in zip(*get_aligned_groups(text)))
        for text in texts
    ]


def test_aligns_long_groups_and_many_duplicate_documents(spark):
    runs = [
        symbol * n for symbol in ("a", "=", "0", " ", "ab", "😀") for n in (255, 1001)
    ]
    rows = list(enumerate([*runs, *[generate_text(1, 30)] * 500, generate_text(2, 30)]))
    result = align_tokenizers(documents(spark, rows), *paths())
    assert_same_rows(result.documents, brute_force_alignment(rows)[0])


def test_exploded_groups_decode_to_their_byte_ranges(spark):
    texts = [
        None,
        "1 é😀 unbelievably",
        "",
        "a▁b",
        generate_text(1, 300),
        "\n你好",
        None,
    ]
    aligned_df = align_tokenizers(
        documents(spark, list(enumerate(texts))), *paths()
    ).documents
    group_rows = collect_sorted_rows(
        explode_groups(aligned_df),
        "doc_id",
        "group_no",
        "a_ids",
        "b_ids",
        "start",
        "end",
    )
    assert [row[:4] for row in group_rows] == [
        (doc_id, group_no, *group)
        for doc_id, text in enumerate(texts)
        for group_no, group in enumerate(get_aligned_groups(text))
    ]
    for doc_id, group_no, a_ids, _, start, end in group_rows:
        assert (
            decode_token_bytes(a_ids)
            == b" " * (group_no == 0) + texts[doc_id].encode()[start:end]
        )


@pytest.mark.parametrize("details", [[], ["array_max(group_ends) AS n_bytes"]])
def test_returns_only_requested_detail_columns(spark, details):
    result = align_tokenizers(
        documents(spark, [(1, "the end")]), *paths(), details=details
    )
    assert collect_sorted_rows(result.documents) == [
        (1, 2, 2, 2, 2, 2, 2, *[7] * len(details))
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_has_no_alignments(spark, rows):
    result = align_tokenizers(documents(spark, rows), *paths())
    assert collect_sorted_rows(result.documents) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "", []) for doc_id, _ in rows
    ]
    assert result.pairs.isEmpty() and explode_groups(result.documents).isEmpty()
