"""Test SimHash near-duplicate groups and the Gray code index against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from repocatalog.llm import queries, simhash
from repocatalog.llm.gray_index import GrayIndex, gray_rank
from repocatalog.operators.graphs import connected_components
from tests.llm.corpus import (
    make_edge_case_documents,
    documents,
    generate_text,
    words_in,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def reference_simhash(text):
    words = words_in("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def group_fingerprints(fingerprints, max_distance=4):
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def label_near_duplicates(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    groups = group_fingerprints(fp for _, fp in fingerprints)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def make_clustered_fingerprints(seed, n_centers, samples_per_center):
    rng = random.Random(seed)
    return {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_centers))]
        for _ in range(samples_per_center)
    }


def test_shared_documents_match_reference(spark, data_dir, shared_rows):
    expected = label_near_duplicates(
        (row["doc_id"], row["text"]) for row in shared_rows("documents")
    )
    actual = collect_sorted_rows(queries.near_duplicates(spark, data_dir))
    assert actual == sorted(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
    assert any(doc_id != component_id for doc_id, _, component_id in actual)


def test_handles_edge_case_rows(awkward):
    expected = [
        {"doc_id": doc_id, "fingerprint": signed(fp), "component_id": component_id}
        for doc_id, fp, component_id in label_near_duplicates(
            row[:2] for row in make_edge_case_documents()
        )
    ]
    assert_same_rows(simhash.find_near_duplicate_groups(awkward), expected)


def test_keeps_one_row_per_group_with_all_columns(awkward):
    deduplicated_df = simhash.drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (-9, 1, 4, 5, 6, 7, 2**62)
    ]


def test_removes_near_duplicate_with_minor_edits(spark):
    text = generate_text(1, 3000)
    docs_df = documents(
        spark,
        [(3, text.upper()), (2, f"{text} postscript"), (5, generate_text(2, 3000))],
    )
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs_df), "doc_id") == [
        (2,),
        (5,),
    ]


def test_handles_empty_input(no_documents):
    assert simhash.drop_near_duplicates(no_documents).isEmpty()


def test_gray_rank_inverts_gray_encoding():
    ranks = np.array([0, 1, 2, 3, 2**40 - 1, 2**40, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_index_finds_each_near_pair_within_a_bucket_once(max_distance):
    fingerprints = sorted(make_clustered_fingerprints(max_distance, 10, 40))
    index = GrayIndex(
        np.array(fingerprints, np.uint64), np.array([fp % 3 for fp in fingerprints])
    )
    chunks = index.near_pairs(max_distance)
    actual = [sorted(map(int, pair)) for chunk in chunks for pair in zip(*chunk)]
    assert sorted(actual) == [
        [left, right]
        for left, right in combinations(fingerprints, 2)
        if left % 3 == right % 3 and (left ^ right).bit_count() <= max_distance
    ]


def test_splitting_skewed_buckets_caps_size_and_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(1, 2, 120)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(signed(fp),) for fp in fingerprints]
    )
    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, 4, bucket_size=40)
        .groupBy("bucket")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(bucket_sizes_df)) <= 40
    components_df = connected_components(
        simhash.build_fingerprint_edges(fingerprints_df, 4, bucket_size=40)
    )
    assert dict(collect_sorted_rows(components_df)) == {
        signed(fp): min(map(signed, group))
        for fp, group in group_fingerprints(fingerprints).items()
        if len(group) > 1
    }
