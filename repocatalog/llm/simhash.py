"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Finding the groups reads the texts once and never shuffles them. Fingerprints are deduplicated
before the search, and each task merges the edges it finds into star graphs.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from repocatalog.functions.sql import Sql, columns, alias_expressions
from repocatalog.llm.batches import (
    lengths_to_segment_ids,
    find_runs,
    slice_text_batches,
    rebatch_by_key,
)
from repocatalog.llm.gray_index import GrayIndex
from repocatalog.llm.words import encode_utf8
from repocatalog.operators.balance import join_aggregate, spread
from repocatalog.operators.graphs import connected_components, merge_locally
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Buckets with more distinct fingerprints than this are split further, without losing any edges.
BUCKET_SIZE = 16_384

_MAX_BATCH_SHINGLES = np.iinfo(np.uint16).max


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`.
    `component_id` is the smallest id in the document's connected component, including its own.

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are
    preserved. Rows with a null id are assigned to a group but do not determine its `component_id`,
    which is null if all ids in the group are null. Long texts are not truncated. Columns other than
    `doc_id` and `text` are ignored, and empty input gives empty output.
    """
    hashed_df = checkpoint(compute_fingerprints(docs, shingle_words)).rows
    distinct_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(*columns(first_id="min(doc_id)"))
    ).rows
    components_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    )
    members_df = distinct_df.join(
        components_df, expr("fingerprint = node"), "left"
    ).selectExpr(
        "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
    )
    min_ids_df = members_df.groupBy("component").agg(
        *columns(component_id="min(first_id)")
    )
    groups_df = join_aggregate(
        hashed_df, join_aggregate(members_df, min_ids_df, "component"), "fingerprint"
    )
    return groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    rows_by_id = groups_df.filter("doc_id IS NOT NULL").groupBy("doc_id")
    counts_df = rows_by_id.agg(
        *columns(n_rows="count(*)", n_heads="count_if(doc_id = component_id)")
    )
    duplicate_ids = checkpoint(
        counts_df.filter("n_rows > 1 OR n_heads = 0"),
        n_repeated_heads="count_if(n_heads > 0)",
    )
    valid_df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "struct(*) AS doc"
    )
    deduped_df = valid_df.join(duplicate_ids.lookup, "doc_id", "left_anti")
    if duplicate_ids.measures["n_repeated_heads"]:
        repeated_df = valid_df.join(
            duplicate_ids.lookup.filter("n_heads > 0"), "doc_id", "left_semi"
        )
        max_by_text = columns(doc="max_by(doc, struct(doc.text))")
        deduped_df = deduped_df.union(repeated_df.groupBy("doc_id").agg(*max_by_text))
    return deduped_df.select("doc.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each `doc_id` with its 64-bit SimHash `fingerprint` as a `bigint`.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. A shingle is
    `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms
    a single shingle.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            buffer = b"".join(
                _simhash(text, shingle_words) for text in encode_utf8(batch["text"])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(buffer, np.int64),
                }
            )

    texts_df = spread(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts_df.mapInArrow(hash_batches, "doc_id bigint, fingerprint bigint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _MAX_BATCH_SHINGLES), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def build_fingerprint_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build `src`, `dst` edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """

    def find_near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            _, sizes = find_runs(batch["bucket"].to_numpy())
            index = GrayIndex(
                batch["fingerprint"].to_numpy().view(np.uint64),
                lengths_to_segment_ids(sizes),
            )
            for src, dst in index.near_pairs(max_distance):
                yield pa.record_batch(
                    {"src": src.view(np.int64), "dst": dst.view(np.int64)}
                )

    bucketed_df = _assign_buckets(distinct_df, max_distance, bucket_size)
    partitioned_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        lambda b: merge_locally(find_near_pairs(b)), "src bigint, dst bigint"
    )


def _assign_buckets(
    distinct_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Replicate each `fingerprint` into bounded-size buckets so that near duplicates share a `bucket`.

    Bits are assigned round-robin to `max_distance + 1` bands. By the pigeonhole principle, near
    duplicates match on at least one whole band, whose value determines the bucket key. Oversized
    buckets are split the same way, using the bits that still vary within them.
    """
    n_bands = max_distance + 1
    band_masks = {
        f"part_{n}": _partition_bits("varying", n, n_bands) for n in range(n_bands)
    }

    def split_buckets(df: DataFrame, parent: Sql, masks: Iterable[Sql]) -> DataFrame:
        bucket_keys = ", ".join(
            f"xxhash64({parent}, {mask}, fingerprint & {mask})" for mask in masks
        )
        return df.selectExpr(f"explode(array({bucket_keys})) AS bucket", "fingerprint")

    initial_masks = (
        f"{np.sum(1 << np.arange(n, 64, n_bands))}L" for n in range(n_bands)
    )
    bucketed_df = split_buckets(distinct_df, "0L", initial_masks)
    finalized_dfs = []
    while True:
        stats_df = bucketed_df.groupBy("bucket").agg(
            *columns(
                size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
            )
        )
        needs_split = f"size > {bucket_size} AND bit_count(varying) >= {n_bands}"
        oversized = checkpoint(
            stats_df.filter(needs_split).selectExpr(
                "bucket", *alias_expressions(**band_masks)
            )
        )
        if not oversized.n_rows:
            return reduce(DataFrame.unionByName, finalized_dfs, bucketed_df)
        finalized_dfs.append(bucketed_df.join(oversized.lookup, "bucket", "left_anti"))
        bucketed_df = split_buckets(
            bucketed_df.join(oversized.lookup, "bucket"), "bucket", band_masks
        )


def _partition_bits(bits: Sql, band: int, n_bands: int) -> Sql:
    """Build one band's mask, assigning set bits round-robin starting from the least significant."""
    is_in_band = f"bit_count({bits} & ~shiftleft(-1L, place)) % {n_bands} = {band}"
    next_mask = f"if({is_in_band}, held | shiftleft(1L, place), held)"
    return f"{bits} & aggregate(sequence(0, 63), 0L, (held, place) -> {next_mask})"
