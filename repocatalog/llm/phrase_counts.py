"""Compute exact per-language counts of all short phrases (word n-grams) in a corpus.

Each task counts the phrases in a slice of text and hash-partitions them into buckets, emitting one
compressed run per bucket. A phrase maps to one bucket and appears at most once per run, so frequent
words and phrases cannot cause skew. If there are too many buckets to produce well-filled runs,
partitioning takes multiple passes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from repocatalog.llm.batches import lengths_to_offsets, find_runs, slice_text_batches
from repocatalog.llm.words import encode_utf8, split_words
from repocatalog.operators.balance import spread
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

# Bytes of text per slice. A bucket holds roughly as many phrases as a slice.
SLICE_BYTES = 3 << 20
MAX_FAN_OUT = 8192

_BUCKETS_PER_TASK = 4
_DELIMITERS_TO_PERIODS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_RUN_SCHEMA = "lang string, bucket bigint, phrases binary, counts binary"
_TOTAL_SCHEMA = "lang string, phrase binary, count bigint"


class _PhraseCounts(NamedTuple):
    """Counts of distinct phrases in a language. A period, never a word, denotes the empty phrase."""

    lang: str
    phrases: pa.BinaryArray
    counts: np.ndarray


def count_phrases(
    docs_df: DataFrame,
    max_words: int,
    min_count: int,
    slice_bytes: int = SLICE_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `words` and `count`. ASCII letters are lowercased. Words are split on spaces and
    tabs, and phrases never cross a line break or any of `.,;:!?`. Overlapping occurrences are all
    counted. The empty phrase holds the language's total word count. A null language becomes `und`.
    `slice_bytes` and `max_fan_out` only affect the execution plan.
    """
    texts_df = docs_df.selectExpr("coalesce(lang, 'und') AS lang", "text")
    n_bytes = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = n_bytes // slice_bytes + 1
    n_passes = max(math.ceil(math.log(n_buckets, max_fan_out)), 1)
    fan_out = math.ceil(n_buckets ** (1 / n_passes))
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_buckets // _BUCKETS_PER_TASK, min(n_buckets, parallelism))

    def shuffle_runs(runs_df: DataFrame, n_salts: int) -> DataFrame:
        salted_df = runs_df.selectExpr(
            "*", f"pmod(xxhash64(phrases), {n_salts}) AS share"
        )
        shuffle_keys = ("bucket", "share", "lang")
        return salted_df.repartition(n_tasks, *shuffle_keys).sortWithinPartitions(
            *shuffle_keys
        )

    def count_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _hash_partition_counts(
            _count_slice_phrases(slice_text_batches(batches, slice_bytes), max_words),
            fan_out,
        )

    def merge_and_repartition(
        batches: Iterator[pa.RecordBatch], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        return _hash_partition_counts(
            _sum_bucket_counts(batches), fan_out ** (pass_index + 1)
        )

    def merge_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases, counts in _sum_bucket_counts(batches):
            frequent = np.flatnonzero(counts >= min_count)
            arrays = [
                pa.repeat(lang, len(frequent)),
                phrases.take(frequent),
                counts[frequent],
            ]
            yield pa.record_batch(arrays, ["lang", "phrase", "count"])

    runs_df = spread(texts_df).mapInArrow(count_and_partition, _RUN_SCHEMA)
    for pass_index in range(1, n_passes):
        shuffled_df = shuffle_runs(runs_df, fan_out ** (n_passes - pass_index))
        runs_df = shuffled_df.mapInArrow(
            partial(merge_and_repartition, pass_index=pass_index), _RUN_SCHEMA
        )
    totals_df = shuffle_runs(runs_df, 1).mapInArrow(merge_and_filter, _TOTAL_SCHEMA)
    words_expr = "array_remove(split(string(phrase), ' '), '.') AS words"
    return totals_df.selectExpr("lang", words_expr, "count")


def _count_slice_phrases(
    slices: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[_PhraseCounts]:
    for batch in slices:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            phrases, counts = zip(*_count_phrases_by_length(texts, max_words))
            all_phrases = pa.concat_arrays(phrases).cast(pa.binary())
            yield _PhraseCounts(lang.as_py(), all_phrases, np.concatenate(counts))


def _count_phrases_by_length(
    texts: pa.Array, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    normalized = (
        b".".join([*encode_utf8(texts), b""]).lower().translate(_DELIMITERS_TO_PERIODS)
    )
    words = split_words(pa.array([normalized.replace(b".", b" . ")]).view(pa.string()))
    is_word = words.ids != words.ids[-1]
    starts = np.flatnonzero(is_word)
    yield pa.array(["."]), np.array([len(starts)])

    # Equal phrases share an ID. A longer phrase's ID is derived from its prefix ID and last word.
    phrase_ids = np.zeros(len(starts), np.int64)
    for offset in range(max_words):
        can_extend = is_word[starts + offset]
        starts = starts[can_extend]
        phrase_ids = phrase_ids[can_extend].astype(np.int64)
        keys = pa.array(phrase_ids * len(words.vocabulary) + words.ids[starts + offset])
        phrase_ids = keys.dictionary_encode().indices.to_numpy()
        counts = np.bincount(phrase_ids)
        start_by_id = np.empty_like(counts)
        start_by_id[phrase_ids] = starts
        parts = (
            words.vocabulary.take(words.ids[start_by_id + n]) for n in range(offset + 1)
        )
        yield pc.binary_join_element_wise(*parts, " "), counts


def _hash_partition_counts(
    partial_counts: Iterable[_PhraseCounts], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    compress = ZstdCompressor(level=1).compress
    for lang, phrases, counts in partial_counts:
        hashes = map(xxh3_64_intdigest, phrases.to_numpy(zero_copy_only=False))
        buckets = (np.fromiter(hashes, np.uint64, len(phrases)) % n_buckets).astype(
            np.int64
        )
        order = np.argsort(buckets)
        starts, sizes = find_runs(buckets := buckets[order])
        offsets, counts = lengths_to_offsets(sizes), counts[order]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(offsets, phrases.take(order)), b"\n"
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(starts)),
                "bucket": buckets[starts],
                "phrases": list(map(compress, lines.to_numpy(zero_copy_only=False))),
                "counts": [
                    compress(counts[start:end]) for start, end in pairwise(offsets)
                ],
            }
        )


def _sum_bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[_PhraseCounts]:
    """Merge each bucket's runs incrementally, so memory grows only with the distinct phrases."""
    decompress = ZstdDecompressor().decompress
    sorted_runs = (run for batch in batches for run in batch.to_pylist())
    for (*_, lang), group in groupby(
        sorted_runs, itemgetter("bucket", "share", "lang")
    ):
        total = _PhraseCounts(lang, pa.array([], pa.binary()), np.empty(0, np.int64))
        lines, counts = [], bytearray()
        for run in group:
            if len(counts) > max(total.counts.nbytes, 4 * SLICE_BYTES):
                total = _merge_counts(total, lines, counts)
                lines = []
                counts = bytearray()
            lines.append(decompress(run["phrases"]))
            counts += decompress(run["counts"])
        yield _merge_counts(total, lines, counts)


def _merge_counts(
    total: _PhraseCounts, lines: list[bytes], counts: bytearray
) -> _PhraseCounts:
    phrases = pc.split_pattern(pa.array(lines, pa.binary()), b"\n").flatten()
    encoded = pa.concat_arrays([total.phrases, phrases]).dictionary_encode()
    merged_counts = np.zeros(len(encoded.dictionary), np.int64)
    partial_counts = np.append(total.counts, np.frombuffer(counts, np.int64))
    np.add.at(merged_counts, encoded.indices.to_numpy(), partial_counts)
    return _PhraseCounts(total.lang, encoded.dictionary, merged_counts)
