"""Substring deduplication across the corpus using relative Lempel-Ziv (LZ) factorization.

Factorizing every document against every block of the corpus would take quadratic time, so reference
blocks are keyed by content, and text is compared only with the block that can hold its long factors:

1. A window's anchor is its minimum shingle hash, so identical windows have the same anchor.
   Anchors are counted. Text whose anchor occurs once cannot be a duplicate and is skipped.
2. Each task factorizes its remaining text against itself, which resolves local duplicates.
3. The rest is shuffled to its anchor's block and factorized against all earlier text there. To
   avoid skew, windows with a hot anchor are keyed by their full hash and a salt instead. The first
   occurrences from each salt are then compared in a second pass.

The result is exact. Hashes only determine where text is compared.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from repocatalog.functions.sql import columns
from repocatalog.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    find_runs,
    splitmix64,
    slice_text_batches,
    rebatch_by_key,
)
from repocatalog.llm.lz_factors import flag_repeated_windows
from repocatalog.llm.words import encode_utf8
from repocatalog.operators.balance import join_aggregate
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

WINDOW_WORDS = 20
# Anchors with more passages than this are salted to split their block. No duplicates are missed.
BLOCK_PASSAGES = 1000

_NUM_SALTS = 4096
_ANCHORS_SCHEMA = "doc_id bigint, anchors array<bigint>"
# A null `text` marks a confirmed factor. `last_block` is set only for salted passages.
_PASSAGE_SCHEMA = "doc_id bigint, start int, n_windows int, text string, block bigint, last_block bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " spans array<struct<start: bigint, length: bigint>>"
)
_PADDING = b" " * 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, max_block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, `n_words`, `n_removed` and removed `spans`.

    A word is removed, along with its trailing whitespace, if a window of `width` words containing
    it also starts earlier: in a document with a smaller id, or earlier in the same document. Spans
    use zero-based word positions.

    A null text stays null and has no words. Rows that share an id are treated as one document with
    text `max(text)`. Rows with a null id cannot be ordered and are returned unchanged. Very long
    texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    input_df = docs.to(StructType.fromDDL("doc_id bigint, text string"))
    keyed_df = input_df.filter("doc_id IS NOT NULL")
    null_id_df = input_df.filter("doc_id IS NULL")
    # Both joins below reuse this shuffle of the texts.
    texts = keyed_df.groupBy("doc_id").agg(*columns(text="max(text)"))

    doc_anchors = keyed_df.mapInArrow(
        partial(_extract_anchors, width=width), _ANCHORS_SCHEMA
    )
    anchors = doc_anchors.selectExpr("explode(anchors) AS anchor", "doc_id")
    anchor_counts = (
        anchors.groupBy("anchor").agg(*columns(n="count(*)")).filter("n > 1")
    )
    repeated_anchors = (
        join_aggregate(anchors, anchor_counts, "anchor")
        .groupBy("doc_id")
        .agg(
            *columns(
                repeated="collect_set(anchor)",
                common=f"collect_set(anchor) FILTER (WHERE n > {max_block_passages})",
            )
        )
    )
    passages = texts.join(repeated_anchors, "doc_id").mapInArrow(
        partial(_extract_passages, width=width), _PASSAGE_SCHEMA
    )
    factors = _parse_in_blocks(_parse_in_blocks(passages, width), width)
    spans_expr = f"collect_list(struct(start, start + n_windows + {width - 1} AS end))"
    doc_factors = factors.groupBy("doc_id").agg(*columns(factors=spans_expr))

    annotated_df = texts.join(doc_factors, "doc_id", "left").unionByName(
        null_id_df, allowMissingColumns=True
    )
    return annotated_df.mapInArrow(_remove_factors, _RESULT_SCHEMA)


def _parse_in_blocks(passages: DataFrame, width: int) -> DataFrame:
    blocks = passages.repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(partial(_factorize_batches, width=width), _PASSAGE_SCHEMA)


def _choose_shingle_size(width: int) -> int:
    """Return the shingle size, trading fewer chance matches (longer) for more windows per anchor."""
    return max(2 * width // 5, 1)


def _find_word_bounds(padded_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets in UTF-8 text with whitespace at both ends."""
    byte_values = np.frombuffer(padded_text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    boundaries = np.flatnonzero(is_space[:-1] != is_space[1:]) + 1
    return boundaries[::2], boundaries[1::2]


def _sliding_hashes(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a rolling hash of every `n_words` consecutive word hashes."""
    combined = hashes
    for shift in range(1, n_words):
        combined = combined[:-1] * _ODD_MULTIPLIER + hashes[shift:]
    return splitmix64(combined).view(np.int64)


class _Windows:
    """Sliding word windows over a batch of texts, each with a `row`, `start` word and `anchor`."""

    def __init__(self, texts: pa.Array, width: int):
        parts = [_PADDING + text for text in encode_utf8(texts)]
        self._width = width
        self._data = b"".join([*parts, _PADDING])
        starts, ends = self._starts, self._ends = _find_word_bounds(self._data)
        first_word = np.searchsorted(
            starts, lengths_to_offsets([len(part) for part in parts])
        )
        n_windows = np.maximum(np.diff(first_word) - width + 1, 0)
        self.row = lengths_to_segment_ids(n_windows)
        self._place = expand_ranges(first_word[:-1], n_windows)
        self.start = self._place - first_word[self.row]

        # Hash each word's length and up to eight bytes from each end, which suffices for partitioning.
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        lengths = (ends - starts).view(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        prefix = uint64_view[starts] << unused_bits
        suffix = uint64_view[ends - 8] >> unused_bits
        self._hashes = (suffix * _ODD_MULTIPLIER + lengths) * _ODD_MULTIPLIER ^ prefix
        self._shingles = min_hashes = _sliding_hashes(
            self._hashes, _choose_shingle_size(width)
        )
        for _ in range(width - _choose_shingle_size(width)):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        self.anchor = min_hashes[self._place]

    def whole_hashes(self, indices: np.ndarray) -> np.ndarray:
        """Return a hash of all the words in each selected window."""
        return _sliding_hashes(self._hashes, self._width)[self._place[indices]]

    def has_anchor_twice(
        self, run_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each run of same-anchor windows contains that shingle more than once."""
        n_shingles = lengths + self._width - _choose_shingle_size(self._width)
        run_ids = lengths_to_segment_ids(n_shingles)
        positions = expand_ranges(self._place[run_starts], n_shingles)
        is_anchor = self._shingles[positions] == self.anchor[run_starts][run_ids]
        return np.bincount(run_ids[is_anchor], minlength=len(run_starts)) > 1

    def passages(
        self, indices: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of consecutive selected windows with equal keys."""
        run_starts, lengths = find_runs(
            self.row[indices], indices - np.arange(len(indices)), *keys
        )
        return indices[run_starts], lengths

    def texts(self, run_starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the text covered by each run of windows."""
        starts = self._starts[self._place[run_starts]]
        ends = self._ends[self._place[run_starts] + lengths + self._width - 2]
        return [
            self._data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchors, once per run of windows or twice if repeated within the run."""
    for batch in slice_text_batches(batches):
        windows = _Windows(batch["text"], width)
        run_starts, lengths = find_runs(windows.row, windows.anchor)
        run_starts = np.repeat(
            run_starts, 1 + windows.has_anchor_twice(run_starts, lengths)
        )
        offsets = np.searchsorted(
            windows.row[run_starts], np.arange(batch.num_rows + 1)
        )
        anchors = pa.ListArray.from_arrays(offsets, windows.anchor[run_starts])
        yield pa.record_batch({"doc_id": batch["doc_id"], "anchors": anchors})


def _extract_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the factors found locally and the remaining candidate duplicate passages."""
    for batch in slice_text_batches(batches):
        batch = batch.sort_by("doc_id")
        windows = _Windows(batch["text"], width)
        doc_id = batch["doc_id"].to_numpy()[windows.row]
        start = windows.start
        candidates = np.flatnonzero(_isin_lists(windows.anchor, batch["repeated"]))
        candidate_texts = pa.array(
            windows.texts(*windows.passages(candidates)), pa.string()
        )
        is_local_duplicate = flag_repeated_windows(candidate_texts, width)
        run_starts, lengths = windows.passages(candidates[is_local_duplicate])
        yield _build_factor_batch(doc_id[run_starts], start[run_starts], lengths)

        unresolved = candidates[~is_local_duplicate]
        is_hot = _isin_lists(windows.anchor, batch["common"])
        hot_window_keys = np.where(is_hot[unresolved], unresolved, -1)
        run_starts, lengths = windows.passages(
            unresolved, windows.anchor[unresolved], hot_window_keys
        )
        texts = windows.texts(run_starts, lengths)
        block_key = np.where(
            is_hot[run_starts],
            windows.whole_hashes(run_starts),
            windows.anchor[run_starts],
        )
        salt = (splitmix64(doc_id[run_starts]) % _NUM_SALTS).view(np.int64) * is_hot[
            run_starts
        ]
        yield pa.record_batch(
            _span_columns(doc_id[run_starts], start[run_starts], lengths)
            | {"text": pa.array(texts, pa.string()), "block": block_key ^ salt}
            | {"last_block": pa.array(block_key, mask=~is_hot[run_starts])}
        )


def _isin_lists(anchors: np.ndarray, lists: pa.Array) -> np.ndarray:
    return pc.is_in(anchors, lists.flatten()).to_numpy(zero_copy_only=False)


def _factorize_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's long factors, plus first occurrences of salted windows for the next pass."""
    for blocks in rebatch_by_key(batches, "block"):
        batch = blocks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        n_windows = batch["n_windows"].to_numpy()
        passage_ids = lengths_to_segment_ids(n_windows)
        start = expand_ranges(batch["start"].to_numpy(), n_windows)
        is_duplicate = (
            batch["text"].is_null().to_numpy(zero_copy_only=False)[passage_ids]
        )
        is_duplicate[~is_duplicate] = flag_repeated_windows(batch["text"], width)
        duplicates = np.flatnonzero(is_duplicate)
        run_starts, lengths = find_runs(
            passage_ids[duplicates], duplicates - np.arange(len(duplicates))
        )
        run_starts = duplicates[run_starts]
        yield _build_factor_batch(
            batch["doc_id"].to_numpy()[passage_ids[run_starts]],
            start[run_starts],
            lengths,
        )

        unresolved = batch.filter(
            ~is_duplicate[lengths_to_offsets(n_windows)[:-1]]
        ).drop_null()
        blocks = [unresolved["last_block"], pa.nulls(len(unresolved), pa.int64())]
        yield pa.record_batch(
            [*unresolved.columns[:-2], *blocks], unresolved.schema.names
        )


def _span_columns(
    doc_id: np.ndarray, start: np.ndarray, n_windows: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "doc_id": doc_id,
        "start": np.int32(start),
        "n_windows": np.int32(n_windows),
    }


def _build_factor_batch(
    doc_id: np.ndarray, start: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    null_text, null_block = (
        pa.nulls(len(doc_id), dtype) for dtype in (pa.string(), pa.int64())
    )
    extra_columns = {"text": null_text, "block": doc_id, "last_block": null_block}
    return pa.record_batch(_span_columns(doc_id, start, n_windows) | extra_columns)


def _remove_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
    for batch in slice_text_batches(batches):
        texts, n_words, spans = zip(
            *map(_remove_factor_spans, encode_utf8(batch["text"]), batch["factors"])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(
                    batch["text"].is_valid(), pa.array(texts, pa.string()), None
                ),
                "n_words": n_words,
                "n_removed": [
                    sum(length for _, length in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, span_type),
            }
        )


def _remove_factor_spans(
    text: bytes, factors: pa.ListScalar
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Return the text with its factors removed, its original word count, and the merged spans."""
    word_starts = np.append(_find_word_bounds(b" %b " % text)[0] - 1, len(text))
    n_words = len(word_starts) - 1
    if not factors.is_valid:
        return text, n_words, []
    starts, ends = (np.sort(column.to_numpy()) for column in factors.values.flatten())
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    retained_ranges = zip(
        np.append(0, word_starts[ends]), np.append(word_starts[starts], len(text))
    )
    spans = list(zip(starts.tolist(), (ends - starts).tolist()))
    return b"".join(text[start:end] for start, end in retained_ranges), n_words, spans
