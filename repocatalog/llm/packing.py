"""Pack document pieces into fixed-capacity sequences using best-two-fit bin packing.

Based on Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Equal-length
pieces are interchangeable, so bins are planned from a length histogram whose size depends only on
the capacity. Spark then ranks the pieces of each length and assigns each a slot. The result matches
a single global packing of the corpus, with no capacity wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from repocatalog.functions.sql import Sql, columns
from repocatalog.llm.batches import lengths_to_offsets
from repocatalog.runtime.scratch import checkpoint
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`doc_id`, `piece`, `length`) row.

    Sequences are numbered from 0 and filled contiguously. Other columns are preserved unless they
    collide with an output column. Duplicate rows and rows with a null ID each get their own slot,
    and empty input gives empty output. Raises `ValueError` if a length is null or outside the range
    1 to `capacity`.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    checkpointed_df = checkpoint(
        input_df.selectExpr("int(length) AS length", "struct(*) AS piece")
    ).rows
    length_or_zero = f"if(length BETWEEN 1 AND {capacity}, length, 0)"
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        checkpointed_df.groupBy(expr(length_or_zero)).count().collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    layout = _SlotLayout(histogram)

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            layout.place(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    assigned_df = _rank_by_length(checkpointed_df, histogram).select(
        "piece", assign_slots("rank").alias("slot")
    )
    return assigned_df.select("piece.*", "slot.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into concatenated token `ids`, `doc_ids` and `offsets`."""
    sorted_parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(*columns(parts=sorted_parts))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield (piece counts by length, bin count) pairs. The histogram's last index is the capacity.

    Each bin is filled greedily with the largest pieces that fit. Its smallest piece is then swapped
    for two unpacked pieces if they waste less space. The pattern repeats until its pieces run out.
    """
    unpacked = histogram.copy()
    capacity = len(histogram) - 1
    while len(lengths := np.flatnonzero(unpacked)):
        contents, free_space, index = Counter(), capacity, len(lengths)
        while index := min(index, np.searchsorted(lengths, free_space, side="right")):
            index -= 1
            smallest = int(lengths[index])
            contents[smallest] = min(int(unpacked[smallest]), free_space // smallest)
            free_space -= smallest * contents[smallest]
        if free_space:
            remaining = unpacked.copy()
            remaining[list(contents)] -= list(contents.values())
            if (
                sum(pair := _find_best_fit_pair(remaining, free_space + smallest))
                > smallest
            ):
                contents = contents - Counter([smallest]) + Counter(pair)
        n_bins = int(
            min(unpacked[length] // count for length, count in contents.items())
        )
        for length, count in contents.items():
            unpacked[length] -= count * n_bins
        yield contents, n_bins


def _find_best_fit_pair(unpacked: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two lengths that best fill `gap`, if any. Ties leave the smallest pieces unused."""
    lengths = np.flatnonzero(unpacked[:gap])
    smaller = lengths[2 * lengths <= gap]
    larger = lengths[np.searchsorted(lengths, gap - smaller, side="right") - 1]
    is_valid_pair = (larger > smaller) | (unpacked[smaller] > 1)
    smaller = smaller[is_valid_pair][::-1]
    larger = larger[is_valid_pair][::-1]
    if not len(smaller):
        return ()
    best = np.argmax(smaller + larger)
    return int(smaller[best]), int(larger[best])


class _SlotLayout:
    """A mapping from a piece's global rank by length to its sequence and offset."""

    def __init__(self, histogram: np.ndarray):
        rows, first_bin = [], 0
        for contents, n_bins in best_two_fit(histogram):
            offset = 0
            for length, per_bin in sorted(contents.items(), reverse=True):
                rows.append((length, first_bin, n_bins, per_bin, offset))
                offset += length * per_bin
            first_bin += n_bins
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._length, self._first_bin, n_bins, self._per_bin, self._offset = table.T
        self._first_rank = lengths_to_offsets(n_bins * self._per_bin)

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ID and offset for each rank."""
        row = np.searchsorted(self._first_rank, ranks, side="right") - 1
        bin_index, slot = np.divmod(ranks - self._first_rank[row], self._per_bin[row])
        return (
            self._first_bin[row] + bin_index,
            self._offset[row] + slot * self._length[row],
        )


def _rank_by_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based global `rank` ordered by length.

    To avoid skew, the n pieces of each length are salted into about sqrt(n) groups, which keeps
    both the group size and the number of groups per length small.
    """
    n_salts = _lookup_by_length(np.sqrt(histogram).astype(int) + 1)
    n_shorter = _lookup_by_length(lengths_to_offsets(histogram))
    salted_df = pieces_df.selectExpr(
        "*", f"pmod(xxhash64(piece.doc_id, piece.piece), {n_salts}) AS salt"
    )
    group_offset = "sum(count) OVER (PARTITION BY length ORDER BY salt) - count"
    groups_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .selectExpr("length", "salt", f"{n_shorter} + {group_offset} AS first_rank")
    )
    rank_in_group = "row_number() OVER (PARTITION BY length, salt ORDER BY piece.doc_id, piece.piece)"
    joined_df = salted_df.join(groups_df.hint("merge"), ["length", "salt"])
    return joined_df.selectExpr("piece", f"first_rank + {rank_in_group} - 1 AS rank")


def _lookup_by_length(values: np.ndarray) -> Sql:
    return f"from_json('{values.tolist()}', 'array<bigint>')[length]"
