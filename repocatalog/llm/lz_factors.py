"""Greedy Lempel-Ziv parsing of passages relative to the earlier passages of their block.

The block is indexed by a suffix array, in which the longest earlier match of a position lies at the
nearest earlier suffix on either side (Kärkkäinen, Kempa and Puglisi, "Linear Time Lempel-Ziv
Factorization: Simple, Fast, Small", 2013). Words are compared exactly, never by hash.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from repocatalog.llm.batches import lengths_to_segment_ids, expand_ranges, find_runs
from repocatalog.llm.words import split_words
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)


def flag_repeated_windows(passages: pa.Array, width: int) -> np.ndarray:
    """Return a mask of the `width`-word windows covered by a long factor, in passage order.

    A window is flagged if and only if the same words start earlier in the block. The parser takes
    the longest factor at each position and treats factors shorter than `width` as literals. A
    repeat may span a factor boundary, so parsing resumes at the first window that crosses it.
    """
    window_ids, passage_ids = _assign_window_ids(passages, width)
    in_factor = np.zeros(len(window_ids), bool)
    # Unique windows cannot be part of a match, so they only act as separators.
    candidates = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    if not len(candidates):
        return in_factor
    cursor, lengths = find_runs(
        passage_ids[candidates], candidates - np.arange(len(candidates))
    )
    end = cursor + lengths
    index = _SuffixIndex(window_ids[candidates], np.repeat(end, lengths))
    while len(cursor):
        cursor = index.next_match[cursor]
        cursor, end = cursor[cursor < end], end[cursor < end]
        n_windows = index.longest_match(cursor)
        in_factor[candidates[expand_ranges(cursor, n_windows)]] = True
        cursor = cursor + n_windows
    return in_factor


def _assign_window_ids(passages: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's dictionary-encoded ID and passage index. Equal windows share an ID."""
    words = split_words(passages)
    n_windows = np.maximum(words.counts - width + 1, 0)
    if not n_windows.any():
        return np.empty(0, int), np.empty(0, int)
    windows = sliding_window_view(words.ids, width)[
        expand_ranges(words.offsets[:-1], n_windows)
    ]
    key_type = pa.binary(width * windows.itemsize)
    keys = pa.Array.from_buffers(key_type, len(windows), [None, pa.py_buffer(windows)])
    return keys.dictionary_encode().indices.to_numpy(), lengths_to_segment_ids(
        n_windows
    )


class _SuffixIndex:
    """A suffix array over symbols, where the suffix at i ends at `ends[i]`."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        positions = np.arange(len(symbols))
        self._ends = ends
        _, first_occurrences, rank = np.unique(
            symbols, return_index=True, return_inverse=True
        )
        # Prefix doubling: level k ranks the prefixes of 2**k symbols.
        self._ranks = [rank]
        while (step := 1 << (len(self._ranks) - 1)) < (ends - positions).max():
            next_rank = np.where(positions + step < ends, np.roll(rank, -step) + 1, 0)
            rank = np.unique(rank * (len(rank) + 1) + next_rank, return_inverse=True)[1]
            self._ranks.append(rank.astype(np.int32))
        order = np.argsort(rank, kind="stable")
        self._neighbours = (
            _find_previous_smaller(order),
            _find_previous_smaller(order[::-1]),
        )

        # Map each position, plus an end sentinel, to the next position with an already seen symbol.
        match_positions = np.append(positions, len(positions))
        match_positions[first_occurrences] = len(positions)
        self.next_match = np.minimum.accumulate(match_positions[::-1])[::-1]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest previous factor at each position."""
        left, right = (
            self._common(positions, side[positions]) for side in self._neighbours
        )
        return np.maximum(left, right)

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self._ends[left] - left, self._ends[right] - right) * (
            right >= 0
        )
        lcp = np.zeros_like(left)
        for level, rank in reversed(list(enumerate(self._ranks))):
            active = np.flatnonzero(lcp + (1 << level) <= max_lcp)
            is_equal = (
                rank[left[active] + lcp[active]] == rank[right[active] + lcp[active]]
            )
            lcp[active[is_equal]] += 1 << level
        return lcp


def _find_previous_smaller(order: np.ndarray) -> np.ndarray:
    """Return each position's previous smaller value in `order`, or -1 if there is none."""
    # Sparse table: level k holds the minimum of the 2**k values ending at each index.
    minima = [np.append(-1, order).astype(np.int32)]
    while (minima[-1][:-1] > order).any():
        step = 1 << (len(minima) - 1)
        previous = minima[-1]
        minima.append(
            np.append(previous[:step], np.minimum(previous[step:], previous[:-step]))
        )
    indices = np.arange(len(order))
    for level, range_min in reversed(list(enumerate(minima[:-1]))):
        indices -= (range_min[indices] > order) * (1 << level)
    previous_smaller = np.empty_like(order)
    previous_smaller[order] = minima[0][indices]
    return previous_smaller
