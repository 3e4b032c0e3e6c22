"""Suffix array construction and repeated substring detection for token streams."""

import numpy as np

from repocatalog.llm.batches import find_runs
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling to resolve ties."""
    n_tokens = len(tokens)
    suffix_array = np.arange(n_tokens)
    tied = np.arange(n_tokens)
    ranks = np.full(n_tokens + 1, -1)
    keys, prefix_length = tokens, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        starts, sizes = find_runs(keys[sort_order])
        ranks[suffix_array[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        next_positions = np.minimum(suffix_array[tied] + prefix_length, n_tokens)
        keys = ranks[suffix_array[tied]] * (n_tokens + 1) + ranks[next_positions] + 1
        prefix_length = 2 * prefix_length
    return suffix_array


def max_repeat_frequency(
    tokens: np.ndarray, segment_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per token, the most segments sharing a `min_length`-token substring that covers it.

    Segment ids are zero-based. Tokens outside any such repeat have a frequency of 1.
    """
    suffix_array = build_suffix_array(tokens)
    n_tokens = len(tokens)

    # Adjacent suffixes with a long enough common prefix form an interval: one repeat's occurrences.
    matches = np.flatnonzero(
        np.maximum(suffix_array[:-1], suffix_array[1:]) + min_length <= n_tokens
    )
    for offset in reversed(range(min_length)):
        matches = matches[
            tokens[suffix_array[matches] + offset]
            == tokens[suffix_array[matches + 1] + offset]
        ]
    interval_ids = np.tile(np.cumsum(np.diff(matches, prepend=-2) > 1), 2)
    starts = np.append(suffix_array[matches], suffix_array[matches + 1])
    n_segments = segment_ids.max(initial=0) + 1
    segment_counts = np.bincount(
        np.unique(interval_ids * n_segments + segment_ids[starts]) // n_segments
    )[interval_ids]

    max_frequency = np.ones(n_tokens, np.int64)
    for offset in range(min_length):
        max_frequency[starts + offset] = np.maximum(
            max_frequency[starts + offset], segment_counts
        )
    return max_frequency
