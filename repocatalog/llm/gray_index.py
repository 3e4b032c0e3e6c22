"""A hierarchical index for Hamming distance search over the fingerprints in a single task.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share most of their leading bits, even across a carry.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from repocatalog.llm.batches import expand_ranges, find_runs
from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

FAN_OUT = 4

_MAX_BATCH_VISITS = 1 << 17


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes of one tree level, each covering a fingerprint range starting at `first_member`.

    All members of a node match its `pattern` on the bits set in its `mask`. The mask excludes bits
    covered by an ancestor, so the masks on a root-to-leaf path cover every bit exactly once. The
    children of node i are the range `child_offsets[i]:child_offsets[i + 1]`.
    """

    first_member: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    child_offsets: np.ndarray | None


class GrayIndex:
    """An index with one tree per fingerprint bucket. Bucket IDs must be consecutive from 0."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self._fingerprints = fingerprints[order]
        self._buckets = buckets[order]
        self._levels = list(self._build_levels())

    def _build_levels(self) -> Iterator[_TreeLevel]:
        pattern = self._fingerprints
        bucket = self._buckets
        first_member = np.arange(len(pattern))
        shared_mask = ~np.zeros_like(pattern)
        child_offsets = None
        while len(bucket_starts := find_runs(bucket)[0]) < len(bucket):
            index_in_bucket = np.arange(len(bucket)) - bucket_starts[bucket]
            first_child = np.flatnonzero(index_in_bucket % FAN_OUT == 0)
            offsets = np.append(first_child, len(bucket))
            all_ones = np.bitwise_and.reduceat(pattern & shared_mask, first_child)
            all_zeros = np.bitwise_and.reduceat(~pattern & shared_mask, first_child)
            parent_mask = np.repeat(all_ones | all_zeros, np.diff(offsets))
            yield _TreeLevel(
                first_member, shared_mask & ~parent_mask, pattern, child_offsets
            )
            pattern = all_ones
            shared_mask = all_ones | all_zeros
            child_offsets = offsets
            first_member = first_member[first_child]
            bucket = bucket[first_child]
        yield _TreeLevel(first_member, shared_mask, pattern, child_offsets)

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-bucket pair within `max_distance` bits exactly once, in bounded batches.

        Each fingerprint searches its bucket's tree for fingerprints that sort before it. A subtree
        is pruned as soon as the accumulated Hamming distance exceeds `max_distance`.
        """
        n = len(self._fingerprints)
        stack = [
            (len(self._levels) - 1, np.arange(n), self._buckets, np.zeros(n, np.uint8))
        ]
        while stack:
            height, query, node, distance = stack.pop()
            level = self._levels[height]
            diff_bits = (self._fingerprints[query] ^ level.pattern[node]) & level.mask[
                node
            ]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (
                level.first_member[node] < query
            )
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if level.child_offsets is None:
                yield self._fingerprints[query], self._fingerprints[node]
                continue
            n_children = level.child_offsets[node + 1] - level.child_offsets[node]
            children = expand_ranges(level.child_offsets[node], n_children)
            query = np.repeat(query, n_children)
            distance = np.repeat(distance, n_children)
            for start in range(0, len(children), _MAX_BATCH_VISITS):
                batch = slice(start, start + _MAX_BATCH_VISITS)
                stack.append(
                    (height - 1, query[batch], children[batch], distance[batch])
                )
