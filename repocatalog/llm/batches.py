"""Array helpers for tasks, and ways to cut their Arrow input into pieces of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repocatalog.runtime.session import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 1 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """The rows in slices with at most `max_bytes` of `text`. A longer text is a slice by itself."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            n_rows = min(max(end - start, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by a number, cut anew so that equal numbers share a batch."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For parts of these lengths laid end to end, the number of the part at each position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of positions in which no key changes."""
    begins = np.ones(len(keys[0]), bool)
    begins[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Pseudo-random 64-bit numbers, one to one with the values (the SplitMix64 finalizer)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def code_points(text: str) -> np.ndarray:
    """The characters of a string as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
