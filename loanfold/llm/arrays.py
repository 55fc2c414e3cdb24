"""Array helpers for the work inside a task.

Many sequences are held as one flat array and their ``bounds``: sequence ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    starts_run = np.ones(len(values) + 1, bool)
    starts_run[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts_run)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence; zero for an empty one."""
    filled = np.diff(bounds) > 0
    totals = np.zeros(len(filled), values.dtype)
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return totals


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of items whose sizes add up to about the limit. No item is split."""
    return (
        slice(*pair)
        for pair in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MEGABYTE, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes, which bounds a task's working arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[cut] for cut in slice_by_size(sizes, limit))
        release_memory()


def release_memory() -> None:
    """Give freed memory back. A worker serves one operator after another, and would keep it all."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, and their bounds."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each sequence's raw bytes as one binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of an array, read eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(data.nbytes + 1, "<u8", padded, strides=1)
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize

    def hashed(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        chunk = eight_from[at] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(chunk + left.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hashed(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    span = np.repeat(long, more)
    skipped = 8 * concat_ranges(np.ones_like(more), more)
    hashes[long] += segment_sums(
        hashed(starts[span] + skipped, lengths[span] - skipped),
        lengths_to_offsets(more),
    )
    return mix64(hashes)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` values from each place on that has so many left."""
    count = max(len(values) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + count]
        hashes *= FIRST_MULTIPLIER
    return hashes ^ (hashes >> 32)
