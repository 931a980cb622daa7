"""Executor-side helpers for NumPy arrays and Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_SIZE = 1 << 21


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by any interval.

    Intervals are half-open and may overlap, be empty or extend out of bounds.
    """
    starts = np.clip(starts, 0, size)
    ends = np.clip(ends, starts, size)
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunks(
    batches: Batches, column: str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_size`` bytes or elements of ``column`` to keep intermediate arrays small."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        row_sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(counts_to_offsets(row_sizes)[:-1] // chunk_size)
        ):
            yield batch[start:end]


def iter_chunks_by_key(
    batches: Batches, key: str, column: str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_chunks``, but keep rows with the same key in one chunk. The input must be sorted by ``key``."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, column, chunk_size // 8):
        if sum(batch[column].nbytes for batch in buffer) >= chunk_size:
            split_index = pc.sum(pc.equal(chunk[key], buffer[-1][key][-1])).as_py()
            if split_index < len(chunk):
                yield pa.concat_batches([*buffer, chunk[:split_index]])
                buffer, chunk = [], chunk[split_index:]
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)
