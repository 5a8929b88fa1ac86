"""Flat NumPy views of Arrow batches, where each row maps to a contiguous segment of values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from a text slice use roughly 20 times its size in memory.
SLICE_BYTES = 2 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for batch_slice in slice_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch_slice
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed
            # memory that the next stage needs.
            pa.default_memory_pool().release_unused()


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive rows whose sizes sum to approximately ``limit``."""
    for start, end in pairwise(find_run_offsets(np.cumsum(sizes) // limit)):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs in which all columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's segment index and position within it, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment as raw bytes, which Spark can transfer without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
