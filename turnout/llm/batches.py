"""Utilities for processing a Spark task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# Per-row overhead, so that a long run of empty texts is still split into chunks.
_ROW_BYTES = 256


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose weight, excluding the last item, is below ``limit``."""
    return run_bounds((np.cumsum(weights) - weights) // limit)


def run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values."""
    return pairwise([*np.flatnonzero(run_starts(values)).tolist(), len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def estimate_text_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate the in-memory size of each text in bytes, including per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about ``target_bytes`` of ``text`` per batch, without splitting any text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = estimate_text_bytes(batch["text"])
        while len(batch):
            num_rows = (
                np.searchsorted(np.cumsum(row_sizes), target_bytes - buffered_bytes) + 1
            )
            buffer.append(batch[:num_rows])
            buffered_bytes += row_sizes[:num_rows].sum()
            batch = batch[num_rows:]
            row_sizes = row_sizes[num_rows:]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since workers stay alive, mostly idle, after a task."""
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key into one batch per key.

    With many small groups, this is much cheaper than having Spark call a UDF for each group.
    """
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in run_bounds(batch[key].to_numpy())
    )
    for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
        yield pa.concat_batches(list(group))
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an array column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary column from flat values and offsets, avoiding per-element overhead in Spark."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_values_and_offsets(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
