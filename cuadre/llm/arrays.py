"""Convert between Arrow columns and flat NumPy arrays within a task.

A ragged column is represented by its concatenated values and ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Processing this many bytes of text at a time keeps temporary arrays in the CPU cache.
SLICE_BYTES = 2**18


def flat(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into values and offsets, viewing its bytes as ``dtype``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values and offsets. The inverse of :func:`flat`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def gather_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Gather short, possibly overlapping byte spans into a binary column."""
    max_len = lengths.max(initial=1)
    rows = sliding_window_view(np.append(data, np.zeros(max_len, np.uint8)), max_len)[
        starts
    ]
    return to_binary_array(
        rows[np.arange(max_len) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def unaligned_view(data: np.ndarray, dtype) -> np.ndarray:
    """Return a view where element ``i`` is the ``dtype`` value starting at byte ``i``."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))


def row_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole rows, each covering about ``target_bytes`` bytes."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    # A small per-row overhead limits the slice length even when the texts are empty.
    boundaries = run_offsets(lengths_to_offsets(lengths + 8)[:-1] // target_bytes)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` per batch, preserving row order."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for row_slice in row_slices(batch[column], max(target_bytes // 4, 1)):
            pending.append(batch[row_slice])
            pending_bytes += pending[-1][column].nbytes
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
