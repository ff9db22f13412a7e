"""Ragged arrays stored as flat NumPy arrays. Segment ``i`` is ``values[offsets[i] : offsets[i + 1]]``, as in Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment with a 64-bit accumulator. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def iter_batch_slices(lengths: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Slice consecutive segments into batches of about ``batch_size`` values, without splitting a segment."""
    offsets = find_run_offsets(lengths_to_offsets(lengths)[:-1] // batch_size).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def from_arrow(
    array: pa.Array | pa.ChunkedArray, dtype: type | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, or a string/binary array read as ``dtype``. Nulls become empty."""
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if dtype is None:
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
            lengths
        )
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into one binary value, which Spark can transfer without per-element processing."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(offsets * row_bytes, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return to_binaries(data, offsets).view(pa.string())
