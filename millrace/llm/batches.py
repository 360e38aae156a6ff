"""Arrow and NumPy conversion helpers for operators that process bytes inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and its n + 1 offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def values_and_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric list array's flattened values and its n + 1 offsets. The array must not contain nulls."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_codes(codes: pa.ListArray, lookup_table: pa.ListArray) -> pa.ListArray:
    """Replace each code with the elements of the list at that index in ``lookup_table``."""
    flat_codes, offsets = values_and_offsets(codes)
    expanded = lookup_table.take(flat_codes)
    return list_array(expanded.flatten(), expanded.offsets.to_numpy()[offsets])


def slice_by_size(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split rows, given by their offsets, into slices of about ``chunk_size`` elements. A row is never split."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(offsets) - 1])
    )


def text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split a string array into chunks of about ``chunk_bytes`` bytes to bound memory use per chunk."""
    return (
        texts[row_slice]
        for row_slice in slice_by_size(bytes_and_offsets(texts)[1], chunk_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
