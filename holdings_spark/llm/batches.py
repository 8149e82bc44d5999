"""Helpers for converting between Arrow batches and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks to limit task memory: intermediate arrays use tens of bytes per input byte.
CHUNK_BYTES = 1 << 19


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of roughly ``chunk_bytes`` each, without splitting any binary value."""
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(values).to_numpy())[:-1] // chunk_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(values)]
    ):
        yield slice(start, end)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield small chunks of rows as (non-text columns, binary ``text`` values) pairs."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice].drop_columns(["text"]), batch["text"][
                row_slice
            ].to_pylist()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the last item's end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array where row i holds the bytes of ``values[offsets[i] : offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary column. Inverse of ``binary_array``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        sizes_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )
