"""Helpers for converting between Arrow and NumPy within a task, in bounded-size chunks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowArray = pa.Array | pa.ChunkedArray

CHUNK_BYTES = 2 << 20


def to_contiguous_array(values: ArrowArray) -> pa.Array:
    """Return the values as a single array, combining chunks if necessary."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def get_bytes_and_offsets(values: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets delimiting each value."""
    binary_values = to_contiguous_array(values.cast(pa.large_binary()).fill_null(b""))
    if not len(binary_values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack(
    binary_values: ArrowArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as a flat ``dtype`` array, with the element offsets delimiting each value."""
    data, offsets = get_bytes_and_offsets(binary_values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def iter_chunk_slices(values: ArrowArray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a string or binary column into chunks of at most ``limit`` bytes plus one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    for start, stop in pairwise(find_run_offsets((sizes.cumsum() - sizes) // limit)):
        yield slice(int(start), int(stop))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def argsort_by_receiver(receivers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a stable sort by receiver and the offsets delimiting each receiver's group."""
    downcast = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    return order, find_run_offsets(downcast[order])


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``targets`` found in a sorted array and their indices, valid only where found."""
    if not len(sorted_values):
        return np.zeros(len(targets), bool), np.zeros(len(targets), np.intp)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return sorted_values[indices] == targets, indices


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_remaining_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each position to the end of its segment, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def filter_offsets(offsets: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Return the segment offsets after filtering the elements by ``keep_mask``."""
    return np.concatenate(([0], np.cumsum(keep_mask)))[offsets]


def rows_to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from a possibly empty list of rows."""
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.table(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )
