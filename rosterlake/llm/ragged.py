"""Ragged arrays: variable-length rows in one flat array, used by tasks for texts, ids and sets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``, and ``bounds`` starts at 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group ``values`` by ``row_indices``, which must be sorted in ascending order."""
        return cls.from_lengths(values, np.bincount(row_indices, minlength=num_rows))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views of ``values``."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with each row's values as little-endian bytes."""
        buffers = self.bounds * self.values.itemsize, np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, *map(pa.py_buffer, buffers)]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight exceeds ``limit`` by at most one row's weight."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``column`` data each, to bound task memory."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in iter_bounded_slices(row_sizes, max_bytes)
        )
