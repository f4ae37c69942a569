"""Vectorized NumPy utilities for ragged arrays, ranges and hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment of the SplitMix64 generator: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged numeric array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build a ragged array from the row index of each value. ``row_indices`` must be sorted ascending."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return self.cut(
            row_indices, 0, self.offsets[row_indices + 1] - self.offsets[row_indices]
        )

    def cut(
        self, row_indices: np.ndarray, starts: np.ndarray | int, sizes: np.ndarray
    ) -> "Ragged":
        """Slice each of the given rows by start position and size."""
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices] + starts, sizes)], sizes
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` row by row using this array's offsets. Empty rows reduce to 0."""
        is_nonempty = self.sizes > 0
        result = np.zeros(len(is_nonempty), values.dtype)
        result[is_nonempty] = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        return result

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        return Ragged(values, self.offsets)

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each row and their counts."""
        values = self.sorted().values
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def distinct(self) -> "Ragged":
        """Return the sorted distinct values of each row."""
        return self.counted()[0]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), as_signed(self.values)
        )


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned integers as signed, since Spark has no unsigned types."""
    return values.view(f"i{values.itemsize}") if values.dtype.kind == "u" else values


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_covered_ranges(
    starts: np.ndarray,
    ends: np.ndarray,
    min_weight: int = 1,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by half-open input ranges with a total weight of at least ``min_weight``."""
    weights = np.ones(len(starts)) if weights is None else weights
    points, point_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    is_covered = (
        np.cumsum(np.bincount(point_indices, np.concatenate([weights, -weights])))
        >= min_weight
    )
    boundaries = points[np.diff(is_covered, prepend=False)]
    return boundaries[0::2], boundaries[1::2]


def group_argsort(values: np.ndarray) -> np.ndarray:
    """Return indices that group equal integers together, preserving their original order within each group.

    Sorting truncated hashes with the indices packed into their low bits is several times faster than a stable sort,
    which is used only as a fallback on hash collisions.
    """
    mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = np.sort(
        (values.astype(np.uint64) * GOLDEN_RATIO_64 & ~mask)
        | np.arange(len(values), dtype=np.uint64)
    )
    order = (packed & mask).view(np.int64)
    ties = np.flatnonzero((packed[1:] ^ packed[:-1]) <= mask)
    return (
        order
        if np.array_equal(values[order[ties]], values[order[ties + 1]])
        else np.argsort(values, kind="stable")
    )


def sliding_distinct_count(values: np.ndarray, window_size: int) -> np.ndarray:
    """Count the distinct values in the window of ``window_size`` elements starting at each position."""
    positions = np.arange(len(values))
    order = group_argsort(values)
    prev_occurrence = np.full(len(values), -1)
    is_repeat = values[order[1:]] == values[order[:-1]]
    prev_occurrence[order[1:][is_repeat]] = order[:-1][is_repeat]
    first_window_starts = np.maximum(prev_occurrence, positions - window_size) + 1
    return (
        np.cumsum(np.bincount(first_window_starts, minlength=len(values))) - positions
    )


def slice_by_weight(weights: np.ndarray, weight_limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row of each, is below ``weight_limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // weight_limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def iter_range_pairs(
    starts: np.ndarray, ends: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row index paired with every integer in its range, in batches of about ``batch_size`` pairs."""
    sizes = np.maximum(ends - starts, 0)
    for batch in slice_by_weight(sizes, batch_size):
        yield np.repeat(
            np.arange(batch.start, batch.stop), sizes[batch]
        ), concat_ranges(starts[batch], sizes[batch])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic odd multipliers, each defining a permutation of well-mixed 64-bit hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def to_binary(rows: Ragged) -> pa.Array:
    """Encode the raw bytes of each row as an Arrow binary value."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, rows.values))],
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode the raw bytes of each matrix row as an Arrow binary value."""
    return to_binary(
        Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )


def from_binary(values: pa.Array) -> Ragged:
    """Convert an Arrow string or binary array to a ragged array of bytes. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return Ragged(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
