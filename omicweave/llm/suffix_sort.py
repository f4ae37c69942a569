"""Suffix sorting with comparisons that are logarithmic in the suffix length.

Prefix sums of a polynomial hash test two substrings for equality in constant time. A binary search then finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. A merge sort uses this comparator.
Because hashes can collide, the result is verified against the raw bytes, and the sort is retried with a new hash base
until it passes.
"""

from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np

from omicweave.llm.arrays import concat_ranges

# A prime small enough that the difference of two products of residues fits in 64 bits.
MODULUS = 2**31 - 1

_Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes(NamedTuple):
    """Suffixes of a shared buffer, where suffix ``i`` is ``data[starts[i] : starts[i] + lengths[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def byte_after(self, indices: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Return the byte at offset ``n_bytes`` of each selected suffix, or -1 if the offset is past its end."""
        next_bytes = self.data.take(self.starts[indices] + n_bytes, mode="clip").astype(
            np.int16
        )
        return np.where(n_bytes < self.lengths[indices], next_bytes, -1)

    def are_ordered(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair shares exactly ``lcp`` leading bytes and is in ascending order."""
        next_left = self.byte_after(left, lcp)
        next_right = self.byte_after(right, lcp)
        prefixes = (
            self.data[concat_ranges(self.starts[side], lcp)] for side in (left, right)
        )
        return np.array_equal(*prefixes) and bool(
            np.all((next_left < next_right) | (next_left < 0))
        )


class PrefixHashes:
    """Vectorized suffix comparison that uses polynomial hashes to avoid scanning common prefixes."""

    def __init__(self, suffixes: Suffixes, base: int, modulus: int = MODULUS):
        self._suffixes, self._modulus = suffixes, modulus
        self._powers = _powers(base, len(suffixes.data) + 1, modulus)
        terms = _fast_mod(suffixes.data * self._powers[:-1], modulus)
        self._sums = _fast_mod(np.concatenate([[0], np.cumsum(terms)]), modulus)

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. A hash collision can overestimate it, but never underestimate it."""
        _, starts, lengths = self._suffixes
        lcp = np.minimum(lengths[left], lengths[right])
        left = starts[left]
        right = starts[right]
        mismatched = np.flatnonzero(~self._agree(left, right, lcp))
        left = left[mismatched]
        right = right[mismatched]
        low = 0
        high = lcp[mismatched]
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            is_match = self._agree(left, right, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatched] = low
        return lcp

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left suffix of each pair sorts strictly before the right one."""
        lcp = self.common_extensions(left, right)
        return self._suffixes.byte_after(left, lcp) < self._suffixes.byte_after(
            right, lcp
        )

    def _agree(
        self, left: np.ndarray, right: np.ndarray, n_bytes: np.ndarray
    ) -> np.ndarray:
        # Each substring hash is scaled by base ** start, so cross-multiply to make the two comparable.
        left_hash = (self._sums[left + n_bytes] - self._sums[left]) * self._powers[
            right
        ]
        right_hash = (self._sums[right + n_bytes] - self._sums[right]) * self._powers[
            left
        ]
        return _fast_mod(left_hash - right_hash, self._modulus) == 0


def sort_suffixes(
    suffixes: Suffixes, groups: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Build the concatenated suffix arrays and LCP arrays of all groups. ``groups`` must be in ascending order.

    Returns the suffix indices in sorted order, and the LCP length of each suffix with its predecessor
    (-1 for the first in a group). Both are exact for any prime ``modulus``.
    """
    has_predecessor = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    lcp = np.full(len(groups), -1)
    rng = np.random.default_rng(0)
    while True:
        hashes = PrefixHashes(suffixes, int(rng.integers(2, modulus)), modulus)
        order = _mergesort(np.bincount(groups), hashes.is_less)
        pairs = order[has_predecessor - 1], order[has_predecessor]
        lcp[has_predecessor] = hashes.common_extensions(*pairs)
        if suffixes.are_ordered(*pairs, lcp[has_predecessor]):
            return order, lcp


def _mergesort(group_sizes: np.ndarray, is_less: _Comparator) -> np.ndarray:
    """Sort indices within each group using a bottom-up merge sort, vectorized across all merges of a level."""
    order = np.arange(group_sizes.sum())
    group_ends = np.cumsum(group_sizes)
    width = 1
    while width < group_sizes.max(initial=0):
        n_merges = (group_sizes + width - 1) // (2 * width)
        starts = np.repeat(
            group_ends - group_sizes, n_merges
        ) + 2 * width * concat_ranges(0, n_merges)
        ends = np.minimum(starts + 2 * width, np.repeat(group_ends, n_merges))
        needs_merge = is_less(order[starts + width], order[starts + width - 1])
        _merge_runs(order, starts[needs_merge], ends[needs_merge], width, is_less)
        width *= 2
    return order


def _merge_runs(
    order: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    is_less: _Comparator,
) -> None:
    """Merge each left run of ``width`` elements with the following run in place, using binary search to insert."""
    right_sizes = ends - starts - width
    right_indices = concat_ranges(starts + width, right_sizes)
    left_starts = np.repeat(starts, right_sizes)
    right_values = order[right_indices]
    insert_positions = left_starts
    step = width
    while step and len(right_indices):
        next_positions = np.minimum(insert_positions + step, left_starts + width)
        insert_positions = np.where(
            is_less(right_values, order[next_positions - 1]),
            insert_positions,
            next_positions,
        )
        step //= 2
    # Force non-decreasing positions so the result is a valid permutation even after a hash collision.
    targets = (
        np.maximum.accumulate(insert_positions) + right_indices - left_starts - width
    )
    is_free = np.ones(len(order), bool)
    is_free[targets] = False
    merged_indices = concat_ranges(starts, ends - starts)
    order[merged_indices[is_free[merged_indices]]] = order[
        concat_ranges(starts, np.full(len(starts), width))
    ]
    order[targets] = right_values


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    block_size = isqrt(count) + 1
    low, high = (
        np.array([pow(base, step * n, modulus) for n in range(block_size)])
        for step in (1, block_size)
    )
    return _fast_mod(np.outer(high, low).ravel()[:count], modulus)


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` via floor division, which is several times faster in NumPy for a scalar divisor."""
    return values - values // modulus * modulus
