"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

# 2**64 divided by the golden ratio: an odd multiplier that mixes low bits into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` elements that fits in one sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def count_per_sequence(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array using binary search, or -1 if absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


class HashIndex:
    """An index of sorted ``bits``-bit hashes, optimized for bulk lookups that mostly miss."""

    def __init__(self, sorted_hashes: np.ndarray, bits: int = 64):
        # Prefilter on the high bits so most misses skip the binary search.
        table_bits = len(sorted_hashes).bit_length() + 3
        self._ordered = sorted_hashes
        self._shift = bits - table_bits
        self._may_occur = np.zeros(1 << table_bits, bool)
        self._may_occur[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in the input and in the index."""
        candidates = np.flatnonzero(
            self._may_occur.take((hashes >> self._shift).view(np.int64))
        )
        indices = find_in_sorted(hashes[candidates], self._ordered)
        return candidates[indices >= 0], indices[indices >= 0]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices up to ``max_weight``. An oversized element gets its own slice."""
    totals, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the edges ``(a, b)`` and return the root of every node."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so the high output bits depend on all input bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each window of ``width`` values. Use the high bits."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    element_hashes = values * np.uint64(_HASH_MULTIPLIER)
    hashes, current_width = element_hashes, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * np.uint64(
            pow(_HASH_MULTIPLIER, current_width, 1 << 64)
        )
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER)
            hashes += element_hashes[current_width:]
            current_width += 1
    return hashes
