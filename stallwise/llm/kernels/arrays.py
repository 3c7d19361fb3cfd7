"""NumPy utilities for hashing, counting and looking up 64-bit keys."""

from collections.abc import Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_UINT64_MAX = np.iinfo(np.uint64).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def batch_ranges(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of segments totalling at most ``batch_size`` values. An oversized segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
        )
        yield start, end
        start = end


class StaticHashTable:
    """A read-only hash table from distinct, well-mixed 64-bit keys to signed integers, backed by two flat arrays.

    Keys are stored in ascending order at or after their home slots, so linear probing stops at the first key that is
    greater than or equal to the lookup key.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        slot_bits = max(4, (3 * len(keys) // 2).bit_length())
        self._shift = 64 - slot_bits
        order = np.argsort(keys)
        ranks = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys[order]) - ranks) + ranks
        capacity = max(1 << slot_bits, slots.max(initial=0) + 1) + 1
        self._keys = np.full(capacity, _UINT64_MAX, np.uint64)
        self._values = np.full(capacity, -1, values.dtype)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._homes(keys)
        probing = np.flatnonzero(self._keys[slots] < keys)
        while len(probing):
            slots[probing] += 1
            probing = probing[self._keys[slots[probing]] < keys[probing]]
        return np.where(self._keys[slots] == keys, self._values[slots], -1)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)
