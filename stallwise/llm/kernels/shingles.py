"""Word shingling, MinHash signatures (Broder, 1997) and similarity checks for near-duplicate detection."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np

from stallwise.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    segment_sums,
    sizes_to_offsets,
    batch_ranges,
    concat_ranges,
    run_start_mask,
    mix64,
)
from stallwise.llm.kernels.texts import Texts, build_byte_class_table

_WORD_BYTE_CLASSES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_PAIR_BATCH_SIZE = 2**12
_SMALL_TILE_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct ASCII-lowercased n-grams of ``words`` words; a shorter text forms a single
    shingle. Two texts are near-duplicates if their sets have a Jaccard similarity of at least ``threshold``. A pair
    exactly at the threshold shares no band with probability (1 - threshold ** rows) ** bands (3 in a million by
    default), and fails the signature comparison with probability at most ``miss_rate``. The false negative rate is far
    lower for more similar pairs.
    """

    words: int = 5
    threshold: Fraction | float = 0.8
    bands: int = 32
    rows: int = 5
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions required before two shingle sets are compared."""
        n, p = self.hashes, float(self.threshold)
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        binomial_cdf = accumulate(binomial_pmf)
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > self.miss_rate
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two sorted, non-empty sets meets the threshold."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return (
            overlap * self.threshold.denominator
            >= (len(left) + len(right) - overlap) * self.threshold.numerator
        )


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
    texts = texts.lower()
    spans = texts.words(_WORD_BYTE_CLASSES)
    word_counts = np.diff(spans.offsets)
    padded = np.insert(
        texts.hashes(spans.starts, spans.ends),
        np.repeat(spans.offsets[1:], words - 1),
        0,
    )
    rolling_hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for shift in range(words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    sizes = np.maximum(word_counts - words + 1, word_counts > 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(sizes_to_offsets(word_counts + words - 1)[:-1], sizes)
        ]
    )
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(
        segment_sums(distinct_mask, offsets, np.int64)
    )


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint for each shingle set. Equal sets have equal fingerprints."""
    return np.column_stack(
        [
            segment_sums(values, offsets, np.uint64)
            for values in (shingles, mix64(shingles))
        ]
    )


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute MinHash signatures with multiply-add hashes, keeping 16 bits per minimum. Empty sets get zeros."""
    rng = np.random.default_rng(similarity.seed)
    multipliers, increments = rng.integers(
        2**32, size=(2, similarity.hashes), dtype=np.uint32
    )
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashed = np.empty_like(values)
    starts = offsets[non_empty]
    minhashes = np.zeros((len(offsets) - 1, similarity.hashes), np.uint16)
    for column, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.multiply(values, multiplier, out=hashed)
        hashed += increment
        minhashes[non_empty, column] = np.minimum.reduceat(hashed, starts)
    return minhashes


def overlap_upper_bounds(
    sets: list[np.ndarray], tile_offsets: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each set's overlap with any other set in its tile.

    The bound is the number of its shingles that occur elsewhere in the tile, or simply the set size for small tiles.
    """
    bounds = np.array(list(map(len, sets)))
    for start, end in pairwise(tile_offsets.tolist()):
        if end - start > _SMALL_TILE_THRESHOLD:
            _, inverse, counts = np.unique(
                np.concatenate(sets[start:end]), return_inverse=True, return_counts=True
            )
            bounds[start:end] = segment_sums(
                counts[inverse] > 1, sizes_to_offsets(bounds[start:end]), np.int64
            )
    return bounds


def find_candidate_pairs(
    minhashes: np.ndarray,
    tile_offsets: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
    bands: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within a tile with sides that sum to 0, different labels and enough matching MinHash values.

    To avoid duplicates, a pair is emitted only from a tile of its first shared band, or from one with a negative band.
    """
    rows = np.arange(len(minhashes))
    min_agreement = similarity.least_agreement
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - rows - 1
    for start, end in batch_ranges(sizes_to_offsets(pair_counts), _PAIR_BATCH_SIZE):
        batch_rows = rows[start:end]
        batch_counts = pair_counts[start:end]
        left = np.repeat(batch_rows, batch_counts)
        right = concat_ranges(batch_rows + 1, batch_counts)
        is_eligible = (sides[left] + sides[right] == 0) & (
            labels[left] != labels[right]
        )
        left = left[is_eligible]
        right = right[is_eligible]
        matches = minhashes.take(left, axis=0) == minhashes.take(right, axis=0)
        is_similar = matches.sum(axis=1, dtype=np.uint16) >= min_agreement
        left, right = left[is_similar], right[is_similar]
        first_shared_band = (
            matches[is_similar]
            .reshape(-1, similarity.bands, similarity.rows)
            .all(axis=2)
            .argmax(axis=1)
        )
        should_emit = (bands[left] < 0) | (bands[left] == first_shared_band)
        yield left[should_emit], right[should_emit]
