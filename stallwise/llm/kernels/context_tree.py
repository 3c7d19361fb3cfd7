"""Prediction by partial matching (Cleary and Witten, 1984), with Moffat's escape method C and full exclusion.

An n-gram is a byte and its preceding context, packed into one integer with the byte in the lowest eight bits.
"""

from typing import NamedTuple

import numpy as np

from stallwise.llm.kernels.arrays import segment_sums, run_offsets
from stallwise.llm.kernels.texts import Texts

MAX_ORDER = 4
_POSITION_BITS = 21


def byte_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    ngrams = np.ndarray(
        (texts.size,), ">i8", bytes(7) + texts.data, strides=(1,)
    ) & _mask(order)
    for depth in range(order):
        positions = texts.offsets[:-1] + depth
        ngrams[positions[positions < texts.offsets[1:]]] |= _mask(order) - _mask(depth)
    return ngrams


class _Level(NamedTuple):
    """Statistics for all contexts of one length.

    ``excluded`` holds, for each context, the total count of its observed bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """A static PPM model of one language, with byte counts for every context length up to ``order``.

    Scoring never updates the counts. For every n-gram, the input must also include its suffix without the first byte.
    """

    def __init__(
        self, order: int, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ):
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            rows = np.flatnonzero(depths == depth)
            rows = rows[np.argsort(ngrams[rows])]
            self._levels.append(self._level(depth, ngrams[rows], counts[rows]))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        Includes the escape cost of every known context in which the byte was not observed.
        """
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        uncoded = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(uncoded)
            context_hits, nodes = _search_sorted(
                level.contexts, (ngrams[rows] & _mask(depth)) >> 8
            )
            rows = rows[context_hits]
            ngram_hits, children = _search_sorted(
                level.grams, ngrams[rows] & _mask(depth)
            )
            numerators = level.escapes[nodes]
            denominators = level.totals[nodes] + numerators - excluded[rows]
            numerators[ngram_hits] = level.counts[children]
            bits[rows] += np.log2(denominators / numerators)
            excluded[rows] = level.excluded[nodes]
            uncoded[rows[ngram_hits]] = False
        bits[uncoded] += np.log2(max(1, 256 - len(self._levels[0].grams)))
        return bits

    def _level(self, depth: int, ngrams: np.ndarray, counts: np.ndarray) -> _Level:
        offsets = run_offsets(ngrams >> 8)
        backoff_counts = np.zeros_like(counts)
        if depth:
            backoff_level = self._levels[depth - 1]
            backoff_counts = backoff_level.counts[
                np.searchsorted(backoff_level.grams, ngrams & _mask(depth - 1))
            ]
        totals = segment_sums(counts, offsets, np.int64)
        excluded = segment_sums(backoff_counts, offsets, np.int64)
        return _Level(
            ngrams,
            counts,
            ngrams[offsets[:-1]] >> 8,
            totals,
            np.diff(offsets),
            excluded,
        )


def text_code_lengths(texts: Texts, order: int, trees: list[ContextTree]) -> np.ndarray:
    """Return the code length in bits of each text (rows) under each tree (columns).

    N-grams are deduplicated within each batch so that repeats are scored only once.
    """
    ngrams = byte_ngrams(texts, order)
    bits = np.zeros((len(texts.offsets) - 1, len(trees)))
    for start in range(0, len(ngrams), 1 << _POSITION_BITS):
        distinct, inverse = _unique_with_inverse(
            ngrams[start : start + (1 << _POSITION_BITS)]
        )
        offsets = np.clip(texts.offsets - start, 0, len(inverse))
        for column, tree in enumerate(trees):
            bits[:, column] += segment_sums(
                tree.code_lengths(distinct)[inverse], offsets, np.float64
            )
    return bits


def _unique_with_inverse(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(..., return_inverse=True)`` with a direct sort, several times faster than argsort."""
    packed = ngrams << _POSITION_BITS
    packed |= np.arange(len(ngrams))
    packed.sort()
    offsets = run_offsets(packed >> _POSITION_BITS)
    distinct = packed[offsets[:-1]] >> _POSITION_BITS
    inverse = np.empty(len(ngrams), np.intp)
    packed &= (1 << _POSITION_BITS) - 1
    inverse[packed] = np.repeat(np.arange(len(distinct)), np.diff(offsets))
    return distinct, inverse


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys``, and their positions in it."""
    positions = np.searchsorted(sorted_keys, values)
    found = np.flatnonzero(positions < len(sorted_keys))
    found = found[sorted_keys[positions[found]] == values[found]]
    return found, positions[found]


def _mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1
