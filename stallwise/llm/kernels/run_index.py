"""A run-length index (Gagie, Navarro and Prezza, 2018) over a collection of texts.

The index stores the runs of the Burrows-Wheeler transform (BWT) and a suffix array sample at the end of each run. It
stores neither the texts nor the full suffix array, so its size scales with the number of runs, which is small for
repetitive texts.
"""

from collections.abc import Iterator

import numpy as np

from stallwise.llm.kernels.arrays import sizes_to_offsets, run_start_mask
from stallwise.llm.kernels.texts import PADDING, Texts

_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS
_INITIAL_PREFIX_LENGTH = 5


class RunLengthIndex:
    """An index of up to ``MAX_SYMBOLS`` symbols: each text's bytes, followed by a terminator that never matches.

    Positions include terminators, so text i starts at ``texts.offsets[i] + i``.
    """

    def __init__(self, texts: Texts):
        sizes = np.diff(texts.offsets) + 1
        self.size = int(sizes.sum())
        if self.size > MAX_SYMBOLS:
            raise ValueError(f"one index holds at most {MAX_SYMBOLS} symbols")
        self._terminators = sizes_to_offsets(sizes)[1:] - 1
        suffix_lengths = np.repeat(self._terminators, sizes) - np.arange(self.size)
        symbols = np.insert(
            texts.numbers("u1")[:-1].astype(np.uint16) + 1, texts.offsets[1:], 0
        )

        suffix_array = _build_suffix_array(symbols, suffix_lengths)
        bwt = symbols[suffix_array - 1]
        is_run_start = run_start_mask(bwt)
        self._run_starts = np.flatnonzero(is_run_start)
        self._run_symbols = bwt[self._run_starts]
        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -self.size % 64)), bitorder="little"
        ).view(np.uint64)
        self._heads_before = sizes_to_offsets(np.bitwise_count(self._head_bits))

        # LF mapping moves each run as a contiguous block to just after the previous run in this sort order.
        # The first non-terminator run follows the last terminator.
        run_ends = np.append(self._run_starts[1:], self.size)
        order = np.argsort(self._run_symbols, kind="stable")
        self._targets, self._samples = np.empty((2, self.runs), np.int64)
        self._targets[order] = sizes_to_offsets((run_ends - self._run_starts)[order])[
            :-1
        ]
        last_positions = (
            np.where(self._run_symbols == 0, self.size, suffix_array[run_ends - 1]) - 1
        )
        self._samples[order] = np.roll(last_positions[order], 1)
        self._sample_lengths = _match_lengths(
            symbols, suffix_lengths, suffix_array[self._run_starts] - 1, self._samples
        )

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._run_starts)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield positions with the start and length of their longest match among lexicographically smaller suffixes.

        All texts are traversed backwards in lockstep. Within a run, a match extends by one symbol; at the start of a
        run, it resets to the sample at the end of that symbol's previous run.
        """
        rows, positions = np.arange(len(self._terminators)), self._terminators
        matches, lengths = np.roll(positions, 1), np.zeros_like(positions)
        while len(rows):
            runs = self._run_of(rows)
            active = self._run_symbols[runs] != 0
            runs, rows, positions, matches, lengths = (
                a[active] for a in (runs, rows, positions, matches, lengths)
            )
            offsets_in_run = rows - self._run_starts[runs]
            matches = np.where(offsets_in_run > 0, matches - 1, self._samples[runs])
            lengths = np.where(
                offsets_in_run > 0, lengths + 1, self._sample_lengths[runs]
            )
            rows, positions = self._targets[runs] + offsets_in_run, positions - 1
            yield positions, matches, lengths

    def repeats(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose ``length``-byte substring also occurs at an earlier position."""
        links = np.arange(self.size)
        for positions, matches, lengths in self.matching_statistics():
            links[positions] = np.where(lengths >= length, matches, positions)
        # The links chain all occurrences of a substring in suffix order, so the root may not be the earliest one.
        linked = unresolved = np.flatnonzero(links != np.arange(self.size))
        while len(unresolved):
            parents = links[unresolved]
            links[unresolved] = links[parents]
            unresolved = unresolved[links[unresolved] != parents]
        earliest = np.arange(self.size)
        np.minimum.at(earliest, links[linked], linked)
        return earliest[links] < np.arange(self.size)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        blocks = rows >> 6
        return (
            self._heads_before[blocks]
            + np.bitwise_count(self._head_bits[blocks] << (~rows & 63).view(np.uint64))
            - 1
        )


def _build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling (Larsson and Sadakane, 2007), re-sorting only tied suffixes."""
    size = len(symbols)
    prefix_length = _INITIAL_PREFIX_LENGTH
    rows = np.arange(size)
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, prefix_length))
    for offset in range(prefix_length):
        keys *= 257
        keys += padded[offset : offset + size] * (suffix_lengths > offset)
    tied, is_group_start = _sort_by_key(keys, rows)
    is_group_start |= suffix_lengths[tied] < prefix_length
    ranks = np.empty(size, np.int64)
    while len(tied):
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        tied, is_group_start = _sort_by_key(
            ranks[tied] << _POSITION_BITS | ranks[tied + prefix_length], tied
        )
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sorted by key, and a mask marking the start of each group of equal keys."""
    packed = keys << _POSITION_BITS | positions
    packed.sort()
    return packed & (MAX_SYMBOLS - 1), run_start_mask(packed >> _POSITION_BITS)


def _match_lengths(
    symbols: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    chunks = np.ndarray(
        (len(symbols),),
        "<u8",
        (symbols - 1).astype(np.uint8).tobytes() + PADDING,
        strides=(1,),
    )
    max_lengths = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths)
    offset = 0
    while len(active_pairs):
        diff_bits = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
