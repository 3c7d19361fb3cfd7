"""Content-defined chunking of texts, so that identical windows can be grouped without pairwise comparison.

A window's anchor is the substring whose leading bytes have the lowest hash (a minimizer; Roberts et al., 2004).
Identical windows therefore have identical anchors. A segment is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stallwise.llm.kernels.arrays import concat_ranges, run_offsets
from stallwise.llm.kernels.texts import Texts

_BLOCK_SIZE = 2**16


class AnchoredSegments(NamedTuple):
    """Each segment's start offset, window count and anchor offset. Offsets are relative to the text buffer."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def split_anchored_segments(
    texts: Texts, length: int, anchor_width: int
) -> Iterator[AnchoredSegments]:
    """Yield segments per block, covering each ``length``-byte window once, with anchors of ``anchor_width`` bytes."""
    max_anchor_offset = length - anchor_width
    num_windows = texts.size - length + 1
    for start in range(0, num_windows, _BLOCK_SIZE - max_anchor_offset):
        end = min(start + _BLOCK_SIZE - max_anchor_offset, num_windows)
        anchors = _minimizer_positions(
            texts.numbers("<u4")[start : end + max_anchor_offset], max_anchor_offset + 1
        )
        text_ends = (
            texts.offsets[slice(*np.searchsorted(texts.offsets, [start, end + length]))]
            - start
        )
        invalid_starts, invalid_ends = np.clip(
            [text_ends - length + 1, text_ends], 0, end - start
        )
        anchors[concat_ranges(invalid_starts, invalid_ends - invalid_starts)] = -1
        offsets = run_offsets(anchors)
        is_valid = anchors[offsets[:-1]] >= 0
        run_starts = offsets[:-1][is_valid]
        yield AnchoredSegments(
            start + run_starts,
            np.diff(offsets)[is_valid],
            start + anchors[run_starts].astype(np.int64),
        )


def _minimizer_positions(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``window_size`` values."""
    min_hashes = values * np.uint32(0x9E3779B1)
    min_hashes &= 0xFFFF0000
    min_hashes |= np.arange(len(values), dtype=np.uint32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        current_size += step
    return (min_hashes & 0xFFFF).view(np.int32)
