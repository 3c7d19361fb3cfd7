"""Batches of texts in a single byte buffer, with words represented as spans and hashes instead of Python objects."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallwise.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    batch_ranges,
    concat_ranges,
    mix64,
)

SLICE_BYTES = 2**19
PADDING = bytes(8)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a translation table from each byte to the 1-based index of its first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


class WordSpans(NamedTuple):
    """Byte ranges in :class:`Texts`. The spans of text i are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Concatenated texts followed by ``PADDING``. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @property
    def size(self) -> int:
        """The total size of the texts in bytes, excluding padding."""
        return int(self.offsets[-1])

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def numbers(self, dtype: str) -> np.ndarray:
        """Return a strided view that reads one ``dtype`` value starting at every byte offset."""
        return np.ndarray((self.size + 1,), dtype, self.data, strides=(1,))

    def words(self, class_table: bytes) -> WordSpans:
        """Return the maximal runs of bytes of the same class, skipping class 0."""
        byte_classes = np.frombuffer(
            self.data.translate(class_table), np.uint8, self.size + 1
        )
        is_boundary = np.concatenate([[True], byte_classes[1:] != byte_classes[:-1]])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return WordSpans(
            starts, boundaries[1:][word_runs], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        chunks = self.numbers("<u8")
        lengths = ends - starts
        hashes = (
            mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) >> 3
        chunk_indices = concat_ranges(1, extra_chunks)
        span_indices = np.repeat(long_spans, extra_chunks)
        chunk_starts = starts[span_indices] + 8 * chunk_indices
        chunk_hashes = mix64(
            chunks[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - chunk_starts, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunk_hashes + chunk_indices.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(extra_chunks)[:-1],
        )
        return mix64(hashes)


def flatten(column: pa.Array) -> Texts:
    """Convert a string or binary column to :class:`Texts`, treating nulls as empty strings."""
    data, offsets = _get_buffers(column)
    return _slice_texts(data, offsets)


def iter_text_slices(
    column: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) batches of a column, sized to fit the CPU cache. A text is never split across batches."""
    data, offsets = _get_buffers(column)
    for start, end in batch_ranges(offsets, size):
        yield slice(start, end), _slice_texts(data, offsets[start : end + 1])


def _get_buffers(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    return memoryview(data or b""), np.frombuffer(
        offsets, np.int64, len(column) + 1, 8 * column.offset
    )


def _slice_texts(data: memoryview, offsets: np.ndarray) -> Texts:
    return Texts(
        b"".join([data[offsets[0] : offsets[-1]], PADDING]), offsets - offsets[0]
    )
