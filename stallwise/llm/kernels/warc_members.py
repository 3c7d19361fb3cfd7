"""Write WARC records (ISO 28500) as individual gzip members, and read the members that start in a byte range."""

import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Deflate can store this many bytes uncompressed, so an archive nested in a payload can mimic valid members that far.
_MAX_STORED_BLOCK_BYTES = 65_535
_BUFFER_BYTES = 2**20
_FIRST_READ_BYTES = 2**11
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Member(NamedTuple):
    """The byte range and parsed record of a gzip member.

    ``fields`` has lowercase keys. It is empty for an empty member and None for a corrupt range.
    """

    start: int
    end: int
    fields: dict[str, str] | None
    block: bytes


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return b32encode(sha1(data, usedforsecurity=False).digest()).decode()


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, appending an empty member if needed so the output ends in a zero byte."""
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**fields, "Content-Length": len(block)}.items()
        ),
    ]
    member = zlib.compress(
        b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", level, _GZIP_WBITS)
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, lowercasing their names."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in lines}


class WarcReader:
    """A splittable reader of gzip members. Readers of adjacent splits agree on boundaries without coordinating."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield members from the first verified boundary at or after ``start`` up to the first at or after ``end``."""
        offset = self._next_boundary(start, end) if start else 0
        if offset >= end:
            return
        stop = self._next_boundary(end, self._size)
        while offset < stop:
            member = self._decode(offset) or Member(
                offset, self._next_boundary(offset + 1, stop), None, b""
            )
            yield member
            offset = member.end

    def _next_boundary(self, start: int, end: int) -> int:
        """Return the offset of the first verified member boundary in the range, or ``end`` if there is none."""
        for chunk_start in range(start, end, _MAX_STORED_BLOCK_BYTES):
            chunk = self._read(
                chunk_start,
                min(_MAX_STORED_BLOCK_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            magic_index = -1
            while (magic_index := chunk.find(GZIP_MAGIC, magic_index + 1)) >= 0:
                if self._is_boundary(chunk_start + magic_index):
                    return chunk_start + magic_index
        return end

    def _is_boundary(self, offset: int) -> bool:
        """Check whether consecutive valid members run from ``offset`` to EOF or past the maximum stored block size."""
        target_offset = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (member := self._decode(offset)):
            offset = member.end
        return offset >= target_offset

    def _decode(self, start: int) -> Member | None:
        """Decode the member at ``start``.

        Return None unless its checksum is valid and it is either empty or contains exactly one record.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = b""
        offset = start
        fields, block_start, expected_size = None, 0, 0
        while not decompressor.eof:
            chunk = self._read(offset, max(_FIRST_READ_BYTES, offset - start))
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            offset += len(chunk)
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            if fields is None and BLANK_LINE in content:
                block_start = content.index(BLANK_LINE) + len(BLANK_LINE)
                fields = parse_header_fields(content[: block_start - len(BLANK_LINE)])
                expected_size = (
                    block_start + (parse_content_length(fields) or 0) + len(BLANK_LINE)
                )
            if fields is not None and len(content) > expected_size:
                return None
        if len(content) != expected_size:
            return None
        return Member(
            start,
            offset - len(decompressor.unused_data),
            fields or {},
            content[block_start : -len(BLANK_LINE)],
        )

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self._size - start)
        if start < self._buffer_start or start + length > self._buffer_start + len(
            self._buffer
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(max(length, _BUFFER_BYTES), start),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + length
        ]


def parse_content_length(fields: Mapping[str, str]) -> int | None:
    """Return Content-Length as an integer, or None if it is missing or invalid."""
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None
