"""Detect multiline CSV record boundaries using only the CSV grammar.

A *marker* (``is_mark``) is a line that cannot lie entirely inside a quoted field. A line that ``opens`` a quoted field
starts a multiline record if the next marker ``closes`` it validly. Otherwise it is a malformed single-line record, and
parsing restarts on the next line. Lines are dicts with ``file``, ``split_start``, an ascending ``line_id`` and those flags.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

# A task merges a record locally if it lies within the task's split and has at most this many lines.
LOCAL_LINES = 100_000

SEGMENT_SCHEMA = "file string, split_start long, first long, last long, closes boolean, ends_open boolean, ends_open_again boolean"
BOUNDARY_SPAN_SCHEMA = "file string, split_start long, first long, last long, span long"


@dataclass(order=True)
class Segment:
    """A run of nearby markers within one split, from line ``first`` to line ``last``.

    ``closes`` is the first marker's flag, or None if there are no markers. ``ends_open`` indicates whether the last
    marker leaves a quoted field open. ``ends_open_again`` applies instead when the first marker closes a field opened
    in an earlier segment.
    """

    file: str
    split_start: int
    first: int
    last: int
    closes: bool | None = None
    ends_open: bool = False
    ends_open_again: bool = True


def find_segments(lines: Iterable[dict]) -> Iterator[Segment]:
    """Yield the segments of a split, given its first line and its markers."""
    segment = None
    for line in lines:
        if segment and line["line_id"] - segment.last > LOCAL_LINES:
            yield segment
            segment = None
        segment = segment or Segment(
            line["file"], line["split_start"], line["line_id"], line["line_id"]
        )
        if line["is_mark"]:
            if segment.closes is None:
                segment.first, segment.closes = line["line_id"], line["closes"]
            segment.last = line["line_id"]
            segment.ends_open = line["opens"] and not (
                segment.ends_open and line["closes"]
            )
            segment.ends_open_again = line["opens"] and not (
                segment.ends_open_again and line["closes"]
            )
    if segment:
        yield segment


def find_boundary_spans(segments: Iterable[Segment]) -> Iterator[tuple]:
    """Yield the per-split line ranges of each record left open at the end of a segment. A null bound means unbounded."""
    span_id = 0
    for file, file_segments in groupby(sorted(segments), lambda segment: segment.file):
        open_segment, splits = None, set()
        for segment in [*file_segments, Segment(file, -1, 0, 0, closes=False)]:
            splits.add(segment.split_start)
            if segment.closes is None:
                continue
            completes_record = open_segment is not None and segment.closes
            if completes_record:
                for split in splits:
                    first_line = (
                        open_segment.last if split == open_segment.split_start else None
                    )
                    yield file, split, first_line, (
                        segment.first if split == segment.split_start else None
                    ), span_id
            elif open_segment:
                yield file, open_segment.split_start, open_segment.last, open_segment.last, span_id
            open_segment = (
                segment
                if (segment.ends_open_again if completes_record else segment.ends_open)
                else None
            )
            span_id = span_id + 1
            splits = {segment.split_start}


def merge_record_lines(lines: Iterable[tuple[str, bool, bool, bool]]) -> Iterator[str]:
    """Merge a split's ``(text, is_mark, opens, closes)`` lines into records.

    Records identified by :func:`find_boundary_spans` are assembled separately.
    """
    buffer: list[str] = []
    for text, is_mark, opens, closes in lines:
        if buffer and closes:
            yield "\n".join([*buffer, text])
            buffer = []
            continue
        if is_mark:
            yield from buffer
            buffer = []
        if buffer or opens:
            buffer.append(text)
        else:
            yield text
    yield from buffer
