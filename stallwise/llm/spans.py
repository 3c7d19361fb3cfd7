"""Utilities for merging and replacing text spans, represented as structs with ``start`` and an exclusive ``end``."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.llm.tasks import apply_arrow_udf


def merge_overlapping_spans(spans: Iterable[dict]) -> list[dict]:
    """Sort spans by start offset and merge overlapping ones, keeping the first span's other fields."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] < merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def edited(
    text: str | bytes, spans: Iterable[dict], replacement: Callable[[dict], str | bytes]
) -> str | bytes:
    """Return ``text`` with each span replaced, after applying :func:`merge_overlapping_spans`."""
    parts, offset = [], 0
    for span in merge_overlapping_spans(spans):
        parts += [text[offset : span["start"]], replacement(span)]
        offset = span["end"]
    return text[:0].join([*parts, text[offset:]])


def replace_spans(
    text: Column,
    spans: Column,
    text_type: str,
    replacement: Callable[[dict], str | bytes],
) -> Column:
    """Replace spans in a text column using :func:`edited`. Texts without spans are not sent to Python.

    Offsets are in code points if ``text_type`` is 'string', and in bytes if it is 'binary'.
    """

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                row_text and edited(row_text, row_spans, replacement)
                for row_text, row_spans in pairs
            ],
            texts.type,
        )

    return F.coalesce(
        apply_arrow_udf(
            replace_in_batch, text_type, F.when(F.size(spans) > 0, text), spans
        ),
        text,
    )
