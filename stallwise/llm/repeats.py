"""Exact substring deduplication: remove every byte of a long substring that also starts earlier in the corpus.

A single index of the corpus would not fit in one task, so the corpus is partitioned across many run-length indexes
such that identical windows always end up in the same one:

1. Texts are split into segments around anchors. Anchor hashes are shuffled instead of text, and segments whose anchor
   is unique in the corpus are pruned. The rest are candidates.
2. Candidates are grouped by anchor. For skewed anchors, segments are deduplicated before the shuffle, and the anchor
   is extended until the remaining segments split into smaller groups.
3. Tasks index the distinct segments of complete groups, stream their matching statistics, and emit each window's
   first occurrence.
4. Candidate windows that are not first occurrences are the repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import (
    Store,
    attach,
    document_key,
    keep,
    lookup_join,
    get_shuffle_partitions,
    working_tables,
)
from stallwise.llm.kernels.anchors import split_anchored_segments
from stallwise.llm.kernels.arrays import (
    sizes_to_offsets,
    batch_ranges,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from stallwise.llm.kernels.run_index import MAX_SYMBOLS, RunLengthIndex
from stallwise.llm.kernels.texts import flatten, iter_text_slices
from stallwise.llm.spans import replace_spans
from stallwise.llm.tasks import Batches, apply_arrow_udf, map_groups
from stallwise.operators.frames import stack

INDEX_SYMBOLS = 2**17
BUCKET_TEXT_BYTES = 2**25
_ENTRIES_PER_BATCH = 2**17
_PIECES_PER_BATCH = 2**17
_TEXT_BYTES_PER_BATCH = 2**23
_DOCUMENT_KEYS = ("id", "variant")
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# "place" is a segment's bit-packed position: first window (32 bits), window count (16) and anchor offset (16).
_ENTRY_DTYPE = np.dtype(
    [("anchor", "<u8"), ("id", "<i8"), ("variant", "<i4"), ("place", "<i8")]
)
_DUPLICATE_ANCHOR_MARKER = 0


def find_repeats(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_group: int = 4096,
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by ``length``-byte substrings that also occur earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, where occurrences may
    overlap. Matches never cross documents. Null, empty and short texts have no spans. Rows with the same id and text
    count as one document and get the same spans; other rows sharing an id are ordered deterministically, and null ids
    sort last. ``max_group`` limits how many segments must be indexed together and does not affect the result. The
    input is scanned four times and must be file-backed so that a retried task sees rows in the same order.
    """
    if not 12 <= length <= 10_000:
        raise ValueError("length must lie between 12 and 10,000 bytes")
    key = document_key(id_column, text_column)
    texts = docs.select(*key, F.col(text_column).cast("binary").alias("text"))
    anchor_width = length // 3
    max_group = min(max_group, MAX_SYMBOLS // (2 * length))
    with working_tables(docs.sparkSession) as store:
        candidates = store(_find_candidates(texts, length, anchor_width))
        segments = _extract_candidate_segments(
            texts.join(candidates, list(_DOCUMENT_KEYS)), length
        )
        groups = stack(
            _split_large_groups(segments, length, anchor_width, max_group, store)
        )
        first_occurrences = (
            _find_first_occurrences(groups, length)
            .groupBy(*_DOCUMENT_KEYS)
            .agg(F.collect_list("place").alias("firsts"))
        )
        spans = _repeated_spans(F.col("places"), F.col("firsts"), length).alias("spans")
        spans_df = keep(
            candidates.join(first_occurrences, list(_DOCUMENT_KEYS), "left").select(
                *_DOCUMENT_KEYS, spans
            )
        )
    return attach(
        docs,
        key,
        spans_df,
        lambda result: {
            "spans": F.coalesce(result["spans"], F.array().cast(_SPANS_TYPE))
        },
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans`` from :func:`find_repeats` and ``kept``, the remaining bytes. Removal may split a character."""
    docs_with_spans = find_repeats(docs, length, id_column, text_column)
    deduplicated_text = replace_spans(
        F.coalesce(text_column, F.lit("")).cast("binary"),
        F.col("spans"),
        "binary",
        lambda span: b"",
    )
    return docs_with_spans.withColumn("kept", deduplicated_text)


def _find_candidates(texts: DataFrame, length: int, anchor_width: int) -> DataFrame:
    """For each document, return the positions (``places``) of segments whose anchor is repeated in the corpus."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        4 * get_shuffle_partitions(texts.sparkSession), total_bytes // BUCKET_TEXT_BYTES
    )

    def bucket_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for entries in _iter_anchor_entries(batches, length, anchor_width):
            if sum(map(len, buffer)) >= _ENTRIES_PER_BATCH:
                yield _bucket_entries(np.concatenate(buffer), num_buckets)
                buffer = []
            buffer.append(entries)
        if buffer:
            yield _bucket_entries(np.concatenate(buffer), num_buckets)

    bucketed = texts.mapInArrow(bucket_anchors, "bucket long, entries binary")
    repeated = bucketed.groupBy("bucket").applyInArrow(
        _filter_repeated_anchors, "id long, variant int, place long"
    )
    return repeated.groupBy(*_DOCUMENT_KEYS).agg(F.collect_set("place").alias("places"))


def _iter_anchor_entries(
    batches: Batches, length: int, anchor_width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            for starts, window_counts, anchors in split_anchored_segments(
                texts, length, anchor_width
            ):
                doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
                entries = np.empty(len(starts), _ENTRY_DTYPE)
                entries["anchor"] = texts.hashes(anchors, anchors + anchor_width)
                entries["place"] = (
                    (starts - texts.offsets[doc_indices]) << 32
                    | window_counts << 16
                    | (anchors - starts)
                )
                for name in _DOCUMENT_KEYS:
                    entries[name] = batch[name].to_numpy()[rows][doc_indices]
                yield entries


def _bucket_entries(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition entries by anchor and pack them into one row per bucket.

    Two entries prove that an anchor repeats, so any more are marked as duplicates and spread evenly to avoid skew.
    """
    order = np.argsort(entries["anchor"], kind="stable")
    anchors = entries["anchor"][order]
    excess_indices = order[2:][anchors[2:] == anchors[:-2]]
    bucket_ids = (entries["anchor"] % num_buckets).view(np.int64)
    bucket_ids[excess_indices] = (
        bucket_ids[excess_indices] + excess_indices
    ) % num_buckets
    # 32 hash bits are enough within a bucket, since a collision only adds a false-positive candidate.
    entries["anchor"] >>= 32
    entries["anchor"][excess_indices] = _DUPLICATE_ANCHOR_MARKER
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_offsets(bucket_ids[order])[:-1]
    # Entries compress much better with their bytes in column-major order.
    byte_columns = (
        entries.take(order).view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    )
    packed = [chunk.tobytes() for chunk in np.hsplit(byte_columns, starts)[1:]]
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "entries": pa.array(packed, pa.binary())}
    )


def _filter_repeated_anchors(bucket: pa.Table) -> pa.Table:
    byte_columns = [
        np.frombuffer(chunk, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for chunk in bucket["entries"].to_pylist()
    ]
    entries = np.frombuffer(np.hstack(byte_columns).T.tobytes(), _ENTRY_DTYPE)
    _, anchor_indices, counts = np.unique(
        entries["anchor"], return_inverse=True, return_counts=True
    )
    repeated = entries[
        (counts[anchor_indices] > 1) | (entries["anchor"] == _DUPLICATE_ANCHOR_MARKER)
    ]
    return pa.table(
        {name: repeated[name].copy() for name in (*_DOCUMENT_KEYS, "place")}
    )


def _extract_candidate_segments(candidates: DataFrame, length: int) -> DataFrame:
    """Return each segment (``piece``) with its document key, ``start`` and ``anchor`` offset, deduplicated per batch."""
    sort_keys = [(name, "ascending") for name in (*_DOCUMENT_KEYS, "place")]

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                positions = batch["places"][rows].flatten()
                doc_indices = pc.list_parent_indices(batch["places"][rows])
                locations = (
                    batch[rows]
                    .select(_DOCUMENT_KEYS)
                    .take(doc_indices)
                    .append_column("place", positions)
                )
                starts, ends = (
                    _decode_window_ranges(positions.to_numpy())
                    + texts.offsets[doc_indices.to_numpy()]
                )
                for offset in range(0, len(locations), _PIECES_PER_BATCH):
                    chunk = slice(offset, offset + _PIECES_PER_BATCH)
                    bounds = zip(
                        starts[chunk].tolist(), (ends[chunk] + length - 1).tolist()
                    )
                    segments = pa.array(
                        (texts.data[start:end] for start, end in bounds), pa.binary()
                    )
                    sorted_segments = (
                        locations[chunk]
                        .append_column("piece", segments)
                        .sort_by(sort_keys)
                    )
                    yield sorted_segments.take(
                        _first_occurrence_indices(sorted_segments)
                    )

    segments = candidates.mapInArrow(
        extract_segments, "id long, variant int, place long, piece binary"
    )
    return segments.withColumns(
        {"start": F.shiftright("place", 32), "anchor": F.col("place") % 2**16}
    ).drop("place")


def _first_occurrence_indices(segments: pa.RecordBatch) -> np.ndarray:
    return np.unique(segments["piece"].dictionary_encode().indices, return_index=True)[
        1
    ]


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEYS, "start", "anchor")).alias(
        "first"
    )
    return segments.groupBy("piece").agg(first_occurrence).select("piece", "first.*")


def _split_large_groups(
    segments: DataFrame, length: int, anchor_width: int, max_group: int, store: Store
) -> Iterator[DataFrame]:
    """Assign each segment to a ``group`` of at most ``max_group`` rows. Identical windows always share a group."""
    while True:
        segments = store(
            segments.withColumn(
                "group",
                F.xxhash64(F.substring("piece", F.col("anchor") + 1, anchor_width)),
            )
        )
        oversized_groups = store(
            segments.groupBy("group").count().filter(F.col("count") > max_group)
        )
        if anchor_width == length or oversized_groups.isEmpty():
            yield segments
            return
        with_counts = lookup_join(
            segments, oversized_groups, "group", by="piece", how="left"
        )
        yield with_counts.filter("count IS NULL").drop("count")
        extension = (length - anchor_width + 1) // 2
        segments = _deduplicate_segments(
            _extend_anchors(with_counts.filter("count > 0"), length, extension)
        )
        anchor_width = anchor_width + extension


def _extend_anchors(segments: DataFrame, length: int, extension: int) -> DataFrame:
    """Split each segment in two: windows with ``extension`` bytes before the anchor extend it left, the rest right."""
    start = F.col("start")
    anchor = F.col("anchor")
    size = F.length("piece")
    split_offset = F.greatest(
        F.lit(0), F.least(anchor - extension + 1, size - length + 1)
    )
    splits = [
        (F.substring("piece", 1, split_offset + length - 1), start, anchor - extension),
        (
            F.substring("piece", split_offset + 1, size),
            start + split_offset,
            anchor - split_offset,
        ),
    ]
    structs = [
        F.struct(
            segment.alias("piece"), position.alias("start"), offset.alias("anchor")
        )
        for segment, position, offset in splits
    ]
    return segments.select(*_DOCUMENT_KEYS, F.inline(F.array(*structs))).filter(
        F.length("piece") >= length
    )


def _find_first_occurrences(segments: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows with no earlier occurrence, as packed positions."""
    search = partial(_search_groups, length=length)
    schema = "id long, variant int, place long"
    return map_groups(
        segments.drop("anchor"), ["group"], [*_DOCUMENT_KEYS, "start"], search, schema
    )


def _search_groups(
    batch: pa.RecordBatch, groups: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    first_indices = _first_occurrence_indices(batch)
    batch = batch.take(first_indices)
    group_sizes = np.diff(np.searchsorted(first_indices, groups))
    singletons = batch.filter(np.repeat(group_sizes == 1, group_sizes))
    yield _encode_positions(
        singletons,
        0,
        pc.binary_length(singletons["piece"]).to_numpy().astype(np.int64) - length + 1,
    )

    batch = batch.filter(np.repeat(group_sizes > 1, group_sizes))
    groups = sizes_to_offsets(group_sizes[group_sizes > 1])
    symbol_offsets = sizes_to_offsets(pc.binary_length(batch["piece"]).to_numpy() + 1)
    for first, last in batch_ranges(symbol_offsets[groups], INDEX_SYMBOLS):
        segments = batch[groups[first] : groups[last]]
        texts = flatten(segments["piece"])
        segment_starts = texts.offsets[:-1] + np.arange(len(segments))
        is_first = ~RunLengthIndex(texts).repeats(length)
        is_first[
            concat_ranges(
                segment_starts + np.diff(texts.offsets) - length + 1,
                np.full(len(segments), length),
            )
        ] = False
        starts, ends = find_true_runs(is_first)
        segment_indices = np.searchsorted(segment_starts, starts, "right") - 1
        yield _encode_positions(
            segments.take(segment_indices),
            starts - segment_starts[segment_indices],
            ends - starts,
        )


def _encode_positions(
    segments: pa.RecordBatch,
    window_offsets: np.ndarray | int,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    positions = (
        segments["start"].to_numpy() + window_offsets
    ) << 32 | window_counts << 16
    return segments.select(_DOCUMENT_KEYS).append_column("place", pa.array(positions))


def _decode_window_ranges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of the window range in each packed position."""
    return positions >> 32, (positions >> 32) + (positions >> 16 & 0xFFFF)


def _repeated_spans(
    candidates: Column, first_occurrences: Column, length: int
) -> Column:
    """Return the spans covered by candidate windows that are not first occurrences."""

    def compute_spans(
        positions: pa.ListScalar, first_positions: pa.ListScalar
    ) -> list[tuple[int, int]]:
        (starts, ends), (gap_starts, gap_ends) = _decode_window_ranges(
            positions.values.to_numpy()
        ), _decode_window_ranges(first_positions.values.to_numpy())
        starts = np.sort(np.append(starts, gap_ends))
        ends = np.sort(np.append(ends, gap_starts))
        starts, ends = starts[starts < ends], ends[starts < ends] + length - 1
        breaks = np.flatnonzero(starts[1:] > ends[:-1])
        return list(
            zip(
                np.append(starts[:1], starts[breaks + 1]).tolist(),
                np.append(ends[breaks], ends[-1:]).tolist(),
            )
        )

    def compute_batch_spans(positions: pa.Array, first_positions: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_spans, positions, first_positions),
            pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        )

    return apply_arrow_udf(
        compute_batch_spans,
        _SPANS_TYPE,
        candidates,
        F.coalesce(first_occurrences, F.array().cast("array<long>")),
    )
