"""Detect and remove benchmark contamination in a training corpus.

Tasks build suffix automata from groups of benchmark items and write them to shared storage. Scan tasks load them
from there and stream the corpus through each automaton without a shuffle.
Words are runs of ASCII letters, ASCII digits and any non-ASCII characters. Only A to Z are lowercased.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from stallwise.llm.frames import (
    attach,
    document_key,
    keep,
    unique_column_name,
    expand_struct,
)
from stallwise.llm.kernels.arrays import StaticHashTable, find_true_runs
from stallwise.llm.kernels.suffix_automaton import ItemAutomaton
from stallwise.llm.kernels.texts import (
    Texts,
    WordSpans,
    build_byte_class_table,
    flatten,
    iter_text_slices,
)
from stallwise.llm.spans import edited, merge_overlapping_spans
from stallwise.llm.tasks import Batches, apply_arrow_udf
from stallwise.operators.frames import literal_frame, stack
from stallwise.sources.scratch import create_scratch_folder

_WORD_BYTE_CLASSES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and the amount of benchmark data matched in each pass over the corpus.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word is a hit
    if it falls within a matched window. A document is contaminated if it has at least one hit and its hit ratio is
    at least ``coverage``. An automaton accepts no more items once they total ``pass_bytes``, which bounds its memory
    use; a larger benchmark takes more passes and gives the same result.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    pass_bytes: int = 2**21


def find_overlap(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add overlap metrics between each document's full text and ``items`` (columns ``item_id`` and ``text``).

    Adds ``n_words``, ``n_hit``, ``longest_match`` (in words, among matches containing a window), ``items`` (distinct
    IDs of matched items, sorted as strings), ``spans`` (byte ranges of the hits) and ``contaminated``.
    Null and empty texts have no words, in both documents and items. Items with a null ID match but are not listed.
    Identical texts get identical results, even with different, duplicate or null IDs. Empty ``items`` gives no hits.
    """
    temp_col = unique_column_name(docs)
    scanned_df = _scan(docs, items, limits, id_column, text_column, temp_col)
    metrics = (
        F.col(temp_col)
        .dropFields("remainder")
        .withField("contaminated", _is_contaminated(F.col(temp_col), limits))
    )
    return expand_struct(scanned_df, metrics).drop(temp_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that :func:`find_overlap` flags as contaminated and remove matched spans from the rest."""
    temp_col = unique_column_name(docs)
    clean_df = _scan(docs, items, limits, id_column, text_column, temp_col).where(
        ~_is_contaminated(F.col(temp_col), limits)
    )
    return clean_df.withColumn(
        text_column,
        F.coalesce(F.col(temp_col)["remainder"].cast("string"), text_column),
    ).drop(temp_col)


@dataclass
class _Overlap:
    """One document's matches accumulated across passes and, if there are any, its text with them removed."""

    n_words: int = 0
    n_hit: int = 0
    longest_match: int = 0
    items: list[str] = field(default_factory=list)
    spans: list[dict] = field(default_factory=list)
    remainder: bytes | None = None

    @classmethod
    def of(cls, pass_results: list[dict]) -> "_Overlap":
        """Combine the matches from several passes, without computing word or hit counts."""
        return cls(
            longest_match=max(
                (result["longest_match"] for result in pass_results), default=0
            ),
            items=[item for result in pass_results for item in result["items"]],
            spans=[span for result in pass_results for span in result["spans"]],
        )


class _Matcher:
    """The vocabulary and suffix automaton for a chunk of benchmark items."""

    def __init__(self, items: list[dict], window: int):
        texts = flatten(pa.array([item["text"] for item in items], pa.binary())).lower()
        words = texts.words(_WORD_BYTE_CLASSES)
        word_hashes, word_ids = np.unique(
            texts.hashes(words.starts, words.ends), return_inverse=True
        )
        sequences = [
            word_ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._ids = [item["item_id"] for item in items]
        self._vocabulary = StaticHashTable(
            word_hashes, np.arange(len(word_hashes), dtype=np.int32)
        )
        self._automaton = ItemAutomaton(sequences, window)
        self._shortest = min(
            [window, *(len(sequence) for sequence in sequences if sequence)]
        )

    def extend(self, overlaps: list[_Overlap], texts: Texts) -> None:
        """Match the texts against this matcher's items and update ``overlaps`` in place."""
        lowercased = texts.lower()
        words = lowercased.words(_WORD_BYTE_CLASSES)
        word_ids = self._vocabulary.get(lowercased.hashes(words.starts, words.ends))
        runs = self._known_runs(word_ids, words.offsets)
        for row, (overlap, word_count) in enumerate(
            zip(overlaps, np.diff(words.offsets).tolist())
        ):
            overlap.n_words = word_count
            if row in runs or overlap.spans:
                start, end = texts.offsets[row : row + 2].tolist()
                self._stream(overlap, runs.get(row, []), word_ids, words, start)
                overlap.remainder = edited(
                    texts.data[start:end], overlap.spans, lambda span: b""
                )

    def _known_runs(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, list[tuple[int, int]]]:
        """Return each text's in-vocabulary runs long enough for a window. Unknown words only reset the automaton."""
        starts, ends = find_true_runs(np.insert(word_ids >= 0, offsets[1:], False))
        long_enough = ends - starts >= self._shortest
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
        runs: dict[int, list[tuple[int, int]]] = {}
        for row, start, end in zip(
            rows.tolist(), (starts - rows).tolist(), (ends - rows).tolist()
        ):
            runs.setdefault(row, []).append((start, end))
        return runs

    def _stream(
        self,
        overlap: _Overlap,
        runs: list[tuple[int, int]],
        word_ids: np.ndarray,
        words: WordSpans,
        offset: int,
    ):
        windows, spans = set(), overlap.spans
        for first, last in runs:
            starts = (words.starts[first:last] - offset).tolist()
            ends = (words.ends[first:last] - offset).tolist()
            for start, end, window, match_length in self._automaton.windows(
                word_ids[first:last].tolist()
            ):
                windows.add(window)
                spans.append({"start": starts[start], "end": ends[end - 1]})
                overlap.longest_match = max(overlap.longest_match, match_length)
        item_ids = {
            self._ids[item]
            for window in windows
            for item in self._automaton.owners[window]
        }
        overlap.items, overlap.spans = sorted(
            item_ids.union(overlap.items) - {None}
        ), merge_overlapping_spans(spans)
        hits = (
            np.searchsorted(
                words.starts, [offset + span["start"], offset + span["end"]]
            )
            for span in overlap.spans
        )
        overlap.n_hit = sum(int(last - first) for first, last in hits)


def _scan(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapConfig,
    id_column: str,
    text_column: str,
    output_col: str,
) -> DataFrame:
    """Add each document's overlap as the struct ``output_col``. Passes before the last materialise only their hits."""
    key = document_key(id_column, text_column)
    empty_array = F.array().cast(ArrayType(from_arrow_type(_OVERLAP_TYPE)))
    *files, last_file = _store_matchers(items, limits)
    hit_dfs = []
    for file in files:
        overlap_df = docs.select(
            *key, _overlap_column(file, text_column, empty_array).alias("overlap")
        )
        without_text = F.col("overlap").withField(
            "remainder", F.lit(None).cast("binary")
        )
        hit_dfs.append(
            keep(
                overlap_df.where("overlap.n_hit > 0").withColumn(
                    "overlap", without_text
                )
            )
        )
    if not hit_dfs:
        return docs.withColumn(
            output_col, _overlap_column(last_file, text_column, empty_array)
        )
    prior_df = (
        stack(hit_dfs)
        .groupBy("id", "variant")
        .agg(F.collect_set("overlap").alias("overlaps"))
    )
    return attach(
        docs,
        key,
        prior_df,
        lambda prior: {
            output_col: _overlap_column(last_file, text_column, prior["overlaps"])
        },
    )


def _overlap_column(file: str, text_column: str, prior_overlaps: Column) -> Column:
    matcher = None

    def match_batch(text_array: pa.Array, prior_results: pa.Array) -> pa.Array:
        nonlocal matcher
        matcher = matcher or _load_matcher(file)
        overlaps = [
            _Overlap.of(pass_results or [])
            for pass_results in prior_results.to_pylist()
        ]
        for row_slice, texts in iter_text_slices(text_array):
            matcher.extend(overlaps[row_slice], texts)
        return pa.array(map(vars, overlaps), _OVERLAP_TYPE)

    return apply_arrow_udf(
        match_batch,
        from_arrow_type(_OVERLAP_TYPE).simpleString(),
        text_column,
        prior_overlaps,
    )


def _store_matchers(items: DataFrame, limits: OverlapConfig) -> list[str]:
    """Build matchers on the executors, write one file per matcher and return the URIs (always at least one)."""

    def build_matchers(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_items(batches, limits):
            yield pa.record_batch(
                {"matcher": [cloudpickle.dumps(_Matcher(chunk, limits.window))]}
            )

    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    placeholder_df = literal_frame(
        items.sparkSession, [(None, b"")], "item_id string, text binary"
    )
    items = items.select(F.col("item_id").cast("string"), text_bytes).union(
        placeholder_df
    )
    num_partitions = ceil(
        items.agg(F.sum(F.length("text") + 1)).first()[0] / limits.pass_bytes
    )
    # Partition sizes vary slightly. Add extra partitions so that few overflow into a second matcher.
    matchers_df = items.repartition(num_partitions + num_partitions // 8).mapInArrow(
        build_matchers, "matcher binary"
    )
    folder = create_scratch_folder(items.sparkSession).path
    matchers_df.write.option("maxRecordsPerFile", 1).parquet(folder, compression="zstd")
    stored_df = items.sparkSession.read.schema(matchers_df.schema).parquet(folder)
    return sorted(
        row.file_path for row in stored_df.select("_metadata.file_path").collect()
    )


def _load_matcher(file: str) -> _Matcher:
    file_system, path = FileSystem.from_uri(
        quote(file.replace("s3a://", "s3://", 1), safe=":/@%")
    )
    with file_system.open_input_file(path) as input_file:
        return pickle.loads(
            ParquetFile(input_file).read(use_threads=False)["matcher"][0].as_py()
        )


def _chunk_items(batches: Batches, limits: OverlapConfig) -> Iterator[list[dict]]:
    """Yield a partition's items in chunks of bounded size."""
    chunk, chunk_bytes = [], 0
    for item in (item for batch in batches for item in batch.to_pylist()):
        if chunk_bytes >= limits.pass_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += len(item["text"]) + 1
    if chunk:
        yield chunk


def _is_contaminated(overlap: Column, limits: OverlapConfig) -> Column:
    hit_count = overlap["n_hit"]
    threshold = limits.coverage
    return (hit_count > 0) & (
        hit_count * threshold.denominator >= overlap["n_words"] * threshold.numerator
    )
