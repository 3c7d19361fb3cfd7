"""Compute exact token counts without tokenizing most of the text.

Tasks split texts into pre-tokens and look up their token lengths in two tiers: a broadcast hash table of frequent
pre-tokens, then a per-worker cache that encodes on a miss. Pre-tokens are never shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.kernels.arrays import StaticHashTable, segment_sums
from stallwise.llm.kernels.pre_tokens import PreTokenizer
from stallwise.llm.kernels.texts import iter_text_slices
from stallwise.llm.tasks import Batches, apply_arrow_udf, broadcast_model

SAMPLE_TASKS = 6
_SAMPLE_SLICE_BYTES = 2**21
_ENTRY_SCHEMA = pa.schema(
    {"key": pa.int64(), "length": pa.int32(), "times": pa.int64()}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    table_entries: int = 300_000,
    cache_entries: int = 400_000,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, using a byte-level BPE file from the ``tokenizers`` library.

    No special tokens are added and there is no truncation or padding. A special token within a text counts as one.
    Rows are counted independently, and null or empty texts have 0 tokens. The lookup table holds the ``table_entries``
    most frequent pre-tokens from about ``sample_rows`` texts, and each worker caches another ``cache_entries``. These
    three parameters only affect performance, not the counts.
    """
    text = F.make_valid_utf8(text_column)
    pre_tokenizer = PreTokenizer(
        Path(tokenizer_file).read_text(encoding="utf-8"), cache_entries
    )
    sample = docs.select(text_column).sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    table = _build_token_length_table(
        sample.repartition(SAMPLE_TASKS).select(text), pre_tokenizer, table_entries
    )
    broadcast = broadcast_model(docs.sparkSession, (table, pre_tokenizer))

    def count_batch_tokens(column: pa.Array) -> pa.Array:
        return pa.array(_count(column, *broadcast.value))

    return docs.withColumn(
        "n_tokens", apply_arrow_udf(count_batch_tokens, "long", text)
    )


def _count(
    column: pa.Array, table: StaticHashTable, pre_tokenizer: PreTokenizer
) -> np.ndarray:
    segments = pre_tokenizer.between_specials(column)
    token_counts = np.zeros(len(segments.values), np.int64)
    for rows, texts in iter_text_slices(segments.values):
        starts, ends, offsets = pre_tokenizer.split(texts)
        lengths = table.get(texts.hashes(starts, ends))
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = pre_tokenizer.lengths(texts, starts[misses], ends[misses])
        token_counts[rows] = segment_sums(lengths, offsets, np.int64)
    offsets = segments.offsets.to_numpy()
    special_token_counts = np.diff(offsets) - 1
    return segment_sums(token_counts, offsets, np.int64) + special_token_counts


def _build_token_length_table(
    sample: DataFrame, pre_tokenizer: PreTokenizer, max_entries: int
) -> StaticHashTable:
    """Build a lookup table from pre-token hash to token length. Each task emits at most ``max_entries`` rows."""
    broadcast = broadcast_model(sample.sparkSession, pre_tokenizer)

    def count_pre_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        top_k = _ENTRY_SCHEMA.empty_table()
        for batch in batches:
            for _, texts in iter_text_slices(
                broadcast.value.between_specials(batch[0]).values, _SAMPLE_SLICE_BYTES
            ):
                starts, ends, _ = broadcast.value.split(texts)
                keys, first_idx, counts = np.unique(
                    texts.hashes(starts, ends), return_index=True, return_counts=True
                )
                lengths = broadcast.value.lengths(
                    texts, starts[first_idx], ends[first_idx]
                )
                new_entries = pa.table(
                    [keys.view(np.int64), lengths, counts], schema=_ENTRY_SCHEMA
                )
                top_k = _top_k_by_frequency(
                    pa.concat_tables([top_k, new_entries]), max_entries
                )
        yield from top_k.to_batches()

    top_k = _top_k_by_frequency(
        sample.mapInArrow(
            count_pre_tokens, "key long, length int, times long"
        ).toArrow(),
        max_entries,
    )
    broadcast.destroy()
    return StaticHashTable(
        top_k["key"].to_numpy().view(np.uint64), top_k["length"].to_numpy()
    )


def _top_k_by_frequency(entries: pa.Table, k: int) -> pa.Table:
    totals = entries.group_by(["key", "length"], use_threads=False).aggregate(
        [("times", "sum")]
    )
    return (
        totals.rename_columns({"times_sum": "times"})
        .sort_by([("times", "descending")])
        .slice(0, k)
    )
