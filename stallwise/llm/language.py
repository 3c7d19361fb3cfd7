"""Language identification: assign each text the language whose byte-level model compresses it best.

Training counts every byte of every labelled text and shuffles only the counts. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import salted_join, expand_struct, working_tables
from stallwise.llm.kernels.arrays import value_counts
from stallwise.llm.kernels.context_tree import (
    MAX_ORDER,
    ContextTree,
    byte_ngrams,
    text_code_lengths,
)
from stallwise.llm.kernels.texts import iter_text_slices
from stallwise.llm.tasks import Batches, apply_arrow_udf, broadcast_model, struct_array

UNDETERMINED = "und"
_SLICE_BYTES = 2**20


class LanguageModel(NamedTuple):
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    labelled_docs: DataFrame,
    order: int = 3,
    max_nodes: int = 1_000_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a byte n-gram model for each language, with up to ``order`` bytes of context.

    ``max_nodes`` caps the size of the model, which is broadcast. Above the cap, the n-grams with the lowest relative
    frequency in their language are pruned and fall back to escape probabilities. Rows with a null label or a null or
    empty text are ignored, and duplicate rows are counted each time. If no rows remain, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    df = labelled_docs.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).dropna()
    with working_tables(labelled_docs.sparkSession) as store:
        nodes = store(_count_ngrams(df, order))
        totals = (
            nodes.filter("depth = 0").groupBy("lang").agg(F.sum("times").alias("bytes"))
        )
        with_totals = salted_join(nodes, totals, "lang", by="gram")
        top_nodes = with_totals.orderBy(
            F.desc(F.col("times") / F.col("bytes")), "depth", "gram", "lang"
        ).limit(max_nodes)
        table = top_nodes.drop("bytes").toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_nodes = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            order,
            *(language_nodes[name].to_numpy() for name in ("depth", "gram", "times")),
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and the text's code length ``code_bits``.

    Scores are normalized over the model's languages, and ties go to the first language by name. Null texts, texts
    without letters, and all texts under a model with no languages get 'und' with score 0 and null ``code_bits``.
    Each row is scored independently on its full text, without truncation.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(column: pa.Array) -> pa.Array:
        order, trees = model_broadcast.value
        bits = np.zeros((len(column), max(1, len(trees))))
        for rows, texts in iter_text_slices(column, _SLICE_BYTES):
            bits[rows, : len(trees)] = text_code_lengths(
                texts, order, list(trees.values())
            )
        is_undetermined = column.is_null().to_numpy(zero_copy_only=False) | (not trees)
        min_bits = bits.min(axis=1)
        return struct_array(
            lang_pred=pa.array([*trees, UNDETERMINED]).take(
                np.where(is_undetermined, len(trees), bits.argmin(axis=1))
            ),
            score=np.where(
                is_undetermined, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            code_bits=pa.array(min_bits, mask=is_undetermined),
        )

    text_with_letters = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    return expand_struct(
        docs,
        apply_arrow_udf(
            predict,
            "lang_pred string, score double, code_bits double",
            text_with_letters,
        ),
    )


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``times``) of each ``gram`` by language and context length in bytes (``depth``)."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for _, texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    2 * _SLICE_BYTES,
                ):
                    ngrams, counts = value_counts(byte_ngrams(texts, order))
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "times": counts,
                        }
                    )

    total_count = F.sum("times").alias("times")
    max_order_counts = (
        df.mapInArrow(count_partition, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(total_count)
    )
    suffixes = F.array(
        *(F.col("gram") % 256 ** (depth + 1) for depth in range(order + 1))
    )
    nodes = max_order_counts.select(
        "lang", "times", F.posexplode(suffixes).alias("depth", "gram")
    )
    return nodes.groupBy("lang", "depth", "gram").agg(total_count)
