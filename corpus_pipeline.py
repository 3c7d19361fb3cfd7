"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns and
update ``n_chars`` when the text changes. The first stage drops documents whose text is null, empty or has no letters;
later stages would pass them through unchanged. Duplicate rows are kept or dropped together, extra columns pass
through, and empty input produces an empty mix.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.decontamination import decontaminate
from stallwise.llm.frames import materialise_at, unique_column_name
from stallwise.llm.jobs import (
    MIX_BUDGET,
    read_corpus_table,
    read_documents,
    plan_standard_mix,
)
from stallwise.llm.language import identify_languages, train_language_model
from stallwise.llm.mixing import sample_mix, word_count
from stallwise.llm.near_duplicates import drop_near_duplicates
from stallwise.llm.personal_data import redact_personal_data
from stallwise.session import start_session
from stallwise.sources.scratch import create_scratch_folder

MIN_LANGUAGE_SCORE = 0.5
# Prose compresses to 2-3 bits per byte under its language's model. SPARE_BITS allows for rare characters in short text.
MAX_BITS_PER_BYTE, SPARE_BITS = 6, 64


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no known language.

    A language matches if it meets both the score and compression thresholds. With no labels, all documents are dropped.
    """
    nested_docs = docs.select(F.struct("*").alias("row"))
    scored = identify_languages(
        nested_docs, train_language_model(docs), text_column="row.text"
    )
    is_compressible = (
        F.col("code_bits")
        <= MAX_BITS_PER_BYTE * F.octet_length("row.text").cast("long") + SPARE_BITS
    )
    return scored.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE) & is_compressible
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by 80% overlap in 5-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words from the benchmark, and remove matching passages from the rest."""
    return _apply_text_operator(
        docs,
        partial(decontaminate, items=read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (emails, addresses, card and phone numbers, learned identifiers) with placeholder tags."""
    return _apply_text_operator(docs, redact_personal_data)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, returning one row per document occurrence, numbered by ``epoch``."""
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return sample_mix(docs, plan_standard_mix(doc_sizes), MIX_BUDGET)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    stage_folder = None
    for _, stage in STAGES:
        previous_folder = stage_folder
        stage_folder = create_scratch_folder(spark)
        docs = materialise_at(stage(spark, docs, sf_dir), stage_folder.path)
        if previous_folder:
            previous_folder.remove()
    return docs


def _apply_text_operator(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and recompute ``n_chars`` for rows whose text length changed."""
    old_length_col = unique_column_name(docs, "_length")
    length = F.length("text").cast("long")
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(start_session({}), arguments.data).write.parquet(arguments.output)
