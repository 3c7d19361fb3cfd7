"""Jobs that apply each operator to a full table in a data folder and report one row per input row or match."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.decontamination import find_overlap
from stallwise.llm.frames import ensure_parallelism, keep
from stallwise.llm.kernels.identifiers import LEARNED_KIND, RULES
from stallwise.llm.language import identify_languages, train_language_model
from stallwise.llm.mixing import (
    MixPlan,
    add_copy_counts,
    assign_round_robin_weights,
    plan_mix,
    word_count,
)
from stallwise.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from stallwise.llm.personal_data import find_personal_data
from stallwise.llm.pseudo_likelihood import score_documents, train_masked_model
from stallwise.llm.repeats import remove_repeats
from stallwise.llm.search import quantise, top_k
from stallwise.llm.token_counts import count_tokens
from stallwise.llm.warc import parse_page_id, read_warc, write_warc
from stallwise.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
# Standard mix: round-robin source weights, budget as a multiple of the corpus size, and maximum epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_REPEATS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions for a CPU-bound operator."""
    return ensure_parallelism(read_corpus_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, with components quantised to 1/1024."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return top_k(vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, k=10)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and report each page's record metadata.

    ``archive_dir`` must not already exist. If it is omitted, the files are kept until the application exits.
    """
    folder = archive_dir or create_scratch_folder(spark).path
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    return read_warc(spark, folder, payloads=False).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report the bytes removed per document."""
    n_bytes = _utf8_length("text")
    return remove_repeats(read_documents(spark, data_dir), length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus.

    Ordinary prose has mid-range perplexity. Repetitive text scores much lower and gibberish much higher.
    """
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs)).select(
        "doc_id", "n_tokens", "log_likelihood", "perplexity"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their 4-word shingles and flag the one to keep in each cluster."""
    clusters_df = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=4)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def plan_standard_mix(sizes_df: DataFrame) -> MixPlan:
    """Build the standard mix plan for documents with ``doc_id``, ``source`` and ``size`` columns."""
    return plan_mix(
        sizes_df,
        assign_round_robin_weights(sizes_df, MIX_WEIGHTS),
        [MIX_BUDGET],
        MIX_REPEATS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, with its source's size and target."""
    sizes_df = keep(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copies_df = add_copy_counts(sizes_df, plan_standard_mix(sizes_df), MIX_BUDGET)
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule matches, plus all spans, including model-detected ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, RULES),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != LEARNED_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items they match."""
    overlap_df = find_overlap(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1,024-token context window.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        _utf8_length("text").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


REPORTS = (
    nearest_vectors,
    archived_pages,
    repeated_passages,
    document_likelihoods,
    near_duplicate_groups,
    source_mix,
    personal_data_spans,
    benchmark_overlap,
    document_token_counts,
    document_languages,
)


def _utf8_length(text_column: str) -> Column:
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
