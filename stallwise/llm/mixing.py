"""Mix sources to target weights without sorting documents.

Each document gets a sampling hash (``draw``) derived from its id. A source is repeated for as many full epochs as its
target allows, plus a partial epoch of the documents whose hash is below a threshold. Thresholds come from histograms
of size by source and hash prefix, refining only the bucket that contains a budget's cutoff. All budgets use the same
hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.frames import (
    Store,
    keep,
    lookup_join,
    unique_column_name,
    expand_struct,
    working_tables,
)
from stallwise.operators.frames import stack

DRAW_BITS, BUCKET_BITS = 60, 10


class MixPlan(NamedTuple):
    """The sampling plan for each source and budget.

    ``table`` has columns ``source``, ``budget``, ``source_size``, ``target``, ``epochs`` (full passes) and ``threshold``.
    """

    table: DataFrame
    seed: int


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = keep(sources.withColumn("part", F.spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        sources.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    index = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    weight = F.lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, given as a multiple of the total corpus size, across sources by weight.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size``; ``weights`` has one ``weight`` per ``source``. Targets are
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other sources. Documents
    are never split, so a source can miss its target by up to half the size of one document.

    A null source is treated as a regular source, and a source without a weight gets no allocation. Null sizes count
    as 0. Within a source, rows with the same id (including null) are included or excluded together.
    """
    size = F.coalesce("size", F.lit(0)).alias("size")
    with working_tables(doc_sizes.sparkSession) as store:
        hashed_docs = store(
            doc_sizes.select(_null_safe_source_key(), _sampling_hash(seed), size)
        )
        totals = hashed_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
        weighted = totals.join(
            weights.select(_null_safe_source_key(), F.col("weight").cast("double")),
            "key",
            "left",
        )
        sources = store(weighted.fillna({"weight": 0.0}))
        targets = stack(
            _targets(sources, budget, max_repeats) for budget in dict.fromkeys(budgets)
        )
        targets = targets.withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        remainders = targets.selectExpr(
            "key", "budget", "0L AS prefix", "target - epochs * source_size AS rest"
        )
        thresholds = stack(
            _find_sampling_thresholds(
                hashed_docs.filter("size > 0"), remainders.filter("rest > 0"), store
            )
        )
        table = targets.join(thresholds, ["key", "budget"], "left").fillna(
            {"threshold": 0}
        )
        return MixPlan(
            keep(
                table.select(
                    "key.source",
                    "budget",
                    "source_size",
                    "target",
                    "epochs",
                    "threshold",
                )
            ),
            seed,
        )


def add_copy_counts(docs: DataFrame, plan: MixPlan, budget: float) -> DataFrame:
    """Add each document's number of ``copies`` under ``budget``, and its source's ``source_size`` and ``target``.

    Sources missing from the plan get 0 copies. Documents are shuffled only if the number of sources is very large.
    """
    hashed_docs = docs.select(
        F.struct("*").alias("row"), _null_safe_source_key(), _sampling_hash(plan.seed)
    )
    budget_plan = (
        plan.table.filter(F.col("budget") == budget)
        .select(_null_safe_source_key(), "*")
        .drop("source", "budget")
    )
    copies = F.coalesce(
        F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long"), F.lit(0)
    )
    temp_column = unique_column_name(docs)
    results = F.struct("source_size", "target", copies.alias("copies"))
    with_counts = lookup_join(
        hashed_docs, budget_plan, "key", by="draw", how="left"
    ).select("row.*", results.alias(temp_column))
    return expand_struct(with_counts, F.col(temp_column)).drop(temp_column)


def sample_mix(docs: DataFrame, plan: MixPlan, budget: float) -> DataFrame:
    """Return the sampled mix, with one row per document copy and a 1-based ``epoch`` column."""
    with_counts = add_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("document")), plan, budget
    )
    temp_column = unique_column_name(docs)
    copies = with_counts.filter("copies > 0").select(
        "document.*", F.explode(F.sequence(F.lit(1), "copies")).alias(temp_column)
    )
    return copies.withColumn("epoch", F.col(temp_column)).drop(temp_column)


def _targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Compute per-source targets by water-filling.

    The allocation per unit of weight is raised until the uncapped sources absorb the excess from the capped ones.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = size * float(max_repeats), 0.0
    while True:
        is_capped = cap < weight * level
        remaining = F.sum(size) * float(budget) - F.sum(
            F.when(is_capped, size).otherwise(0)
        ) * float(max_repeats)
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumns(
                {"budget": F.lit(float(budget)), "target": F.least(cap, weight * level)}
            )
        level = next_level


def _find_sampling_thresholds(
    hashed_docs: DataFrame, remainders: DataFrame, store: Store
) -> Iterator[DataFrame]:
    """For each source and budget, find the hash threshold whose sampled size is closest to the remainder ``rest``.

    Yields one DataFrame per level of histogram refinement.
    """
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets = hashed_docs.groupBy(
            "key", F.shiftright("draw", shift).alias("bucket")
        )
        buckets = buckets.agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        buckets = buckets.withColumn("prefix", F.shiftright("bucket", BUCKET_BITS))
        preceding_size = F.sum("size").over(
            Window.partitionBy("key", "prefix").orderBy("bucket")
        ) - F.col("size")
        cutoff_buckets = buckets.withColumn("below", preceding_size).join(
            remainders, ["key", "prefix"]
        )
        cutoff_buckets = cutoff_buckets.filter("below <= rest AND rest < below + size")
        boundaries = store(cutoff_buckets.withColumn("rest", F.expr("rest - below")))
        yield boundaries.filter("low = high").selectExpr(
            "key", "budget", "low + bigint(2 * rest >= size) AS threshold"
        )

        remainders = boundaries.filter("low < high").selectExpr(
            "key", "budget", "bucket AS prefix", "rest"
        )
        if remainders.isEmpty():
            return
        pending_buckets = remainders.select(
            F.struct("key", "prefix").alias("cell")
        ).distinct()
        bucketed_docs = hashed_docs.withColumn(
            "cell", F.struct("key", F.shiftright("draw", shift).alias("prefix"))
        )
        hashed_docs = store(
            lookup_join(
                bucketed_docs, pending_buckets, "cell", by="draw", how="left_semi"
            ).drop("cell")
        )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that nulls match when it is used as a join key."""
    return F.struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - DRAW_BITS
    ).alias("draw")
