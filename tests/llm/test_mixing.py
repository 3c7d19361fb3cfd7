"""Test source mixing against hand-computed targets and a sort-based reference."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stallwise.llm import jobs
from stallwise.llm.mixing import (
    add_copy_counts,
    assign_round_robin_weights,
    plan_mix,
    sample_mix,
    word_count,
)
from stallwise.operators import joins
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    find_shuffles,
    table,
)

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = documents(spark, [*EDGE_CASE_TEXTS, "a\x0bb " * 100_000]).withColumn(
        "size", word_count("text")
    )
    assert [row.size for row in collect_sorted(counts_df)] == [
        0,
        0,
        0,
        1,
        1,
        2,
        1,
        200_000,
    ]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(own_session):
    own_session.conf.set("spark.sql.adaptive.enabled", False)
    sources = ["", "B", "a", "a10", "a2", "￿", "\U0001f600", None]
    docs_df = table(
        own_session, [(source,) for source in reversed(sources * 2)], "source string"
    )
    assert_rows(
        assign_round_robin_weights(docs_df, (5, 2, 1)),
        "source, weight",
        zip(sources, [5.0, 2.0, 1.0] * 3),
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes_df = table(
        spark,
        [
            (0, "a", 10),
            (1, "b", 40),
            (2, None, 150),
            (3, "empty", None),
            (4, "unwanted", 0),
        ],
        SIZES,
    )
    weights_df = table(
        spark,
        [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 5.0), ("absent", 9.0)],
        WEIGHTS,
    )
    plan_df = plan_mix(sizes_df, weights_df, [1.5, 3]).table
    expected = [("a", 20.0), ("b", 80.0), ("empty", 0.0), ("unwanted", 0.0)]
    assert_rows(
        plan_df.filter("budget = 1.5"), "source, target", [*expected, (None, 200.0)]
    )
    assert_rows(
        plan_df.filter("budget = 3"), "source, target", [*expected, (None, 300.0)]
    )


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_threshold_sampling_matches_sorting_and_is_nested_across_budgets(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, budgets = random.Random(0), [0.3, 1.4]
    docs = [
        (doc_id, rng.choice(["a", "a", "b", None]), rng.randint(1, 99))
        for doc_id in range(9000)
    ]
    sizes_df = table(spark, docs, SIZES)
    mix = plan_mix(sizes_df, assign_round_robin_weights(sizes_df, (3, 2, 1)), budgets)
    hashed_df = sizes_df.withColumn(
        "order", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 1)
    )
    small_sample, large_sample = (
        collect_sorted(add_copy_counts(hashed_df, mix, budget)) for budget in budgets
    )
    assert all(
        small_row.copies <= large_row.copies <= 2
        for small_row, large_row in zip(small_sample, large_sample)
    )
    for rows in (small_sample, large_sample):
        for source in ("a", "b", None):
            group = sorted(
                (row for row in rows if row.source == source), key=lambda row: row.order
            )
            min_error = min(
                abs(total - group[0].target)
                for total in accumulate(row.size for row in group * 2)
            )
            assert abs(
                sum(row.size * row.copies for row in group) - group[0].target
            ) == pytest.approx(min_error)


def test_samples_duplicate_ids_together_without_shuffle(spark):
    sizes_df = table(
        spark, [(1, "a", 5), (1, "a", 5), (None, "a", 5), (None, "a", 5)], SIZES
    )
    sampled_df = sample_mix(
        sizes_df,
        plan_mix(sizes_df, assign_round_robin_weights(sizes_df, [1]), [1.5]),
        1.5,
    )
    assert Counter(row.epoch for row in collect_sorted(sampled_df)) == {1: 4, 2: 2}
    assert (
        sampled_df.filter("epoch = 2").select("doc_id").distinct().count() == 1
        and find_shuffles(sampled_df) == []
    )


def test_empty_input_returns_empty_mix(spark):
    sizes_df = table(spark, [], SIZES)
    assert (
        sample_mix(
            sizes_df, jobs.plan_standard_mix(sizes_df), jobs.MIX_BUDGET
        ).collect()
        == []
    )


def test_job_meets_each_target_within_half_a_document(spark, sample_dir):
    by_source = jobs.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    sources = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    assert all(
        abs(row.taken - row.target) <= row.largest / 2
        and row.target <= 2 * row.source_size
        for row in sources
    )
