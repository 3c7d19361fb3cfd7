"""Test top-k vector search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwise.llm import jobs
from stallwise.llm.kernels.segment_bounds import Vectors, prune_candidates
from stallwise.llm.search import quantise, top_k
from tests.compare import assert_matches_definition, assert_same_rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, metric):
    def score(left, right):
        return sum(
            x * y if metric == "inner_product" else -((x - y) ** 2)
            for x, y in zip(left, right)
        )

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def random_walk_vectors(count):
    return np.random.default_rng(0).integers(-20, 21, (count, 70)).cumsum(axis=1)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(
    "values",
    [
        random_walk_vectors(700),
        np.random.default_rng(1).integers(-1, 2, (700, 3)),
        random_walk_vectors(60) * 400_001,
    ],
    ids=["smooth", "ties", "beyond_doubles"],
)
def test_blockwise_top_k_matches_brute_force(spark, values, metric):
    rows = list(enumerate(values.tolist()))
    queries_df = table(spark, rows[::2], VECTOR_SCHEMA)
    candidates_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = top_k(
        queries_df, candidates_df, 5, metric, block_values=values.size // 3
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(rows[::2], rows, 5, metric))


def test_bounds_prune_most_pairs_without_false_negatives():
    values = random_walk_vectors(2000)
    vectors = Vectors.of(np.arange(2000), values)
    scores = -np.square(values[:20, None] - values).sum(axis=2)
    cutoffs = np.sort(scores)[:, -10]
    rows, columns, mask = prune_candidates(
        vectors.take(slice(20)), vectors, cutoffs.astype(float), "euclidean"
    )
    assert (scores[np.ix_(rows, columns)] >= cutoffs[rows, None])[mask].sum() == (
        scores >= cutoffs[:, None]
    ).sum()
    assert mask.sum() < scores.size / 50


def test_handles_edge_case_vectors(spark):
    embeddings = [
        [1.0, -0.0001],
        [1.0, -0.0001],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *zip([0, 0, 1, 2, 3, 4], embeddings),
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [3e38, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.withColumn("vector", quantise("embedding", 1024))
    result_df = top_k(vectors_df.filter(F.col("vec_id") < 5), vectors_df)
    assert_same_rows(
        result_df.collect(),
        [(0, 1, 7, 2**63 - 1), (0, 2, 6, 2**19), (0, 3, 6, 2**19), (0, 4, 5, 0)],
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    one_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert (
        top_k(one_row_df, empty_df).count()
        == top_k(empty_df, one_row_df).count()
        == top_k(one_row_df, one_row_df).count()
        == 0
    )


def test_job_matches_reference_definition(spark, sample_dir):
    assert_matches_definition(
        jobs.nearest_vectors(spark, sample_dir), "nearest_vectors", sample_dir
    )
