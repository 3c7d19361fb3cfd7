"""Tests comparing approximate jobs with exact results and checking peer clustering invariants."""

import math

import numpy as np
import pandas as pd
import pytest

from stallwise.analytics import jobs, peers
from stallwise.operators.frames import literal_frame
from stallwise.quality.jobs import approx_raw_profile
from stallwise.sources.schemas import RAW_TABLES
from tests.compare import assert_rows, connect, fetch_reference_rows


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_approx_median(estimate, values):
    ordered = sorted(value for value in values if value is not None)
    if not ordered:
        return estimate is None
    low = ordered[math.ceil(0.49 * len(ordered)) - 1]
    high = ordered[math.floor(0.51 * len(ordered))]
    return low - 1e-9 <= estimate <= high + 1e-9


def test_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    profile = approx_raw_profile(spark, data_dir).collect()
    connection = connect(data_dir)
    assert sorted(row[:2] for row in profile) == sorted(
        (t, c) for t, columns in RAW_TABLES.items() for c in columns
    )
    for table, column, row_count, null_count, approx_distinct in profile:
        (exact,) = connection.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert (row_count, row_count - null_count) == exact[:2] and is_near(
            approx_distinct, exact[2]
        )


def test_stored_sketches_estimate_distinct_counts_at_every_grain(
    spark, warehouse, data_dir
):
    estimates = {
        row[:3]: row[3:]
        for row in jobs.approx_order_counts(
            spark, data_dir, warehouse.root.path
        ).collect()
    }
    exact = fetch_reference_rows("distinct_order_counts", data_dir)
    assert len(estimates) == len(exact)
    assert all(all(map(is_near, estimates[row[:3]], row[3:])) for row in exact)
    assert warehouse.read("weekly_sales_sketches").count() == sum(
        row[0] == "week_category" for row in exact
    )


def test_approx_median_of_large_group_is_accurate_across_partitions(spark):
    monthly_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'toys' AS primary_category",
        "DATE '2018-01-01' AS month_start",
        "id AS gmv",
        "double(-id) AS avg_order_value",
    )
    (group,) = peers.estimate_peer_medians(monthly_df).collect()
    assert (group.median_gmv, group.median_aov) == pytest.approx(
        (100_000, -100_000), abs=2_000
    )


def test_peer_clusters_are_nonempty_and_converged_with_correct_stats(
    spark, warehouse, data_dir
):
    members = (
        jobs.merchant_peer_clusters(spark, data_dir, warehouse.root.path)
        .toPandas()
        .set_index("merchant_id")
    )
    columns = "merchant_id, product_category, category_revenue::DOUBLE"
    revenue_rows = fetch_reference_rows(
        "merchant_category_sales", data_dir, columns, "WHERE category_revenue > 0"
    )
    revenue = pd.DataFrame(revenue_rows).pivot(index=0, columns=1, values=2).fillna(0)
    assert sorted(members.index) == sorted(revenue.index)
    revenue_shares = revenue.div(revenue.sum(axis=1), axis=0).loc[members.index]
    centroids = revenue_shares.groupby(members.peer_group).mean()

    assert list(centroids.index) == list(
        range(min(12, len(revenue_shares.round(12).drop_duplicates())))
    )
    assert (members.category_count == (revenue_shares > 0).sum(axis=1)).all()
    assert (
        members.group_size == members.peer_group.map(members.peer_group.value_counts())
    ).all()
    distances = np.linalg.norm(
        revenue_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(members)), members.peer_group]
    assert members.distance.tolist() == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.99
    expected = [
        (group, category, share)
        for (group, category), share in centroids.stack().items()
        if share
    ]
    assert_rows(
        warehouse.read(peers.CENTRES_TABLE),
        "peer_group, product_category, revenue_share",
        expected,
    )


def test_merchants_with_same_category_mix_cluster_together_regardless_of_size(
    spark, warehouse
):
    rows = [("small", "x", 1), ("small", "y", 2), ("large", "x", 7), ("large", "y", 14)]
    revenue_df = literal_frame(
        spark, rows, "merchant_id string, product_category string, category_revenue int"
    )
    assert_rows(
        peers.cluster_merchants(revenue_df, warehouse),
        "peer_group, group_size, distance",
        [(0, 2, 0.0)] * 2,
    )
