"""Tests for the generic operators against hand-computed and brute-force results."""

import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from stallwise.operators import checks, ranking
from stallwise.operators.clustering import k_means
from stallwise.operators.frames import literal_frame
from stallwise.operators.groups import latest_per_key, top_n_by_total
from stallwise.operators.joins import differences
from stallwise.operators.ranking import Quantile, RankedGroups
from stallwise.operators.salting import SaltedJoin
from stallwise.operators.series import interpolate_missing_weeks
from tests.compare import assert_rows, assert_same_rows

POINT_SCHEMA = "id int, point array<struct<axis: string, value: double>>"


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("a", 2, "z"),
        ("a", None, "zz"),
        (None, None, "p"),
        (None, None, "q"),
    ]
    latest_df = latest_per_key(
        literal_frame(spark, rows, "key string, time int, name string"),
        ["key"],
        ["time", "name"],
    )
    assert_same_rows(latest_df.collect(), [("a", 2, "z"), (None, None, "q")])


def test_top_n_breaks_ties_by_name_ascending(spark):
    df = literal_frame(
        spark,
        [("b", 5), ("a", 2), ("a", 3), ("c", 9), ("A", None)],
        "name string, amount int",
    )
    assert top_n_by_total(df, "name", "amount", 2).collect() == [
        (1, "c", 9),
        (2, "a", 5),
    ]


def test_differences_uses_null_safe_comparison(spark):
    old_df = literal_frame(
        spark,
        [("same", None), ("gone", None), ("edited", 1), (None, 1)],
        "key string, value int",
    )
    new_df = literal_frame(
        spark,
        [("same", None), ("new", None), ("edited", None), (None, 1)],
        "key string, value int",
    )
    expected = [("gone", "removed"), ("new", "added"), ("edited", "changed")]
    assert_rows(differences(old_df, new_df, ["key"]), "key, change_type", expected)


def test_interpolates_gaps_without_extrapolating(spark):
    observations = [(1, None), (8, 10.0), (15, None), (29, 40.0)]
    rows = [("a", date(2018, 1, day), value) for day, value in observations] + [
        ("b", date(2018, 1, 1), None)
    ]
    filled_df = interpolate_missing_weeks(
        literal_frame(spark, rows, "key string, week_start date, sales double"),
        "key",
        "sales",
    )
    expected = [(8, 10.0, False), (15, 20.0, True), (22, 30.0, True), (29, 40.0, False)]
    assert_rows(filled_df, "day(week_start), sales, is_filled", expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, eager_salting, how):
    def make_join_input(id_column, **rows_per_key):
        keys = [
            None if key == "null" else key
            for key, row_count in rows_per_key.items()
            for _ in range(row_count)
        ]
        return literal_frame(spark, enumerate(keys), f"{id_column} int, key string")

    left_df = make_join_input("a", both=20, left=30, right=2, cold=1, stray=9, null=9)
    right_df = make_join_input("b", both=11, left=1, right=25, cold=2, unused=9, null=9)
    lookup_df = make_join_input("c", both=1, right=1, stray=1, null=1)
    salted_df = SaltedJoin(
        left_df, right_df, "key", split_right=how in ("inner", "left")
    ).join(how, lookup_df)
    unsalted_df = left_df.join(right_df, "key", how).join(lookup_df, "key", "left")
    assert salted_df.columns == unsalted_df.columns and not salted_df.sameSemantics(
        unsalted_df
    )
    assert_same_rows(salted_df.collect(), unsalted_df.collect())


class TestChecks:
    SUITE = (
        checks.not_null("child", "id"),
        checks.unique("child", "id"),
        checks.accepted_values("child", "kind", ["a", "it's"]),
        checks.relationship("child", "id", parent="parent", parent_column="key"),
        checks.unique_together("child", "id", "kind"),
    )

    def failures(self, spark, child_rows):
        tables = {
            "child": literal_frame(spark, child_rows, "id string, kind string"),
            "parent": literal_frame(
                spark, [("1",), ("1",), ("2",), (None,)], "key string"
            ),
        }
        results = checks.run_checks(tables, self.SUITE).collect()
        assert all(result.passed == (result.failures == 0) for result in results)
        failures_by_name = {result.test_name: result.failures for result in results}
        return [failures_by_name[check.test_name] for check in self.SUITE]

    def test_valid_and_empty_tables_pass(self, spark):
        assert self.failures(spark, [("1", "it's"), ("2", None)]) == [0, 0, 0, 0, 0]
        assert self.failures(spark, []) == [0, 0, 0, 0, 0]

    def test_each_check_counts_its_own_failures(self, spark):
        child_rows = [
            (None, "a"),
            (None, "a"),
            (None, "A"),
            ("9", "A"),
            ("9", ""),
            ("9", "a"),
            ("9", None),
        ]
        assert self.failures(spark, child_rows) == [3, 1, 2, 4, 1]

    def test_distinct_composite_keys_do_not_collide(self, spark):
        child_rows = [
            ("1,2", "3"),
            ("1", "2,3"),
            (None, "-"),
            ("-", None),
            ("", None),
            (None, ""),
        ]
        assert self.failures(spark, child_rows)[-1] == 0


@pytest.fixture(params=["whole groups", "ladders"])
def grouped_values(request, own_session, monkeypatch):
    """Return values by group and the matching :class:`RankedGroups` for each ranking strategy. Includes a hot key."""
    if request.param == "ladders":
        monkeypatch.setattr(ranking, "MAX_ROWS_PER_TASK", 0)
        monkeypatch.setattr(ranking, "MAX_BROADCAST_GROUPS", 0)
        own_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(0, 2) for _ in range(3000)] + [None] * 50,
        "tied": [float(rng.randrange(3)) for _ in range(1001)],
        "split": [1.0] * 500 + [2.0] * 500,
        **{
            f"{size} values": [rng.random() for _ in range(size)]
            for size in (99, 100, 101, 350, 999)
        },
        None: [4.0, -1.0, None, 4.0, 9.0],
        "one": [5.0],
        "two": [1.0, 2.0],
        "three": [1.0, 2.0, 7.0],
        "valueless": [None, None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = literal_frame(
        own_session, rng.sample(rows, len(rows)), "key string, value double"
    ).repartition(5)
    return groups, RankedGroups(df, ["key"])


def test_quantiles_are_exact(grouped_values):
    groups, ranked = grouped_values
    quantiles = [Quantile("value", fraction) for fraction in (0, 0.25, 0.5, 0.999, 1)]
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        quantile_values = [
            float(np.quantile(non_null, quantile.fraction)) if non_null else None
            for quantile in quantiles
        ]
        expected.append((key, len(values), len(non_null), *quantile_values))
    columns = [
        "key",
        "group_rows",
        quantiles[0].size(),
        *map(Quantile.value, quantiles),
    ]
    assert_same_rows(ranked.summarise(*quantiles).select(columns).collect(), expected)


def test_median_of_others_excludes_exactly_one_value(grouped_values):
    groups, ranked = grouped_values
    expected = []
    for key, values in groups.items():
        non_null = sorted(value for value in values if value is not None)
        for row_value in values:
            others = list(non_null)
            if row_value is not None:
                others.remove(row_value)
            expected.append(
                (key, row_value, statistics.median(others) if others else None)
            )
    median = Quantile("value")
    assert_same_rows(
        ranked.attach(median)
        .select("key", "value", median.median_of_others())
        .collect(),
        expected,
    )


def test_ranks_count_smaller_values_and_ties(grouped_values):
    groups, ranked = grouped_values
    expected = []
    for key, values in groups.items():
        non_null = np.array([value for value in values if value is not None])
        expected += [
            (
                key,
                float(row_value),
                int((non_null < row_value).sum()),
                int((non_null == row_value).sum()),
            )
            for row_value in non_null
        ]
    assert_rows(
        ranked.attach(Quantile("value"), ranked_by="value"),
        "key, value, below, ties",
        expected,
    )


def cluster_points(spark, points, k):
    rows = [
        (point_id, [{"axis": axis, "value": value} for axis, value in point])
        for point_id, point in enumerate(points)
    ]
    assignments_df, _ = k_means(literal_frame(spark, rows, POINT_SCHEMA), k)
    clusters = defaultdict(set)
    for assignment in assignments_df.collect():
        clusters[assignment.group].add(assignment.id)
    return clusters


def test_k_means_finds_well_separated_clusters(spark):
    true_clusters = [[[(axis, 1 + step / 100)] for step in range(10)] for axis in "xyz"]
    clusters = cluster_points(
        spark, [point for cluster in true_clusters for point in cluster], 3
    )
    assert sorted(map(sorted, clusters.values())) == [
        list(range(start, start + 10)) for start in (0, 10, 20)
    ]


def test_k_means_returns_no_more_clusters_than_distinct_points(spark):
    clusters = cluster_points(spark, [[("x", 1.0)], [("y", 1.0)], [("x", 1.0)]], 12)
    assert clusters == {0: {0, 2}, 1: {1}}


def test_k_means_raises_when_not_converged(spark):
    rows = [
        (point_id, [{"axis": "x", "value": 1.1**point_id}]) for point_id in range(60)
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(literal_frame(spark, rows, POINT_SCHEMA), 3, unsettled=0, max_passes=1)
