"""Exact ranks, medians and quantiles for groups of any size.

Spark's ``median``, ``percentile`` and ``rank`` process a whole group in one task. This module does so
only when a count confirms that every group is small. Otherwise it uses a cumulative frequency table:
each group's sorted distinct values, with the number of rows below each. That number is a running
sum, which can be computed within range partitions and then offset by the preceding partitions' totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.operators.frames import stack
from stallwise.operators.joins import join_null_safe
from stallwise.operators.salting import SaltedJoin
from stallwise.sources.scratch import materialise

MAX_ROWS_PER_TASK = 100_000
MAX_BROADCAST_GROUPS = 100_000

# A sketch with at most 0.1% rank error bounds each quantile by a margin on either side. Margins are
# keyed by the minimum number of values in the group, at which they leave at least four ranks of slack.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGINS = {1000: 0.005, 100: 0.05}


@dataclass(frozen=True)
class Quantile:
    """A quantile of a numeric column: fraction 0 is the minimum, 0.5 the median and 1 the maximum.

    :class:`RankedGroups` computes it per group and stores the result in the struct column ``name``:
    the group's non-null count ``size``, the value ``at`` the quantile's index (rounded down),
    and the adjacent values ``before`` and ``after``. The methods return expressions over that column.
    """

    column: str
    fraction: float = 0.5

    @property
    def name(self) -> str:
        """The name of the result struct column."""
        return f"_{self.column}_{self.fraction}".replace(".", "_").replace("-", "_")

    def size(self) -> Column:
        """Return the number of non-null values in the group."""
        return F.col(f"{self.name}.size")

    def value(self) -> Column:
        """Return the linearly interpolated quantile, or null if the group has no values."""
        at = f"{self.name}.at"
        after = f"{self.name}.after"
        weight = f"({self.fraction}D * ({self.name}.size - 1) % 1)"
        return F.expr(
            f"IF({weight} = 0, {at}, {at} * (1 - {weight}) + {after} * {weight})"
        )

    def median_of_others(self) -> Column:
        """Return the group's leave-one-out median, excluding the current row. Only valid for a median.

        Removing a value shifts all higher values down one position, so the three middle values are enough.
        """
        before, at, after = (
            F.col(f"{self.name}.{field}") for field in ("before", "at", "after")
        )
        current = F.col(self.column)
        lower = F.when(current < at, at).otherwise(before)
        upper = F.when(current > at, at).otherwise(after)
        return (
            F.when(current.isNull(), self.value())
            .when(self.size() % 2 == 0, upper)
            .otherwise((lower + upper) / 2)
        )


class RankedGroups:
    """Exact ranks and quantiles for rows grouped by ``keys``. Null keys form their own group.

    The input is counted on construction and scanned again later, so it should be file-backed.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, list(keys)
        sizes_df = self._rows.groupBy(*keys).count()
        group_count, max_group_size = sizes_df.selectExpr(
            "count(*)", "coalesce(max(count), 0)"
        ).first()
        self._groups_are_small = max_group_size <= MAX_ROWS_PER_TASK
        self._groups_are_few = group_count <= MAX_BROADCAST_GROUPS

    def summarise(self, *quantiles: Quantile) -> DataFrame:
        """Return one row per group with its keys, its row count ``group_rows`` and a struct for each quantile."""
        compute_quantiles = (
            _quantiles_from_sorted_arrays
            if self._groups_are_small
            else _quantiles_from_ranks
        )
        return compute_quantiles(self._rows, self._keys, quantiles)

    def attach(self, *quantiles: Quantile, ranked_by: str | None = None) -> DataFrame:
        """Join each row to its group's :meth:`summarise` result.

        With ``ranked_by``, rows where that column is null are dropped. The rest gain ``below``, the number of rows
        in the group with a lower value, and ``ties``, the number with an equal value, including the row itself.
        """
        df = self._ranked(ranked_by) if ranked_by else self._rows
        summary_df = self.summarise(*quantiles)
        return join_null_safe(
            df,
            F.broadcast(summary_df) if self._groups_are_few else summary_df,
            self._keys,
        )

    def _ranked(self, column: str) -> DataFrame:
        df = self._rows.filter(F.isnotnull(column))
        if self._groups_are_small:
            window = Window.partitionBy(*self._keys).orderBy(column)
            below = F.rank().over(window) - 1
            return df.withColumns(
                {
                    "below": below.cast("bigint"),
                    "ties": F.count("*").over(window) - below,
                }
            )
        # Any number of rows may tie on one value, so salt the join to handle skew.
        hash_key = {"_rung": F.xxhash64(*self._keys, column)}
        ranks_df = _rank_distinct_values(df, self._keys, column).drop("size")
        salted = SaltedJoin(
            df.withColumns(hash_key),
            ranks_df.withColumns(hash_key),
            "_rung",
            split_right=False,
        )
        return join_null_safe(
            salted.left, salted.right, [*salted.keys, *self._keys, column]
        ).drop(*salted.keys)


def _quantiles_from_sorted_arrays(
    rows: DataFrame, keys: Sequence[str], quantiles: Sequence[Quantile]
) -> DataFrame:
    """Compute quantiles for small groups by collecting each group's values into a sorted array."""

    def build_struct(quantile: Quantile) -> Column:
        values = f"`{quantile.column}`"
        index = f"int({quantile.fraction}D * (size({values}) - 1))"
        return _quantile_struct(
            quantile,
            f"size({values})",
            lambda offset: f"get({values}, {index} + {offset})",
        )

    columns = dict.fromkeys(quantile.column for quantile in quantiles)
    sorted_arrays = [
        F.expr(f"sort_array(collect_list(double(`{column}`))) AS `{column}`")
        for column in columns
    ]
    groups_df = rows.groupBy(*keys).agg(
        F.count("*").alias("group_rows"), *sorted_arrays
    )
    return groups_df.select(*keys, "group_rows", *map(build_struct, quantiles))


def _quantiles_from_ranks(
    rows: DataFrame, keys: Sequence[str], quantiles: Sequence[Quantile]
) -> DataFrame:
    """Compute quantiles for groups of any size: bound each with a sketch, then rank only the values within bounds."""

    def build_struct(quantile: Quantile) -> Column:
        predicate = f"quantile = '{quantile.name}'"
        index = f"floor({quantile.fraction}D * (size - 1))"
        return _quantile_struct(
            quantile,
            f"coalesce(max(size) FILTER (WHERE {predicate}), 0)",
            lambda offset: f"max(value) FILTER (WHERE {predicate} AND {index} + {offset} BETWEEN below AND below + ties - 1)",
        )

    groups_df = materialise(
        rows.groupBy(*keys).agg(
            F.count("*").alias("group_rows"), *map(_quantile_bounds, quantiles)
        )
    )
    values_df = join_null_safe(rows, groups_df, keys).select(
        *keys, F.inline(F.array(*map(_mask_outside_bounds, quantiles)))
    )
    ranks_df = _rank_distinct_values(
        values_df.filter("value IS NOT NULL"), [*keys, "quantile"], "value"
    )
    # Union and aggregate instead of joining, which keeps groups that have only null values.
    combined_df = stack([ranks_df, groups_df.select(*keys, "group_rows")])
    return combined_df.groupBy(*keys).agg(
        F.max("group_rows").alias("group_rows"), *map(build_struct, quantiles)
    )


def _quantile_struct(
    quantile: Quantile, size: str, value_at: Callable[[int], str]
) -> Column:
    """Build a quantile's struct from SQL for the group size and for the value at an offset from its index."""
    fields = f"bigint({size}) AS size, {value_at(-1)} AS before, {value_at(0)} AS at, {value_at(1)} AS after"
    return F.expr(f"struct({fields}) AS {quantile.name}")


def _quantile_bounds(quantile: Quantile) -> Column:
    """Aggregate bounds guaranteed to enclose the quantile and its adjacent values; null for a small group."""
    value = F.col(quantile.column).cast("double")
    fractions = [
        quantile.fraction + sign * margin
        for margin in _BRACKET_MARGINS.values()
        for sign in (-1, 1)
    ]
    bounds = F.percentile_approx(
        value,
        [min(max(fraction, 0.0), 1.0) for fraction in fractions],
        _SKETCH_ACCURACY,
    )
    narrowest_first = [
        F.when(F.count(value) >= min_count, F.slice(bounds, 2 * index + 1, 2))
        for index, min_count in enumerate(_BRACKET_MARGINS)
    ]
    return F.coalesce(*narrowest_first).alias(quantile.name)


def _mask_outside_bounds(quantile: Quantile) -> Column:
    """Replace out-of-bounds values with -inf or +inf, so they are still counted but few values need sorting."""
    value = F.col(quantile.column).cast("double")
    bounds = F.col(quantile.name)
    masked = (
        F.when(value < bounds[0], float("-inf"))
        .when(value > bounds[1], float("inf"))
        .otherwise(value)
    )
    return F.struct(F.lit(quantile.name).alias("quantile"), masked.alias("value"))


def _rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return each group's distinct values with their frequency ``ties``, row count ``below`` and group ``size``."""
    counts_df = rows.groupBy(*keys, value).agg(F.count("*").alias("ties"))
    # Range boundaries are sampled, so materialise the partition IDs before they are read twice.
    partitioned_df = materialise(
        counts_df.repartitionByRange(*keys, value).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "slice"]
    totals_df = partitioned_df.groupBy(*partition_keys).agg(F.sum("ties").alias("ties"))
    size = F.sum("ties").over(Window.partitionBy(*keys))
    offsets_df = materialise(
        totals_df.select(
            *partition_keys,
            _count_preceding_rows(keys, "slice").alias("start"),
            size.alias("size"),
        )
    )
    below = F.col("start") + _count_preceding_rows(partition_keys, value)
    return join_null_safe(partitioned_df, offsets_df, partition_keys).select(
        *keys, value, "ties", below.alias("below"), "size"
    )


def _count_preceding_rows(keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("ties").over(window))
