"""Weekly time series operators. Each series has one row per week, so group size is bounded by the date range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.dates import add_weeks, weeks_between


def interpolate_missing_weeks(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return a row for every ``week_start`` from the first to the last non-null value of each series.

    Missing values are linearly interpolated and flagged with ``is_filled``.
    """
    window = Window.partitionBy(key).orderBy("week_start")
    amount = F.col(value_col).cast("double")
    segments_df = df.filter(F.isnotnull(value_col)).select(
        key,
        "week_start",
        amount.alias("amount"),
        F.zeroifnull(F.lead(amount).over(window) - amount).alias("rise"),
        F.coalesce(
            weeks_between("week_start", F.lead("week_start").over(window)), F.lit(1)
        ).alias("weeks"),
    )
    return segments_df.selectExpr(
        "*", "explode(sequence(0, weeks - 1)) AS step"
    ).select(
        key,
        add_weeks("week_start", F.col("step")).alias("week_start"),
        F.expr("amount + rise * step / weeks").alias(value_col),
        F.expr("step > 0").alias("is_filled"),
    )


def aggregate_histories(
    series_df: DataFrame, key: str, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of :func:`interpolate_missing_weeks` to one row per series.

    Each row has the date range, the observed week count, the values in chronological order and any ``extra_aggs``.
    """
    return series_df.groupBy(key).agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.expr("count_if(NOT is_filled)").alias("observed_weeks"),
        F.sort_array(F.collect_list(F.struct("week_start", value_col)))[
            value_col
        ].alias("history"),
        *extra_aggs,
    )
