"""Lightweight baseline forecasts for benchmarking the fitted models."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.forecast import smoothing
from stallwise.forecast.model import HORIZON_WEEKS
from stallwise.functions.numbers import snap_to_zero

_SALES_TOLERANCE = 1e-6

cloudpickle.register_pickle_by_value(smoothing)


def forecast_linear_trend(
    weekly_sales: DataFrame, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Extrapolate each category's least-squares trend. A single observed week gives a flat forecast."""
    week_index = F.expr("unix_date(week_start) / 7")
    sales = F.col("total_sales").cast("double")
    trends = (
        weekly_sales.filter("total_sales IS NOT NULL")
        .groupBy("product_category")
        .agg(
            F.max("week_start").alias("last_week"),
            F.count("*").alias("observed_weeks"),
            F.zeroifnull(F.regr_slope(sales, F.floor(week_index))).alias("slope"),
            F.avg(F.floor(week_index)).alias("mean_time"),
            F.avg(sales).alias("mean_sales"),
        )
    )
    future_weeks_expr = f"explode(transform(sequence(1, {weeks}), step -> date_add(last_week, 7 * step))) AS week_start"
    prediction = F.col("mean_sales") + F.col("slope") * (
        F.floor(week_index) - F.col("mean_time")
    )
    return trends.selectExpr("*", future_weeks_expr).select(
        "product_category",
        "week_start",
        "observed_weeks",
        snap_to_zero(F.col("slope"), _SALES_TOLERANCE).alias("weekly_slope"),
        snap_to_zero(prediction, _SALES_TOLERANCE).alias("forecast_value"),
    )


def forecast_exponential_smoothing(histories: DataFrame) -> DataFrame:
    """Add the best-fit smoothing parameter ``alpha`` for each ``history``, and a four-week total from its final level."""
    fitted = histories.withColumn(
        "fit", F.arrow_udf(smoothing.fit_batch, smoothing.FIT_SCHEMA)("history")
    )
    predicted_total = snap_to_zero(F.col("fit.level") * HORIZON_WEEKS, _SALES_TOLERANCE)
    return fitted.select(
        *histories.columns, "fit.alpha", predicted_total.alias("next_four_weeks_sales")
    )
