"""Per-merchant sales forecasts, trained on each merchant's weekly history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.forecast.baselines import forecast_exponential_smoothing
from stallwise.forecast.model import (
    FORECAST_COLUMNS,
    HORIZON_WEEKS,
    fit_models,
    forecast,
    forecast_total,
)
from stallwise.functions.dates import week_start, weeks_between
from stallwise.functions.numbers import money_or_zero
from stallwise.models.marts import is_delivered
from stallwise.models.training import TrainingWindow
from stallwise.sources.warehouse import Warehouse

MODEL_TABLE = "merchant_sales_forecast"
# Lower bounds of the evaluation bands, in weeks with a sale: rare, occasional, regular and steady sellers.
SELLING_WEEK_BANDS = (0, 4, 13, 52)


def build_merchant_histories(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per known merchant, with weekly revenue from its first sale to the end of the training window.

    Unlike categories, merchants often have weeks with no sales, so missing weeks are zero-filled, not interpolated.
    """
    training_window = TrainingWindow.of(sales)
    last_week = F.lit(training_window.last_week)
    weekly_revenue = (
        sales.filter(is_delivered() & training_window.holds_purchase())
        .groupBy(
            "merchant_id",
            weeks_between(week_start("order_purchase_date"), last_week).alias(
                "weeks_ago"
            ),
        )
        .agg(money_or_zero(F.sum("item_revenue")).alias("revenue"))
    )
    # collect_list is bounded: each merchant now has at most one row per week, regardless of sales volume.
    histories = weekly_revenue.groupBy("merchant_id").agg(
        F.max("weeks_ago").alias("oldest"),
        F.sum("revenue").alias("history_sales"),
        F.expr(
            "map_from_entries(collect_list((weeks_ago, double(revenue)))) AS by_week"
        ),
    )
    matched_histories = histories.join(
        sellers.selectExpr("seller_id AS merchant_id"), "merchant_id", "left_semi"
    )
    return matched_histories.withColumn("last_week", last_week).selectExpr(
        "merchant_id",
        "last_week",
        "oldest + 1L AS history_weeks",
        "history_sales",
        "transform(sequence(oldest, 0, -1), week -> coalesce(by_week[week], 0D)) AS history",
    )


def train(histories: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit a model for each merchant, replace the stored models, and return them."""
    return warehouse.replace(MODEL_TABLE, fit_models(histories))


def forecast_next_month(models: DataFrame) -> DataFrame:
    """Forecast each merchant's next four weeks from its stored model, including its history length and total sales."""
    return forecast(models).select(
        "merchant_id", "week_start", "history_weeks", "history_sales", *FORECAST_COLUMNS
    )


def evaluate_forecasts(histories: DataFrame) -> DataFrame:
    """Evaluate forecasts of each merchant's total sales over a four-week holdout, grouped by sales frequency.

    Reports mean absolute error for the fitted models, exponential smoothing and a naive baseline that repeats
    the previous four weeks. Merchants with no history before the holdout are excluded.
    """

    def build_recent_sales_expr(history_expr: str) -> str:
        return f"aggregate(slice(reverse({history_expr}), 1, {HORIZON_WEEKS}), 0D, (total, week) -> total + week)"

    training_history = f"slice(history, 1, size(history) - {HORIZON_WEEKS})"
    backtest_input = histories.filter(f"history_weeks > {HORIZON_WEEKS}").selectExpr(
        f"{build_recent_sales_expr('history')} AS actual_sales",
        f"{build_recent_sales_expr(training_history)} AS naive_value",
        f"size(array_remove({training_history}, 0D)) AS selling_weeks",
        f"{training_history} AS history",
    )
    band = F.array_max(
        F.filter(
            F.lit(list(SELLING_WEEK_BANDS)),
            lambda min_weeks: min_weeks <= F.col("selling_weeks"),
        )
    )
    by_band = forecast_total(
        fit_models(forecast_exponential_smoothing(backtest_input))
    ).groupBy(band.alias("selling_weeks_from"))
    return by_band.agg(
        F.expr("count(*) AS merchants"),
        F.expr("avg(actual_sales) AS mean_actual_sales"),
        F.expr("avg(abs(forecast_value - actual_sales)) AS mean_absolute_error"),
        F.expr(
            "avg(abs(next_four_weeks_sales - actual_sales)) AS smoothing_absolute_error"
        ),
        F.expr("avg(abs(naive_value - actual_sales)) AS naive_absolute_error"),
        F.expr("avg(forecast_value - actual_sales) AS bias"),
        F.expr(
            "avg(int(actual_sales BETWEEN lower_bound AND upper_bound)) AS interval_coverage"
        ),
    )
