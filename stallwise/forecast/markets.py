"""Forecasts for marketplaces with enough years of history to estimate holiday effects and yearly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.forecast import adjustment
from stallwise.functions.dates import week_start
from stallwise.operators.series import interpolate_missing_weeks
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse

HOLIDAY_TABLE = "market_holiday_factors"
MODEL_TABLE = "market_sales_models"
FORECAST_TABLE = "market_sales_forecast"


def build_market_series(sales_history: DataFrame) -> DataFrame:
    """Build a gap-free weekly ``series`` for each market and category, summing rows in the same week."""
    series_key = F.struct("market_id", "product_category").alias("series")
    by_week = sales_history.groupBy(
        series_key, week_start("week_start").alias("week_start")
    )
    return interpolate_missing_weeks(
        by_week.agg(F.sum("total_sales").alias("total_sales")), "series", "total_sales"
    )


def train_and_forecast(
    sales_history: DataFrame, holidays: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replace the stored holiday factors, models and forecast together, and return each series' four-week forecast."""
    series = materialise(
        build_market_series(sales_history).select("*", "series.market_id")
    )
    factors_draft = warehouse.draft(
        HOLIDAY_TABLE,
        adjustment.estimate_holiday_factors(series, "series", "total_sales", holidays),
    )
    components = adjustment.decompose_series(
        series, "series", "total_sales", ["market_id"], warehouse.preview(factors_draft)
    )
    models_draft = warehouse.draft(
        MODEL_TABLE, adjustment.fit_adjusted_models(components, "series")
    )
    forecasts = adjustment.forecast_adjusted(
        warehouse.preview(models_draft), "series", warehouse.preview(factors_draft)
    )
    warehouse.publish(
        factors_draft,
        models_draft,
        warehouse.draft(
            FORECAST_TABLE, forecasts.select("series.*", "*").drop("series")
        ),
    )
    return warehouse.read(FORECAST_TABLE)
