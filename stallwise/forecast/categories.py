"""The category forecast: trained on the weekly mart, stored as a table and published as two views."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.forecast.adjustment import (
    forecast_adjusted,
    fit_adjusted_models,
    decompose_series,
)
from stallwise.forecast.model import (
    CONFIDENCE,
    FORECAST_COLUMNS,
    HORIZON_WEEKS,
    fit_models,
    forecast,
    forecast_sql,
)
from stallwise.functions.dates import weeks_between
from stallwise.models.catalog import WEEKLY_MART
from stallwise.models.training import TrainingWindow
from stallwise.operators.groups import top_n_by_total
from stallwise.operators.series import aggregate_histories, interpolate_missing_weeks
from stallwise.sources.views import ViewRegistry
from stallwise.sources.warehouse import Warehouse

TOP_CATEGORIES = 10

MODEL_TABLE = "category_sales_forecast"
ADJUSTED_MODEL_TABLE = "adjusted_sales_models"
ADJUSTED_FORECAST_TABLE = "adjusted_sales_forecast"
FORECAST_VIEW = "v_category_sales_forecast"
OUTLOOK_VIEW = "v_sales_actuals_and_forecast"
OUTLOOK_SCHEMA = "product_category string, week_start date, sales double, lower_bound double, upper_bound double, series_type string"


def get_top_categories(
    weekly_sales: DataFrame, top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories ranked by revenue. Sales in the others are too sparse for a weekly forecast."""
    return top_n_by_total(
        weekly_sales, "product_category", "total_sales", top_n
    ).withColumnRenamed("rank", "sales_rank")


def build_category_series(weekly_sales: DataFrame) -> DataFrame:
    """Build a weekly sales series for every category in the weekly mart, interpolating missing weeks."""
    return interpolate_missing_weeks(weekly_sales, "product_category", "total_sales")


def build_training_series(
    weekly_sales: DataFrame, top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Build a gap-free weekly sales series for each category from :func:`get_top_categories`."""
    return build_category_series(
        weekly_sales.join(
            F.broadcast(get_top_categories(weekly_sales, top_n)),
            "product_category",
            "left_semi",
        )
    )


def train(
    weekly_sales: DataFrame, warehouse: Warehouse, top_n: int = TOP_CATEGORIES
) -> DataFrame:
    """Fit a model for each top category, replace the stored models, and return them."""
    histories = aggregate_histories(
        build_training_series(weekly_sales, top_n), "product_category", "total_sales"
    )
    return warehouse.replace(MODEL_TABLE, fit_models(histories))


def store_and_train(weekly_sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the weekly mart, which the views need in addition to the models, and :func:`train` on it."""
    return train(warehouse.replace(WEEKLY_MART, weekly_sales), warehouse)


def build_adjusted_series(weekly_sales: DataFrame) -> DataFrame:
    """Decompose each category's series into spikes, level shifts, seasonality and adjusted sales."""
    return decompose_series(
        build_category_series(weekly_sales), "product_category", "total_sales"
    )


def train_adjusted(weekly_sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on :func:`build_adjusted_series`, replace the model and forecast tables together, and return the forecast."""
    models_draft = warehouse.draft(
        ADJUSTED_MODEL_TABLE,
        fit_adjusted_models(build_adjusted_series(weekly_sales), "product_category"),
    )
    forecast_draft = warehouse.draft(
        ADJUSTED_FORECAST_TABLE,
        forecast_adjusted(warehouse.preview(models_draft), "product_category"),
    )
    warehouse.publish(models_draft, forecast_draft)
    return warehouse.preview(forecast_draft)


def publish_views(
    warehouse: Warehouse,
    database: str | None = None,
    weeks: int = HORIZON_WEEKS,
    confidence: float = CONFIDENCE,
) -> None:
    """Create or replace the two views over the stored models, in this session or in a catalog ``database``.

    ``FORECAST_VIEW`` contains the forecast. ``OUTLOOK_VIEW`` unions it with all actuals, which have null bounds.
    """
    views = ViewRegistry(warehouse, database)
    models_source = views.expose(MODEL_TABLE)
    weekly_source = views.expose(WEEKLY_MART)
    forecast_view = views.define(
        FORECAST_VIEW,
        f"""SELECT product_category, week_start, forecast_value,
                   lower_bound AS prediction_interval_lower_bound, upper_bound AS prediction_interval_upper_bound
            FROM ({forecast_sql(models_source, weeks, confidence)})""",
    )
    views.define(
        OUTLOOK_VIEW,
        f"""SELECT product_category, week_start, double(total_sales) AS sales,
                   double(NULL) AS lower_bound, double(NULL) AS upper_bound, 'actual' AS series_type
            FROM {weekly_source}
            UNION ALL
            SELECT *, 'forecast' AS series_type FROM {forecast_view}""",
    )


def backtest(weekly_sales: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Hold out the last ``weeks`` of the training window and forecast them for every category from earlier data only.

    Each row includes the actual sales and the naive forecast: the last value observed in training.
    """
    last_week = TrainingWindow.of(weekly_sales).last_week
    is_holdout = F.col("week_start") > last_week - timedelta(weeks=weeks)
    histories = aggregate_histories(
        build_category_series(weekly_sales.filter(~is_holdout)),
        "product_category",
        "total_sales",
    )
    models = fit_models(
        histories.withColumn("naive_value", F.element_at("history", -1))
    )
    # A category whose history ends early needs a longer horizon to cover the holdout period.
    forecasts = forecast(models, weeks_between("last_week", F.lit(last_week))).filter(
        is_holdout
    )
    return forecasts.join(
        weekly_sales.filter(is_holdout), ["product_category", "week_start"], "left"
    ).selectExpr(
        "product_category",
        "week_start",
        "observed_weeks AS training_weeks",
        "double(total_sales) AS actual_sales",
        "naive_value",
        *FORECAST_COLUMNS,
    )


def evaluate_backtest(backtest_results: DataFrame) -> DataFrame:
    """Compute accuracy metrics per category for a :func:`backtest`, over the holdout weeks that had sales."""
    by_category = backtest_results.filter("actual_sales IS NOT NULL").groupBy(
        "product_category", "training_weeks"
    )
    return by_category.agg(
        F.expr("count(*) AS tested_weeks"),
        F.expr("avg(abs(forecast_value - actual_sales)) AS mean_absolute_error"),
        F.expr("avg(abs(naive_value - actual_sales)) AS naive_absolute_error"),
        F.expr("avg(forecast_value - actual_sales) AS bias"),
        F.expr(
            "avg(int(actual_sales BETWEEN lower_bound AND upper_bound)) AS interval_coverage"
        ),
    )
