"""Jobs that train, publish and evaluate the sales forecasts from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.forecast import baselines, categories, markets, merchants
from stallwise.models.catalog import WEEKLY_MART, open_tables
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten categories by revenue, which are the ones selected for forecasting."""
    return categories.get_top_categories(_load_weekly_totals(spark, data_dir))


def forecast_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training data: a gap-free weekly sales series for each of the top ten categories."""
    return categories.build_training_series(
        materialise(_load_weekly_totals(spark, data_dir))
    )


def forecast_train(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and store one ARIMA model for each of the top ten categories, and return their parameters."""
    models = categories.store_and_train(
        open_tables(spark, data_dir)[WEEKLY_MART], Warehouse(spark, warehouse_dir)
    )
    return models.drop("level_weights", "recent_values", "recent_errors")


def forecast_category_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and store the models, and publish a four-week forecast with 90% prediction intervals."""
    _train_and_publish(spark, data_dir, warehouse_dir)
    return spark.table(categories.FORECAST_VIEW)


def sales_actuals_and_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish weekly actuals for all categories and the forecast for the top ten as one long-format table."""
    _train_and_publish(spark, data_dir, warehouse_dir)
    return spark.table(categories.OUTLOOK_VIEW)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every category on a four-week holdout, returning forecasts, actuals and a naive baseline."""
    return categories.backtest(materialise(_load_weekly_totals(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the backtest per category: error against the naive baseline, bias and interval coverage."""
    return categories.evaluate_backtest(forecast_backtest(spark, data_dir))


def forecast_trend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a four-week linear trend forecast for every category."""
    return baselines.forecast_linear_trend(_load_weekly_totals(spark, data_dir))


def forecast_series_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every category's weekly sales into spikes, level shifts, seasonality and adjusted sales."""
    return categories.build_adjusted_series(_load_weekly_totals(spark, data_dir))


def forecast_adjusted_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a model and forecast for every category's adjusted series, so that spikes do not widen the intervals."""
    return categories.train_adjusted(
        _load_weekly_totals(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def forecast_market_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a forecast with holiday and seasonal effects for every category in the established marketplaces."""
    tables = open_tables(spark, data_dir)
    return markets.train_and_forecast(
        tables["sales_history"], tables["holidays"], Warehouse(spark, warehouse_dir)
    )


def forecast_merchant_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and store a model for every merchant, and forecast its next four weeks with 90% prediction intervals."""
    return merchants.forecast_next_month(
        merchants.train(
            _load_merchant_histories(spark, data_dir), Warehouse(spark, warehouse_dir)
        )
    )


def forecast_merchant_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the merchant forecasts on a four-week holdout against exponential smoothing and naive baselines."""
    return merchants.evaluate_forecasts(_load_merchant_histories(spark, data_dir))


def forecast_smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every merchant's next four weeks using exponential smoothing tuned on its own history."""
    smoothed = baselines.forecast_exponential_smoothing(
        _load_merchant_histories(spark, data_dir)
    )
    return smoothed.select(
        "merchant_id", "history_weeks", "alpha", "next_four_weeks_sales"
    )


def _train_and_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> None:
    warehouse = Warehouse(spark, warehouse_dir)
    categories.store_and_train(open_tables(spark, data_dir)[WEEKLY_MART], warehouse)
    categories.publish_views(warehouse)


def _load_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)[WEEKLY_MART].drop("orders")


def _load_merchant_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir, reviews=False)
    return merchants.build_merchant_histories(
        tables["fct_orders"], tables["stg_sellers"]
    )
