"""Queries for the four marketplace dashboard panels and the merchant report cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.forecast.model import forecast_total
from stallwise.functions.numbers import money_or_zero, safe_divide
from stallwise.models.marts import benchmark_against_peers
from stallwise.models.training import TrainingWindow
from stallwise.operators.groups import latest_per_key, top_n_by_total
from stallwise.sources.schemas import PAYMENT_TYPES

_PEER_COMPARISON_COLUMNS = (
    "primary_category",
    "merchant_id",
    "month_start",
    "gmv",
    "category_median_gmv",
    "category_peer_count",
    "gmv_vs_median_pct",
)


def compute_scorecards(merchant_months: DataFrame) -> DataFrame:
    """Return one row of KPIs. Orders are counted once per merchant, and merchant-months are weighted equally."""
    return merchant_months.agg(
        F.sum("gmv").alias("total_gmv"),
        F.zeroifnull(F.sum("orders")).alias("total_orders"),
        safe_divide(F.sum("gmv"), F.sum("orders")).alias("avg_order_value"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )


def compare_merchants_to_peers(
    merchant_months: DataFrame, category: str | None = None
) -> DataFrame:
    """Compare materialised merchant-months with the peer median for one category (default: the best-selling)."""
    category_months = merchant_months.filter(
        _category_filter("primary_category", category, merchant_months, "gmv")
    )
    return benchmark_against_peers(category_months).select(*_PEER_COMPARISON_COLUMNS)


def pivot_payment_shares(payment_mix: DataFrame) -> DataFrame:
    """Pivot monthly payment volume shares into one column per known payment type, plus ``other_types``."""

    def volume_share(condition: Column) -> Column:
        return safe_divide(
            money_or_zero(F.sum(F.when(condition, F.col("payment_volume")))),
            F.sum("payment_volume"),
        )

    payment_type = F.coalesce("payment_type", F.lit(""))
    shares = [volume_share(payment_type == name).alias(name) for name in PAYMENT_TYPES]
    other_share = volume_share(~payment_type.isin(*PAYMENT_TYPES)).alias("other_types")
    return (
        payment_mix.filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(*shares, other_share)
    )


def get_sales_outlook(
    outlook: DataFrame, weekly_mart: DataFrame, category: str | None = None
) -> DataFrame:
    """Return weekly actuals and forecasts for one category (default: the best-selling in the weekly mart)."""
    return outlook.filter(
        _category_filter("product_category", category, weekly_mart, "total_sales")
    )


def build_report_cards(
    merchants: DataFrame, peer_mart: DataFrame, merchant_models: DataFrame
) -> DataFrame:
    """Return the latest monthly peer comparison and four-week sales forecast for every merchant in the dimension.

    Only months completed before the forecast starts are used, so a new merchant may have none. Merchants with no sales
    in the training window have no forecast. The expected total and its 90% interval are clipped at 0. The bounds are
    null if the history is too short or too uniform to estimate the variance.
    """
    closed_months = peer_mart.filter(
        F.col("month_start") < TrainingWindow.of(peer_mart).open_month
    ).select(*_PEER_COMPARISON_COLUMNS)
    latest_months = latest_per_key(
        closed_months.drop("primary_category"), ["merchant_id"], ["month_start"]
    )
    report_cards = merchants.select("merchant_id", "primary_category").join(
        latest_months, "merchant_id", "left"
    )
    return report_cards.join(
        forecast_total(merchant_models), "merchant_id", "left"
    ).selectExpr(
        *_PEER_COMPARISON_COLUMNS,
        "history_weeks",
        "IF(forecast_value < 0, 0D, forecast_value) AS expected_sales",
        "IF(error_variance > 0, greatest(lower_bound, 0D), NULL) AS lower_bound",
        "IF(error_variance > 0, greatest(upper_bound, 0D), NULL) AS upper_bound",
    )


def _category_filter(
    category_col: str, category: str | None, sales: DataFrame, amount_col: str
) -> Column:
    """Build a pushdown predicate for ``category``, defaulting to the one with the highest total ``amount_col``."""
    if category is None and (
        top_row := top_n_by_total(sales, category_col, amount_col, 1).first()
    ):
        category = top_row[category_col]
    return F.col(category_col) == category
