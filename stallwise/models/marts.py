"""Data marts: merchant peer benchmarks, payment mix and weekly category sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import month_start, week_start
from stallwise.functions.numbers import MONEY, safe_divide, relative_difference
from stallwise.functions.sums import mean_from_sums, sum_and_count, total_from_sums
from stallwise.models.training import TrainingWindow
from stallwise.operators.groups import share_within
from stallwise.operators.joins import join_broadcast_if_small
from stallwise.operators.ranking import Quantile, RankedGroups
from stallwise.sources.scratch import materialise

MERCHANT_PROFILE_COLUMNS = (
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "primary_category",
)
PEER_GROUP_KEYS = ("primary_category", "month_start")
INSTALLMENT_AGG_COLUMNS = ("payment_installments_sum", "payment_installments_count")


def is_delivered() -> Column:
    """Return a predicate for delivered sales, which are the ones that count as revenue."""
    return F.col("order_status") == "delivered"


def purchase_month() -> Column:
    """Truncate the purchase date to the month, as ``month_start``."""
    return month_start("order_purchase_date").alias("month_start")


def purchase_week() -> Column:
    """Truncate the purchase date to the week, as ``week_start``."""
    return week_start("order_purchase_date").alias("week_start")


def aggregate_monthly_sales(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate delivered sales per merchant and month. The sums and counts are additive across distinct orders."""
    return (
        sales.filter(is_delivered())
        .groupBy("merchant_id", purchase_month(), *extra_keys)
        .agg(
            *_revenue_and_order_aggs(),
            *sum_and_count("review_score"),
            *sum_and_count("delivery_days"),
        )
    )


def monthly_metric_columns() -> list[Column | str]:
    """Return metric columns over :func:`aggregate_monthly_sales`. Scores and delivery times are item-level averages."""
    gmv = total_from_sums("item_revenue")
    return [
        "month_start",
        gmv.alias("gmv"),
        "orders",
        safe_divide(gmv, "orders").alias("avg_order_value"),
        mean_from_sums("review_score").alias("avg_review_score"),
        mean_from_sums("delivery_days").alias("avg_delivery_days"),
    ]


def compute_monthly_metrics(sales: DataFrame) -> DataFrame:
    """Compute metrics for each ``merchant_id`` and month with at least one delivered sale."""
    return aggregate_monthly_sales(sales).select(
        "merchant_id", *monthly_metric_columns()
    )


def with_merchant_profiles(
    monthly_metrics: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add merchant location and primary category to the monthly metrics, dropping unmatched rows."""
    return merchants.select(*MERCHANT_PROFILE_COLUMNS).join(
        monthly_metrics, "merchant_id"
    )


def merchant_months(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build the merchant-month rows of the peer mart, without the benchmark columns."""
    return with_merchant_profiles(compute_monthly_metrics(sales), merchants)


def benchmark_against_peers(monthly_metrics: DataFrame) -> DataFrame:
    """Compare each materialised merchant-month with the exact medians of its category and month, itself included."""
    median_gmv = Quantile("gmv")
    median_aov = Quantile("avg_order_value")
    with_peer_stats = RankedGroups(monthly_metrics, PEER_GROUP_KEYS).attach(
        median_gmv, median_aov
    )
    return with_peer_stats.select(
        *monthly_metrics.columns,
        median_gmv.value().alias("category_median_gmv"),
        median_aov.value().alias("category_median_aov"),
        F.col("group_rows").alias("category_peer_count"),
    ).withColumns(
        {
            "gmv_vs_median_pct": relative_difference("gmv", "category_median_gmv"),
            "aov_vs_median_pct": relative_difference(
                "avg_order_value", "category_median_aov"
            ),
        }
    )


def peer_benchmarks(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Benchmark each merchant's monthly metrics against merchants with the same primary category."""
    return benchmark_against_peers(materialise(merchant_months(sales, merchants)))


def filter_non_canceled_payments(payments: DataFrame) -> DataFrame:
    """Keep payments whose order status is neither null nor 'canceled'. The order need not be delivered."""
    return payments.filter(F.col("order_status") != "canceled")


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per month and payment type. The sums and counts are additive across batches."""
    return (
        filter_non_canceled_payments(payments)
        .groupBy(purchase_month(), "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_value").alias("payment_volume"),
            *sum_and_count("payment_installments"),
        )
    )


def with_payment_mix(totals: DataFrame) -> DataFrame:
    """Add average installments and volume share to :func:`aggregate_payments` output, which must cover whole months."""
    return totals.withColumns(
        {
            "avg_installments": mean_from_sums("payment_installments"),
            "share_of_monthly_volume": share_within("payment_volume", "month_start"),
        }
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Compute each payment type's monthly count, volume, average installments and share of monthly volume."""
    return with_payment_mix(aggregate_payments(payments)).drop(*INSTALLMENT_AGG_COLUMNS)


def prepare_weekly_sales(sales: DataFrame) -> DataFrame:
    """Filter to delivered sales within the training window and add ``week_start``."""
    return sales.filter(
        is_delivered() & TrainingWindow.of(sales).holds_purchase()
    ).select(purchase_week(), "*")


def aggregate_weekly_sales(categorised_sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate :func:`prepare_weekly_sales` per week and category. The results are additive across distinct orders."""
    grouped = prepare_weekly_sales(categorised_sales).groupBy(
        "week_start", "product_category", *extra_keys
    )
    return grouped.agg(*_revenue_and_order_aggs())


def weekly_metric_columns() -> list[Column | str]:
    """Return the weekly mart columns to select from the output of :func:`aggregate_weekly_sales`."""
    return [
        "week_start",
        "product_category",
        total_from_sums("item_revenue").alias("total_sales"),
        "orders",
    ]


def compute_weekly_metrics(categorised_sales: DataFrame) -> DataFrame:
    """Compute revenue and distinct orders per week and ``product_category``. Weeks without sales are omitted."""
    return aggregate_weekly_sales(categorised_sales).select(*weekly_metric_columns())


def weekly_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build forecast training data: :func:`compute_weekly_metrics` over a stored sales fact's known products."""
    return compute_weekly_metrics(
        join_broadcast_if_small(sales, products, "product_id")
    )


def _revenue_and_order_aggs() -> list[Column]:
    return [
        *sum_and_count("item_revenue", MONEY),
        F.count_distinct("order_id").alias("orders"),
    ]
