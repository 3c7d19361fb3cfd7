"""Jobs that run the dashboard queries and other reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.analytics import (
    dashboard,
    geography,
    payments,
    peers,
    punctuality,
    sales,
)
from stallwise.forecast import categories, merchants
from stallwise.models import marts
from stallwise.models.catalog import PEER_MART, WEEKLY_MART, open_tables
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse


def dash_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs across all known merchants: GMV, orders, average order value and average review score."""
    tables = open_tables(spark, data_dir)
    if tables.is_stored(PEER_MART):
        return dashboard.compute_scorecards(tables[PEER_MART])
    merchant_ids = tables["stg_sellers"].selectExpr("seller_id AS merchant_id")
    return dashboard.compute_scorecards(
        marts.compute_monthly_metrics(tables["fct_orders"]).join(
            merchant_ids, "merchant_id", "left_semi"
        )
    )


def dash_merchant_vs_peers(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Compare each merchant with the peer median for one category (default: the best-selling)."""
    merchant_months = _load_merchant_months(spark, data_dir).select(
        "merchant_id", *marts.PEER_GROUP_KEYS, "gmv", "avg_order_value"
    )
    return dashboard.compare_merchants_to_peers(materialise(merchant_months), category)


def dash_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment shares for the stacked chart: one row per month and one column per payment type."""
    return dashboard.pivot_payment_shares(
        open_tables(spark, data_dir)["mart_payment_mix"]
    )


def dash_sales_outlook(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return weekly actuals and forecasts for one category (default: the best-selling).

    Models are trained only if none are stored in ``data_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    if categories.MODEL_TABLE not in warehouse.tables:
        warehouse = Warehouse(spark)
        categories.store_and_train(open_tables(spark, data_dir)[WEEKLY_MART], warehouse)
    categories.publish_views(warehouse)
    return dashboard.get_sales_outlook(
        spark.table(categories.OUTLOOK_VIEW), warehouse.read(WEEKLY_MART), category
    )


def merchant_report_card(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per merchant with its latest monthly peer comparison and sales forecast."""
    tables = open_tables(spark, data_dir, reviews=False)
    tables["dim_merchant"] = materialise(
        tables["dim_merchant"].select(*marts.MERCHANT_PROFILE_COLUMNS)
    )
    histories = merchants.build_merchant_histories(
        tables["fct_orders"], tables["stg_sellers"]
    )
    models = merchants.train(histories, Warehouse(spark, warehouse_dir))
    return dashboard.build_report_cards(
        tables["dim_merchant"], tables[PEER_MART], models
    )


def merchant_peer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's monthly GMV rank and percentile within its peer group, with the group's quartiles."""
    return peers.rank_within_peer_group(_load_merchant_months(spark, data_dir))


def merchant_service_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's monthly review score and delivery time with the leave-one-out peer medians."""
    return peers.compare_service_to_peers(
        _load_merchant_months(spark, data_dir, reviews=True)
    )


def merchant_growth_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's month-on-month growth with the median growth of its peers."""
    return peers.compare_growth_to_peers(_load_merchant_months(spark, data_dir))


def merchant_punctuality_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's late handover and late delivery rates with the rest of its peer group."""
    tables = open_tables(spark, data_dir)
    return punctuality.compare_late_rates_to_peers(
        tables["stg_order_items"], tables["stg_orders"], tables["dim_merchant"]
    )


def peer_group_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure GMV concentration per peer group and flag groups whose aggregates could disclose a merchant's data."""
    return peers.compute_concentration(_load_merchant_months(spark, data_dir))


def merchant_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly merchant retention by first-sale cohort."""
    return peers.compute_cohort_retention(_load_merchant_months(spark, data_dir))


def approx_peer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each peer group's median GMV and order value in a single aggregation, without ranking rows."""
    return peers.estimate_peer_medians(_load_merchant_months(spark, data_dir))


def merchant_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each merchant's revenue by category to show how representative its primary category is."""
    tables = open_tables(spark, data_dir)
    return peers.compute_category_breakdown(
        tables["stg_sellers"], tables["stg_order_items"], tables["dim_product"]
    )


def merchant_peer_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster merchants into twelve peer groups by their full category mix and store the centroids."""
    return peers.cluster_merchants(
        merchant_category_sales(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def merchant_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's payment mix by allocating every order's payments across its merchants."""
    tables = open_tables(spark, data_dir)
    return payments.compute_merchant_payment_mix(
        tables["fct_payments"], tables["stg_order_items"]
    )


def installment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of credit card payments by installment count."""
    return payments.compute_installment_distribution(
        open_tables(spark, data_dir)["fct_payments"]
    )


def payment_approval_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order approval times by month and payment type."""
    tables = open_tables(spark, data_dir)
    return payments.compute_approval_times(
        tables["stg_order_payments"], tables["stg_orders"]
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales fact table to one row per order."""
    return sales.aggregate_by_order(open_tables(spark, data_dir)["fct_orders"])


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve per-order customer records to unique customers and aggregate their delivered purchases."""
    tables = open_tables(spark, data_dir, reviews=False)
    return sales.aggregate_by_unique_customer(
        tables["fct_orders"], tables["stg_customers"]
    )


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivered sales per category, with missing days zero-filled and a trailing four-week total."""
    return sales.aggregate_by_day(open_tables(spark, data_dir).categorised_sales())


def approx_order_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store sketches per week and category, and use them to estimate distinct orders and merchants at every grain."""
    sketches = sales.build_weekly_sketches(
        marts.prepare_weekly_sales(open_tables(spark, data_dir).categorised_sales())
    )
    return sales.estimate_distinct_counts(
        Warehouse(spark, warehouse_dir).replace(sales.SKETCH_TABLE, sketches)
    )


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate noisy geolocation points to one location per zip prefix."""
    return geography.compute_zip_locations(
        open_tables(spark, data_dir)["raw_geolocation"]
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time, freight and review score by merchant-to-customer distance."""
    tables = open_tables(spark, data_dir)
    return geography.aggregate_deliveries_by_distance(
        tables["fct_orders"],
        tables["stg_sellers"],
        tables["stg_customers"],
        zip_locations(spark, data_dir),
    )


def _load_merchant_months(
    spark: SparkSession, data_dir: str, reviews: bool = False
) -> DataFrame:
    return open_tables(spark, data_dir, reviews).merchant_months()
