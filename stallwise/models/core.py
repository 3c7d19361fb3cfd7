"""The star schema: calendar, product and merchant dimensions, and the sales and payment facts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.dates import explode_date_range, month_start, week_start
from stallwise.functions.numbers import add_money
from stallwise.functions.text import composite_key
from stallwise.operators.joins import is_broadcastable, join_broadcast_if_small
from stallwise.operators.salting import SaltedJoin

# Date range covered by the calendar dimension.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2019, 12, 31)
UNKNOWN_CATEGORY = "unknown"


def calendar(
    spark: SparkSession, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension: one row per day, with the attributes that reports group by."""
    days = spark.range(1, numPartitions=1).select(
        explode_date_range(first, last).alias("date_day")
    )
    return days.withColumns(
        {
            "year": F.year("date_day"),
            "month": F.month("date_day"),
            "year_month": F.date_format("date_day", "yyyy-MM"),
            "month_start": month_start("date_day"),
            "week_start": week_start("date_day"),
            "day_name": F.date_format("date_day", "EEEE"),
            "is_weekend": F.weekday("date_day") >= 5,
        }
    )


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build the product dimension with English category names, falling back to the source name, then 'unknown'."""
    category = F.coalesce(
        "product_category_name_english",
        "product_category_name",
        F.lit(UNKNOWN_CATEGORY),
    )
    return products.join(translation, "product_category_name", "left").select(
        "product_id",
        category.alias("product_category"),
        "product_weight_g",
        "product_photos_qty",
    )


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sum revenue per seller and category over all items with a matching product."""
    categorised = join_broadcast_if_small(items, products, "product_id")
    return categorised.groupBy("seller_id", "product_category").agg(
        F.sum("item_price").alias("category_revenue")
    )


def category_sort_key() -> Column:
    """Return the sort key for :func:`category_revenue` rows: revenue descending, nulls last, then name ascending."""
    return F.struct(
        F.isnull("category_revenue"), F.negative("category_revenue"), "product_category"
    )


def merchant_dimension(
    sellers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the merchant dimension with top category by revenue and lifetime metrics, regardless of order status."""
    top_categories = (
        category_revenue(items, products)
        .groupBy("seller_id")
        .agg(F.min(category_sort_key())["product_category"].alias("favourite"))
    )
    lifetime_metrics = items.groupBy("seller_id").agg(
        F.to_date(F.min("shipping_limit_date")).alias("first_active_date"),
        F.count_distinct("order_id").alias("lifetime_orders"),
        F.sum("item_price").alias("lifetime_gmv"),
    )
    return (
        sellers.join(top_categories, "seller_id", "left")
        .join(lifetime_metrics, "seller_id", "left")
        .select(
            F.col("seller_id").alias("merchant_id"),
            F.col("seller_city").alias("merchant_city"),
            F.col("seller_state").alias("merchant_state"),
            F.coalesce("favourite", F.lit(UNKNOWN_CATEGORY)).alias("primary_category"),
            "first_active_date",
            "lifetime_orders",
            "lifetime_gmv",
        )
    )


def sales_columns() -> list[Column | str]:
    """Return the sales fact columns to select from staged items joined to orders and reviews."""
    return [
        composite_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        "product_id",
        F.col("seller_id").alias("merchant_id"),
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_purchase_date",
        "delivery_days",
        "review_score",
        F.col("item_price").alias("item_revenue"),
        "freight_value",
        add_money("item_price", "freight_value").alias("total_charge"),
    ]


def review_scores(reviews: DataFrame) -> DataFrame:
    """Select the staged review columns that the sales fact needs."""
    return reviews.select("order_id", "review_score")


def sales_fact(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the sales fact at order-item grain, since the merchant is an attribute of the item, not the order.

    Both joins are on ``order_id``, so the items are shuffled once.
    """
    return (
        SaltedJoin(items, orders, "order_id")
        .join(lookup=review_scores(reviews))
        .select(*sales_columns())
    )


def rename_to_fact_columns(items: DataFrame) -> DataFrame:
    """Rename staged item columns to match the sales fact."""
    return items.withColumnsRenamed(
        {"seller_id": "merchant_id", "item_price": "item_revenue"}
    )


def categorised_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales of known products with their category, for jobs without a materialised sales fact.

    If ``products`` can be broadcast, the items are shuffled once, on ``order_id``. Otherwise orders are joined first,
    so that only the sales that pass a downstream filter on order columns are shuffled again.
    """
    if is_broadcastable(products):
        return (
            SaltedJoin(rename_to_fact_columns(items), orders, "order_id")
            .join()
            .join(F.broadcast(products), "product_id")
        )
    product_join = SaltedJoin(
        rename_to_fact_columns(items), products, "product_id", split_right=False
    )
    return (
        SaltedJoin(product_join.left, orders, "order_id")
        .join()
        .join(product_join.right, product_join.keys)
    )


def payment_fact(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the payment fact: one row per payment with a matching order, plus its purchase date and status."""
    order_payments = SaltedJoin(payments, orders, "order_id").join()
    return order_payments.select(
        composite_key("order_id", "payment_sequential").alias("payment_key"),
        *payments.columns,
        "order_purchase_date",
        "order_status",
    )
