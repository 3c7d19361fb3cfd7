"""Merchant peer benchmarking and peer group analysis.

``merchant_months`` is always the peer mart or the output of :func:`stallwise.models.marts.merchant_months`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.numbers import (
    money_or_zero,
    multiply_money,
    safe_divide,
    relative_difference,
    snap_to_zero,
)
from stallwise.models.core import category_sort_key, category_revenue
from stallwise.models.marts import PEER_GROUP_KEYS
from stallwise.operators.clustering import k_means
from stallwise.operators.groups import share_within
from stallwise.operators.ranking import Quantile, RankedGroups
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse

PEER_GROUP_COUNT = 12
MIN_ANONYMOUS_PEERS = 5
CENTRES_TABLE = "peer_group_centres"

_MERCHANT_MONTH_KEYS = ("merchant_id", "month_start", "primary_category")


def rank_within_peer_group(merchant_months: DataFrame) -> DataFrame:
    """Return each merchant-month's GMV rank and percentile within its peer group, with the group's quartiles."""
    peer_groups = RankedGroups(
        materialise(
            merchant_months.filter("gmv IS NOT NULL").select(
                *_MERCHANT_MONTH_KEYS, "gmv"
            )
        ),
        PEER_GROUP_KEYS,
    )
    lower_quartile = Quantile("gmv", 0.25)
    upper_quartile = Quantile("gmv", 0.75)
    return peer_groups.attach(lower_quartile, upper_quartile, ranked_by="gmv").select(
        *_MERCHANT_MONTH_KEYS,
        "gmv",
        F.expr("group_rows AS peer_count"),
        F.expr("group_rows - below - ties + 1 AS gmv_rank"),
        F.expr("below / greatest(group_rows - 1, 1) AS gmv_percentile"),
        lower_quartile.value().alias("peer_p25_gmv"),
        upper_quartile.value().alias("peer_p75_gmv"),
    )


def compare_service_to_peers(merchant_months: DataFrame) -> DataFrame:
    """Compare each merchant-month's review score and delivery time with the leave-one-out peer medians.

    Excluding the merchant matters in small groups, where its own value would dominate the median.
    """
    measures = ["avg_review_score", "avg_delivery_days"]
    peer_groups = RankedGroups(
        materialise(merchant_months.select(*_MERCHANT_MONTH_KEYS, *measures)),
        PEER_GROUP_KEYS,
    )
    median_score, median_days = map(Quantile, measures)
    return peer_groups.attach(median_score, median_days).select(
        *_MERCHANT_MONTH_KEYS,
        *measures,
        F.expr("group_rows - 1 AS other_merchants"),
        median_score.median_of_others().alias("others_median_review_score"),
        median_days.median_of_others().alias("others_median_delivery_days"),
    )


def compare_growth_to_peers(merchant_months: DataFrame) -> DataFrame:
    """Compare each merchant's GMV growth over the previous calendar month with the peer median."""
    window = Window.partitionBy("merchant_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    monthly_growth = (
        merchant_months.filter("month_start IS NOT NULL")
        .select(
            *_MERCHANT_MONTH_KEYS,
            "gmv",
            F.when(is_consecutive, F.lag("gmv").over(window)).alias("previous_gmv"),
        )
        .withColumn(
            "growth",
            F.when(
                F.col("previous_gmv") > 0, relative_difference("gmv", "previous_gmv")
            ),
        )
    )
    median = Quantile("growth")
    with_peer_stats = RankedGroups(materialise(monthly_growth), PEER_GROUP_KEYS).attach(
        median
    )
    return with_peer_stats.select(
        *monthly_growth.columns,
        snap_to_zero(median.value()).alias("peer_median_growth"),
        median.size().alias("peers_with_growth"),
    )


def estimate_peer_medians(
    merchant_months: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return each peer group's size and approximate medians, with a relative rank error of at most ``rank_error``."""
    accuracy = int(1 / rank_error)
    return merchant_months.groupBy(*PEER_GROUP_KEYS).agg(
        F.count("*").alias("peer_count"),
        F.percentile_approx(F.col("gmv").cast("double"), 0.5, accuracy).alias(
            "median_gmv"
        ),
        F.percentile_approx("avg_order_value", 0.5, accuracy).alias("median_aov"),
    )


def compute_concentration(merchant_months: DataFrame) -> DataFrame:
    """Compute GMV concentration per peer group, over merchants with positive GMV.

    ``effective_merchants`` is the inverse Herfindahl-Hirschman index: the number of equal-sized merchants with the
    same concentration. ``is_revealing`` flags groups so small, or so dominated by one merchant, that sharing their
    aggregates with members would disclose an individual competitor's data.
    """
    merchant_count = F.count("*")
    max_gmv = F.max("gmv")
    total_gmv = F.sum("gmv")
    peer_groups = merchant_months.filter("gmv > 0").groupBy(*PEER_GROUP_KEYS)
    return peer_groups.agg(
        merchant_count.alias("selling_merchants"),
        total_gmv.alias("group_gmv"),
        safe_divide(max_gmv, total_gmv).alias("largest_share"),
        safe_divide(F.pow(total_gmv, 2), F.sum(F.pow("gmv", 2))).alias(
            "effective_merchants"
        ),
        (
            (merchant_count < MIN_ANONYMOUS_PEERS)
            | (multiply_money(max_gmv, F.lit(2)) > total_gmv)
        ).alias("is_revealing"),
    )


def compute_cohort_retention(merchant_months: DataFrame) -> DataFrame:
    """Compute monthly merchant retention, with cohorts defined by the month of the first delivered sale.

    Peer medians include only active merchants; this shows how many have churned out of them.
    Every cohort has a row for each month up to the latest month with any sale, with inactive months zero-filled.
    """
    first_month = F.min("month_start").over(Window.partitionBy("merchant_id"))
    activity = (
        merchant_months.filter("month_start IS NOT NULL")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month_start")
        .agg(
            F.struct(F.count("*").alias("merchants"), F.sum("gmv").alias("gmv")).alias(
                "sold"
            )
        )
    )
    # With one row per cohort, both the map and the unpartitioned window are bounded by the number of months.
    cohorts = activity.groupBy("cohort_month").agg(
        F.expr("map_from_entries(collect_list((month_start, sold))) AS sold")
    )
    with_last_month = cohorts.withColumn(
        "last_month", F.max(F.array_max(F.map_keys("sold"))).over(Window.partitionBy())
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "cohort_month").cast("int")
    )
    cohort_periods = with_last_month.withColumn(
        "months_since_first", F.explode(month_offsets)
    )
    return cohort_periods.withColumn(
        "month", F.add_months("cohort_month", "months_since_first")
    ).select(
        "cohort_month",
        "months_since_first",
        F.expr("sold[cohort_month].merchants AS cohort_size"),
        F.expr("zeroifnull(sold[month].merchants) AS active_merchants"),
        money_or_zero(F.expr("sold[month].gmv")).alias("gmv"),
        safe_divide("active_merchants", "cohort_size").alias("retention"),
    )


def compute_category_breakdown(
    sellers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known merchant's revenue, rank and revenue share by category. Rank 1 is its primary category."""
    revenue = category_revenue(items, products).join(sellers, "seller_id", "left_semi")
    return revenue.select(
        F.col("seller_id").alias("merchant_id"),
        "product_category",
        "category_revenue",
        F.row_number()
        .over(Window.partitionBy("seller_id").orderBy(category_sort_key()))
        .alias("category_rank"),
        share_within("category_revenue", "seller_id").alias("revenue_share"),
    )


def cluster_merchants(
    breakdown: DataFrame, warehouse: Warehouse, num_clusters: int = PEER_GROUP_COUNT
) -> DataFrame:
    """Cluster merchants with k-means on their shares of positive category revenue, and store the centroids."""
    revenues = F.sort_array(
        F.collect_list(F.struct("product_category", "category_revenue"))
    )
    merchants = (
        breakdown.filter("category_revenue > 0")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("category_count"),
            F.sum("category_revenue").alias("total"),
            revenues.alias("earnings"),
        )
    )
    # Round to 12 decimal places so that mathematically equal shares also compare equal as doubles.
    features = F.transform(
        "earnings",
        lambda entry: F.struct(
            entry["product_category"].alias("axis"),
            F.round(safe_divide(entry["category_revenue"], "total"), 12).alias("value"),
        ),
    )
    assignments, centroids = k_means(
        merchants.select("merchant_id", "category_count", features.alias("point")),
        num_clusters,
    )
    warehouse.replace(
        CENTRES_TABLE, centroids.toDF("peer_group", "product_category", "revenue_share")
    )
    return assignments.selectExpr(
        "merchant_id", "category_count", "group AS peer_group", "group_size", "distance"
    )
