"""Seller and customer geolocation, and delivery metrics by shipping distance."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import great_circle_km
from stallwise.functions.sums import mean_from_sums, sum_and_count
from stallwise.models.marts import is_delivered
from stallwise.operators.joins import join_broadcast_if_small, join_skewed
from stallwise.operators.ranking import Quantile, RankedGroups
from stallwise.operators.salting import SaltedJoin
from stallwise.sources.scratch import materialise

DISTANCE_BAND_KM = 250

_SHIPMENT_KEYS = ("order_id", "merchant_id", "customer_id")
_MEASURES = ("delivery_days", "freight_value", "review_score")


def compute_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return one location per zip prefix, using the medians of its distinct points for robustness to outliers."""
    points = geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_code_prefix",
        "geolocation_lat AS lat",
        "geolocation_lng AS lng",
    ).filter(
        "zip_code_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
    )
    lat, lng = Quantile("lat"), Quantile("lng")
    prefix_stats = RankedGroups(
        materialise(points.distinct()), ["zip_code_prefix"]
    ).summarise(lat, lng)
    return prefix_stats.select(
        "zip_code_prefix",
        F.col("group_rows").alias("point_count"),
        lat.value().alias("lat"),
        lng.value().alias("lng"),
    )


def aggregate_deliveries_by_distance(
    sales: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    band_km: int = DISTANCE_BAND_KM,
) -> DataFrame:
    """Average delivery time, freight and review score by distance band. Sales missing a location get a null band."""
    locations = materialise(locations)

    def lookup_coordinates(df: DataFrame, role: str, join_key: str) -> DataFrame:
        zip_col = f"{role}_zip_code_prefix"
        geocoded = join_broadcast_if_small(
            df, locations.withColumnRenamed("zip_code_prefix", zip_col), zip_col
        )
        return geocoded.selectExpr(
            f"{role}_id AS {join_key}", f"lat AS {role}_lat", f"lng AS {role}_lng"
        )

    # A merchant's items in one order ship together, so pre-aggregate to one row per shipment before joining.
    shipments = materialise(
        sales.filter(is_delivered())
        .groupBy(*_SHIPMENT_KEYS)
        .agg(
            F.count("*").alias("item_count"),
            *chain.from_iterable(map(sum_and_count, _MEASURES)),
        )
    )
    sums = [
        F.sum(column).alias(column)
        for column in shipments.columns
        if column not in _SHIPMENT_KEYS
    ]
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    customer_join = SaltedJoin(
        shipments,
        lookup_coordinates(customers, "customer", "customer_id"),
        "customer_id",
        split_right=False,
    )
    band_totals = (
        join_skewed(
            customer_join.left,
            lookup_coordinates(sellers, "seller", "merchant_id"),
            "merchant_id",
            "left",
        )
        .join(customer_join.right, customer_join.keys, "left")
        .groupBy(
            (F.floor(distance / band_km) * band_km).cast("int").alias("band_start_km")
        )
        .agg(F.count_distinct("order_id").alias("orders"), *sums)
    )
    means = [mean_from_sums(measure).alias(f"avg_{measure}") for measure in _MEASURES]
    return band_totals.select("band_start_km", "item_count", "orders", *means)
