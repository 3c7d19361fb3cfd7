"""Tests for the models' business rules, using small inputs and hand-computed expected results."""

from datetime import date

from stallwise.models import jobs
from stallwise.models.catalog import open_tables
from tests.compare import assert_rows
from tests.marketplace import make_tables

MARCH = "2018-03-05"


def order(order_id, status="delivered", bought=MARCH, delivered=None):
    return order_id, "c", status, bought, None, None, delivered


def make_item(order_id, seller_id, price, product="p"):
    return order_id, 1, product, seller_id, MARCH, price, 1


def make_review(order_id, score, answered_at=None, review_id="r"):
    return review_id, order_id, score, None, None, None, answered_at


def test_delivery_time_counts_calendar_days(spark):
    orders = [
        order("overnight", bought="2018-03-05 23:59", delivered="2018-03-06 00:01"),
        order("same day", bought="2018-03-05 00:01", delivered="2018-03-05 23:59"),
        order("too early", delivered="2018-03-03"),
        order("pending"),
    ]
    expected = [("overnight", 1), ("same day", 0), ("too early", -2), ("pending", None)]
    assert_rows(
        make_tables(spark, raw_orders=orders)["stg_orders"],
        "order_id, delivery_days",
        expected,
    )


def test_dim_date_covers_every_day_and_starts_weeks_on_monday(spark):
    days = sorted(make_tables(spark)["dim_date"].collect())
    assert len(days) == 1461
    assert days[0] == (
        date(2016, 1, 1),
        2016,
        1,
        "2016-01",
        date(2016, 1, 1),
        date(2015, 12, 28),
        "Friday",
        False,
    )
    assert [day.is_weekend for day in days[:4]] == [False, True, True, False]


def test_category_falls_back_from_english_to_original_to_unknown(spark):
    products = [
        ("translated", "casa"),
        ("other case", "Casa"),
        ("nameless", "lar"),
        ("empty", ""),
        ("none", None),
    ]
    tables = make_tables(
        spark,
        raw_products=products,
        raw_category_translation=[("casa", "home"), ("lar", None)],
    )
    expected = [
        ("translated", "home"),
        ("other case", "Casa"),
        ("nameless", "lar"),
        ("empty", ""),
        ("none", "unknown"),
    ]
    assert_rows(tables["dim_product"], "product_id, product_category", expected)


def test_dim_merchant_aggregates_all_items_even_without_matching_orders(spark):
    items = [
        make_item("o1", "tied", 5, "b"),
        make_item("o1", "tied", 5, "a"),
        make_item("o2", "tied", 99, "stray"),
        make_item("o1", "loss", -1, "b"),
        make_item(None, "loss", None, "a"),
    ]
    sellers = [("tied",), ("loss",), ("idle",)]
    tables = make_tables(
        spark,
        raw_order_items=items,
        raw_products=[("a", "a"), ("b", "b")],
        raw_sellers=sellers,
    )
    expected = [
        ("tied", "a", 2, 109),
        ("loss", "b", 1, -1),
        ("idle", "unknown", None, None),
    ]
    assert_rows(
        tables["dim_merchant"],
        "merchant_id, primary_category, lifetime_orders, lifetime_gmv",
        expected,
    )


def test_review_join_does_not_duplicate_or_drop_fact_rows(spark):
    tables = make_tables(
        spark,
        raw_orders=[order("rated"), order("copied"), order("copied")],
        raw_order_items=[
            make_item("rated", "s", 1),
            make_item("rated", "s", 2),
            make_item("copied", "s", 3),
            make_item("lost", "s", 4),
        ],
        raw_order_reviews=[
            make_review("rated", 5),
            make_review("rated", 1, MARCH, "r2"),
            make_review("rated", 3, MARCH, "r1"),
        ],
    )
    expected = [
        ("rated-1", 1, 2),
        ("rated-1", 1, 3),
        ("copied-1", None, 4),
        ("copied-1", None, 4),
    ]
    assert_rows(
        tables["fct_orders"], "order_item_key, review_score, total_charge", expected
    )


def test_peer_benchmarks_compare_merchants_to_monthly_category_median(spark):
    tables = make_tables(
        spark,
        raw_sellers=[("a",), ("b",), ("c",)],
        raw_products=[("p", "toys")],
        raw_orders=[
            order("o1"),
            order("o2"),
            order("o3", "shipped"),
            order("o4", bought=None),
        ],
        raw_order_items=[
            *(
                make_item("o1", seller_id, price)
                for seller_id, price in [
                    ("a", 10),
                    ("b", 30),
                    ("c", None),
                    ("stranger", 999),
                ]
            ),
            make_item("o2", "b", 20),
            make_item("o3", "a", 999),
            make_item("o4", "a", 0),
        ],
    )
    assert_rows(
        tables["mart_peer_benchmarks"],
        "merchant_id, month(month_start), category_peer_count, category_median_gmv, "
        "gmv_vs_median_pct, aov_vs_median_pct",
        [
            ("a", 3, 3, 30.0, -2 / 3, 10 / 17.5 - 1),
            ("b", 3, 3, 30.0, 2 / 3, 25 / 17.5 - 1),
            ("c", 3, 3, 30.0, None, None),
            ("a", None, 1, 0.0, None, None),
        ],
    )


def test_payment_mix_excludes_only_canceled_and_null_status_orders(spark):
    statuses = ["delivered", "unavailable", "canceled", None]
    tables = make_tables(
        spark,
        raw_orders=[
            *(order(str(status), status) for status in statuses),
            order("refunded", bought="2018-04-01"),
        ],
        raw_order_payments=[
            *((str(status), 1, "boleto", 1, 10) for status in statuses),
            ("delivered", 2, "voucher", 0, 60),
            ("refunded", 1, "boleto", 2, 5),
            ("refunded", 2, "voucher", None, -5),
        ],
    )
    assert_rows(
        tables["mart_payment_mix"],
        "month(month_start), payment_type, payment_count, avg_installments, share_of_monthly_volume",
        [
            (3, "boleto", 2, 1.0, 0.25),
            (3, "voucher", 1, 0.0, 0.75),
            (4, "boleto", 1, 2.0, None),
            (4, "voucher", 1, None, None),
        ],
    )


def test_weekly_sales_exclude_partial_weeks(spark):
    timestamps = [
        "2017-01-01 23:59:59",
        "2017-01-02 00:00:00",
        "2018-08-19 23:59:59",
        "2018-08-20 00:00:00",
    ]
    tables = make_tables(
        spark,
        raw_products=[("p", "toys")],
        raw_orders=[order(timestamp, bought=timestamp) for timestamp in timestamps],
        raw_order_items=[
            make_item(timestamp, "s", price)
            for timestamp in timestamps
            for price in (1, 2)
        ],
    )
    expected = [(date(2017, 1, 2), "toys", 3, 1), (date(2018, 8, 13), "toys", 3, 1)]
    assert_rows(
        tables["mart_weekly_category_sales"],
        "week_start, product_category, total_sales, orders",
        expected,
    )


def test_jobs_publish_views_and_tables_for_downstream_jobs(
    own_session, warehouse, awkward_dir
):
    sellers_df = jobs.stg_sellers(own_session, awkward_dir)
    assert own_session.table("stg_sellers").count() == sellers_df.count() == 13
    jobs.dim_product(own_session, awkward_dir, warehouse.root.path)
    assert warehouse.tables == ["dim_product"]
    stored_files = warehouse.read("dim_product").inputFiles()
    assert (
        open_tables(own_session, warehouse.root.path)["dim_product"].inputFiles()
        == stored_files
    )
