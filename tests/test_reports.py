"""Tests for reports and reconciliations, using small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from stallwise.analytics import jobs as analytics
from stallwise.models import core
from stallwise.operators.checks import find_duplicate_keys
from stallwise.quality import jobs as quality
from stallwise.quality.quarantine import CLEAN_TABLE
from tests.compare import assert_rows, assert_same_rows
from tests.marketplace import write_data_folder

JANUARY = "2018-01-10"
FEBRUARY = "2018-02-10"
MARCH = "2018-03-10"


def order(
    order_id,
    bought=MARCH,
    status="delivered",
    customer="c",
    handed_over=None,
    delivered=None,
    promised=None,
):
    return order_id, customer, status, bought, None, handed_over, delivered, promised


def make_item(
    order_id, seller, price, order_item_id=1, product="p", deadline=None, freight=0
):
    return order_id, order_item_id, product, seller, deadline, price, freight


@pytest.fixture
def market(tmp_path):
    """Return a function that writes a data directory, by default with one product and sellers a, b and c."""

    def write_tables(orders, items=(), **overrides):
        defaults = {
            "raw_products": [("p", "toys")],
            "raw_sellers": [("a",), ("b",), ("c",)],
        }
        return write_data_folder(
            tmp_path,
            defaults | {"raw_orders": orders, "raw_order_items": items} | overrides,
        )

    return write_tables


def test_punctuality_compares_merchant_with_pooled_peer_late_rate(spark, market):
    orders = [
        order(
            "late",
            handed_over="2018-03-12 00:00:01",
            delivered="2018-03-20 23:00",
            promised="2018-03-20",
        ),
        order(
            "slow",
            handed_over="2018-03-12",
            delivered="2018-03-21",
            promised="2018-03-20 23:00",
        ),
        order("untimed"),
    ]
    sales = [
        ("late", "a", "2018-03-12"),
        ("late", "a", "2018-03-30"),
        ("slow", "a", "2018-03-12"),
        ("slow", "b", MARCH),
    ]
    items = [
        make_item(order_id, seller, 1, deadline=deadline)
        for order_id, seller, deadline in [*sales, ("untimed", "c", MARCH)]
    ]
    columns = "merchant_id, orders, late_handover_rate, others_late_handover_rate, late_delivery_rate"
    expected = [
        ("a", 2, 0.5, 1.0, 0.5),
        ("b", 1, 1.0, 0.5, 1.0),
        ("c", 1, None, 2 / 3, None),
    ]
    assert_rows(
        analytics.merchant_punctuality_vs_peers(spark, market(orders, items)),
        columns,
        expected,
    )


def test_peer_group_is_flagged_when_small_or_one_merchant_share_exceeds_half(
    spark, market
):
    prices = {
        JANUARY: [40, 10, 10, 10, 10],
        FEBRUARY: [60, 10, 10, 10, 10],
        MARCH: [10, 10, 10, 10, -5],
    }
    items = [
        make_item(day, seller, price)
        for day in prices
        for seller, price in zip("abcde", prices[day])
    ]
    data_dir = market(
        [order(day, day) for day in prices], items, raw_sellers=list(zip("abcde"))
    )
    columns = "month(month_start), selling_merchants, largest_share, effective_merchants, is_revealing"
    expected = [
        (1, 5, 0.5, 3.2, False),
        (2, 5, 0.6, 2.5, True),
        (3, 4, 0.25, 4.0, True),
    ]
    assert_rows(analytics.peer_group_concentration(spark, data_dir), columns, expected)


def test_cohort_retention_includes_months_without_sales(spark, market):
    orders = [
        order("first", JANUARY),
        order("second", MARCH),
        order("last", "2018-04-30"),
    ]
    items = [
        make_item("first", "a", 1),
        make_item("first", "b", 2),
        make_item("last", "a", 4),
        make_item("second", "c", 8),
    ]
    january = date(2018, 1, 1)
    march = date(2018, 3, 1)
    expected = [
        (january, 0, 2, 2, 3, 1.0),
        (january, 1, 2, 0, 0, 0.0),
        (january, 2, 2, 0, 0, 0.0),
    ]
    expected += [
        (january, 3, 2, 1, 4, 0.5),
        (march, 0, 1, 1, 8, 1.0),
        (march, 1, 1, 0, 0, 0.0),
    ]
    assert_same_rows(
        analytics.merchant_cohort_retention(spark, market(orders, items)).collect(),
        expected,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_approval_times_ignore_dst_transition(own_session, market, zone):
    own_session.conf.set("spark.sql.session.timeZone", zone)
    intervals = {
        "gap": ("2017-10-15 00:30", "2017-10-15 01:00"),
        "across": ("2017-10-14 23:00", "2017-10-16 01:30"),
    }
    orders = [
        (order_id, "c", "canceled", *times) for order_id, times in intervals.items()
    ] + [order("pending", "2017-10-02")]
    payments = [
        ("gap", 1, "boleto"),
        ("gap", 2, "boleto"),
        ("across", 1, "boleto"),
        ("pending", 1, "boleto"),
    ]
    result_df = analytics.payment_approval_times(
        own_session, market(orders, raw_order_payments=payments)
    )
    assert_same_rows(
        result_df.collect(), [(date(2017, 10, 1), "boleto", 3, 2, 13.5, 23.9)]
    )


def test_report_card_categorises_every_merchant_and_omits_bounds_for_one_week_of_data(
    spark, market
):
    orders = [order("early", "2016-10-03"), order("new", "2018-08-14")]
    report_df = analytics.merchant_report_card(
        spark, market(orders, [make_item("early", "a", 5), make_item("new", "b", 7)])
    )
    expected = [
        ("a", "toys", 5, None, None),
        ("b", "toys", None, 28.0, None),
        ("c", "unknown", None, None, None),
    ]
    assert_rows(
        report_df,
        "merchant_id, primary_category, gmv, expected_sales, upper_bound",
        expected,
    )


def test_payments_are_allocated_to_merchants_pro_rata_by_price(spark, market):
    items = [
        make_item("o", "a", 30),
        make_item("o", "b", 10),
        make_item("o", "c", -5),
        make_item("void", "a", 9),
    ]
    payments = [
        ("o", 1, "voucher", 1, 4),
        ("o", 2, "voucher", 1, 8),
        ("o", 3, "boleto", 1, 36),
    ]
    payments += [("void", 1, "boleto", 1, 9)]
    data_dir = market(
        [order("o"), order("void", status="canceled")],
        items,
        raw_order_payments=payments,
    )
    expected = [("a", "voucher", 1, 9.0, 0.25), ("a", "boleto", 1, 27.0, 0.75)]
    expected += [("b", "voucher", 1, 3.0, 0.25), ("b", "boleto", 1, 9.0, 0.75)]
    assert_same_rows(
        analytics.merchant_payment_mix(spark, data_dir).collect(), expected
    )


def test_customer_lifetime_aggregates_delivered_orders_per_unique_customer(
    spark, market
):
    orders = [
        order("1", JANUARY, customer="x"),
        order("2", customer="y"),
        order("3", customer="z"),
    ]
    orders += [
        order("4", status="shipped", customer="z"),
        order("5", customer="nobody"),
    ]
    items = [
        make_item("1", "a", 1),
        make_item("1", "b", 2),
        make_item("2", "a", 4),
        *(make_item(order_id, "a", 8) for order_id in "345"),
    ]
    data_dir = market(
        orders,
        items,
        raw_customers=[("x", "twice"), ("y", "twice"), ("z", "once"), ("nobody", None)],
    )
    january = date(2018, 1, 10)
    march = date(2018, 3, 10)
    expected = [
        ("twice", 2, 2, 7, january, march, True),
        ("once", 1, 1, 8, march, march, False),
    ]
    assert_same_rows(analytics.customer_lifetime(spark, data_dir).collect(), expected)


def test_order_totals_sum_items_and_ignore_null_amounts(spark, market):
    items = [
        make_item("o", "a", 10, freight=1),
        make_item("o", "a", None, freight=2),
        make_item("o", "b", 5, freight=4),
    ]
    totals_df = analytics.order_totals(
        spark, market([order("o", status="canceled"), order("bare")], items)
    )
    columns = "order_id, item_count, merchant_count, item_revenue, freight_value, total_charge"
    assert_rows(totals_df, columns, [("o", 3, 2, 15, 7, 20)])


def test_deliveries_are_grouped_into_250_km_bands(spark, market):
    # One degree along the equator is 111 km.
    locations = [
        ("0", 0.0, 0.0),
        ("near", 0.0, 2.0),
        ("far", 0.0, 5.0),
        ("far", 0.0, 4.9),
        ("far", 0.0, 170.0),
    ]
    delivery_dates = {"near": "2018-03-12", "far": "2018-03-19", "x": "2018-03-11"}
    orders = [
        order(key, customer=key, delivered=day) for key, day in delivery_dates.items()
    ]
    items = [
        make_item("near", "a", 1, freight=2),
        make_item("near", "a", 1, freight=4),
        make_item("far", "a", 1),
        make_item("x", "a", 1),
    ]
    customers = [(key, "u", key) for key in ("near", "far", "x")]
    data_dir = market(
        orders,
        items,
        raw_sellers=[("a", "0")],
        raw_customers=customers,
        raw_geolocation=locations,
    )
    columns = "band_start_km, item_count, orders, avg_delivery_days, avg_freight_value"
    expected = [(0, 2, 1, 2.0, 3.0), (500, 1, 1, 9.0, 0.0), (None, 1, 1, 1.0, 0.0)]
    assert_rows(analytics.delivery_by_distance(spark, data_dir), columns, expected)


def test_payment_reconciliation_reports_only_mismatched_orders(spark, market):
    payments = {"even": 11, "over": 12, "under": 10, "empty": 3, "stray": 1}
    orders = [
        order(order_id)
        for order_id in ("even", "over", "over", "under", "empty", "unpaid")
    ]
    items = [
        make_item(order_id, "a", 10, freight=1)
        for order_id in ("even", "over", "under", "unpaid")
    ]
    data_dir = market(
        orders,
        items,
        raw_order_payments=[
            (order_id, 1, "boleto", 1, amount) for order_id, amount in payments.items()
        ],
    )
    expected = [("over", 1, "overpaid"), ("under", -1, "underpaid")]
    expected += [("empty", 3, "no_items"), ("unpaid", -11, "no_payments")]
    assert_rows(
        quality.reconcile_order_payments(spark, data_dir),
        "order_id, difference, finding",
        expected,
    )


def test_all_revenue_is_accounted_for_in_each_mart(spark, market):
    orders = [order("o"), order("old", "2016-10-01"), order("open", status=None)]
    items = [
        make_item("o", "a", 1),
        make_item("o", "stranger", 2),
        make_item("o", "a", 4, product="x"),
        make_item("old", "a", 8),
    ]
    result_df = quality.reconcile_mart_revenue(
        spark, market(orders, [*items, make_item("open", "a", 16)])
    )
    expected_peer = [("included", 13), ("unknown_merchant", 2), ("not_delivered", 16)]
    expected_weekly = [
        ("included", 3),
        ("unknown_product", 4),
        ("outside_window", 8),
        ("not_delivered", 16),
    ]
    assert_rows(
        result_df.filter("mart = 'mart_peer_benchmarks'"),
        "outcome, revenue",
        expected_peer,
    )
    assert_rows(
        result_df.filter("mart = 'mart_weekly_category_sales'"),
        "outcome, revenue",
        expected_weekly,
    )


def test_quarantine_deduplicates_valid_items_and_reports_first_rejection_reason(
    spark, warehouse, market
):
    items = [
        make_item("o", "a", 1),
        make_item("o", "a", 1),
        make_item("o", "a", 2, 2),
        make_item("o", "a", 3, 2),
        make_item("o", "a", 4, None),
    ]
    items += [
        make_item("x", "x", None, 3),
        make_item("x", "x", 5, 4),
        make_item("o", None, 6, 5),
        make_item("o", "a", 7, 6, "x"),
    ]
    data_dir = market([order("o")], [*items, make_item("o", "a", 8, 7, None)])
    rejected_df = quality.quality_item_quarantine(spark, data_dir, warehouse.root.path)
    reasons = ["conflicting_key"] * 2 + [
        "null_key",
        "null_price",
        "unknown_order",
        "unknown_seller",
        "unknown_product",
    ]
    assert_rows(rejected_df, "price, reason", zip([2, 3, 4, None, 5, 6, 7], reasons))
    clean_df = warehouse.read(CLEAN_TABLE)
    assert_rows(clean_df, "order_item_id, price", [(1, 1), (7, 8)])
    assert find_duplicate_keys(clean_df, "order_id", "order_item_id").isEmpty()


def test_quality_suite_detects_review_join_fanout(spark, market, monkeypatch):
    data_dir = market(
        [order("o")], [make_item("o", "a", 1)], raw_order_reviews=[("r", "o", 5)]
    )
    assert quality.quality_suite(spark, data_dir).filter("NOT passed").isEmpty()
    monkeypatch.setattr(
        core,
        "review_scores",
        lambda df: df.union(df).select("order_id", "review_score"),
    )
    failed_df = quality.quality_suite(spark, data_dir).filter("NOT passed")
    assert_rows(failed_df, "model, test_name", [("fct_orders", "unique")])
    assert_rows(
        quality.quality_unique_keys(spark, data_dir),
        "key_value, row_count",
        [("o-1", 2)],
    )
