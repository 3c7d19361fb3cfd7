"""Data quality checks that the warehouse models must pass."""

from stallwise.operators.checks import (
    Check,
    accepted_values,
    not_null,
    relationship,
    unique,
    unique_together,
)
from stallwise.sources.schemas import ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES

# Primary key of each model: must be unique and non-null.
UNIQUE_KEYS = {
    "stg_orders": "order_id",
    "stg_order_reviews": "order_id",
    "stg_products": "product_id",
    "stg_sellers": "seller_id",
    "stg_customers": "customer_id",
    "dim_date": "date_day",
    "dim_product": "product_id",
    "dim_merchant": "merchant_id",
    "fct_orders": "order_item_key",
    "fct_payments": "payment_key",
}

# Other columns that must be non-null.
NOT_NULL_COLUMNS = {
    "stg_order_items": ("order_id", "item_price"),
    "stg_order_payments": ("order_id",),
    "fct_orders": ("merchant_id",),
    "fct_payments": ("payment_value",),
    "mart_peer_benchmarks": ("merchant_id", "month_start", "gmv"),
    "mart_payment_mix": ("payment_type",),
    "mart_weekly_category_sales": ("week_start", "product_category"),
}

SUITE: tuple[Check, ...] = (
    *(
        make_check(model, column)
        for model, column in UNIQUE_KEYS.items()
        for make_check in (unique, not_null)
    ),
    *(
        not_null(model, column)
        for model, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    unique_together("stg_order_items", "order_id", "order_item_id"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    accepted_values("stg_order_payments", "payment_type", PAYMENT_TYPES),
    accepted_values("stg_order_reviews", "review_score", REVIEW_SCORES),
    relationship("stg_order_items", "order_id", parent="stg_orders"),
    relationship("fct_orders", "merchant_id", parent="dim_merchant"),
    relationship("fct_orders", "product_id", parent="dim_product"),
)


def get_checks_by_name(test_name: str) -> list[Check]:
    """Return the suite's checks with the given ``test_name``."""
    return [check for check in SUITE if check.test_name == test_name]


def get_checks_for_models(*models: str) -> list[Check]:
    """Return the suite's checks for the given models."""
    return [check for check in SUITE if check.model in models]
