"""Staging models: raw tables with business column names. Bad data is left as is so the data tests can detect it.

Columns are defined as SQL expressions so that DataFrames and the warehouse's persisted views share one definition.
"""

from pyspark.sql import DataFrame

from stallwise.functions.numbers import MONEY
from stallwise.functions.text import capitalise_words_sql
from stallwise.operators.groups import latest_per_key
from stallwise.sources.schemas import SOURCE_TABLES

_REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
)
# Break ties on every non-key output column so that deduplication is deterministic regardless of row order.
_REVIEW_SORT_COLUMNS = (
    "review_answer_timestamp",
    "review_id",
    "review_score",
    "review_creation_date",
)

# SQL expressions that replace each listed raw column. Other columns pass through unchanged.
_COLUMN_TRANSFORMS = {
    "order_purchase_timestamp": [
        "order_purchase_timestamp",
        "date(order_purchase_timestamp) AS order_purchase_date",
    ],
    "order_estimated_delivery_date": [
        "order_estimated_delivery_date",
        "datediff(date(order_delivered_customer_date), date(order_purchase_timestamp)) AS delivery_days",
    ],
    "price": [f"CAST(price AS {MONEY}) AS item_price"],
    "freight_value": [f"CAST(freight_value AS {MONEY}) AS freight_value"],
    "payment_value": [f"CAST(payment_value AS {MONEY}) AS payment_value"],
    "product_name_lenght": ["product_name_lenght AS product_name_length"],
    "product_description_lenght": [
        "product_description_lenght AS product_description_length"
    ],
    "seller_city": [f"{capitalise_words_sql('seller_city')} AS seller_city"],
    "customer_city": [f"{capitalise_words_sql('customer_city')} AS customer_city"],
}


def orders(raw: DataFrame) -> DataFrame:
    """Stage orders, adding the purchase date and the calendar days from purchase to delivery."""
    return raw.selectExpr(*_columns("orders"))


def order_items(raw: DataFrame) -> DataFrame:
    """Stage order items, casting amounts to decimal and renaming ``price`` to ``item_price``."""
    return raw.selectExpr(*_columns("order_items"))


def order_payments(raw: DataFrame) -> DataFrame:
    """Stage payments, casting amounts to decimal."""
    return raw.selectExpr(*_columns("order_payments"))


def order_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicate reviews to the most recently answered one per order, dropping the text columns."""
    return latest_per_key(
        raw.select(*_REVIEW_COLUMNS), ["order_id"], _REVIEW_SORT_COLUMNS
    )


def products(raw: DataFrame) -> DataFrame:
    """Stage products, correcting the two misspelt column names."""
    return raw.selectExpr(*_columns("products"))


def sellers(raw: DataFrame) -> DataFrame:
    """Stage sellers, capitalising city names."""
    return raw.selectExpr(*_columns("sellers"))


def customers(raw: DataFrame) -> DataFrame:
    """Stage customers, capitalising city names."""
    return raw.selectExpr(*_columns("customers"))


def category_translation(raw: DataFrame) -> DataFrame:
    """Stage the lookup table of English category names."""
    return raw.selectExpr(*_columns("category_translation"))


def view_sql(model: str) -> str:
    """Return the SQL query that defines a staging model over its raw table."""
    table = model.removeprefix("stg_")
    if table != "order_reviews":
        return f"SELECT {', '.join(_columns(table))} FROM raw_{table}"
    row_num = f"row_number() OVER (PARTITION BY order_id ORDER BY {', '.join(f'{name} DESC' for name in _REVIEW_SORT_COLUMNS)})"
    return f"SELECT {', '.join(_REVIEW_COLUMNS)} FROM (SELECT *, {row_num} AS place FROM raw_{table}) WHERE place = 1"


def _columns(table: str) -> list[str]:
    return [
        expr
        for column in SOURCE_TABLES[table]
        for expr in _COLUMN_TRANSFORMS.get(column, [column])
    ]
