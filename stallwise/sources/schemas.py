"""Explicit schemas for the marketplace tables. Schema inference would drop the leading zeros of zip code prefixes."""

from stallwise.functions.numbers import MONEY

TEXT = "string"
WHOLE = "bigint"
REAL = "double"
TIME = "timestamp_ntz"

# The nine tables of an export, in load order. Columns are in file order and keep the
# source system's names, including misspellings.
SOURCE_TABLES: dict[str, dict[str, str]] = {
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": WHOLE,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "order_payments": {
        "order_id": TEXT,
        "payment_sequential": WHOLE,
        "payment_type": TEXT,
        "payment_installments": WHOLE,
        "payment_value": MONEY,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": WHOLE,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": WHOLE,
        "product_description_lenght": WHOLE,
        "product_photos_qty": WHOLE,
        "product_weight_g": WHOLE,
        "product_length_cm": WHOLE,
        "product_height_cm": WHOLE,
        "product_width_cm": WHOLE,
    },
    "sellers": {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": REAL,
        "geolocation_lng": REAL,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
}

RAW_TABLES = {f"raw_{table}": columns for table, columns in SOURCE_TABLES.items()}

# All tables a data directory can contain: the raw tables, the order change feed, the export archive, and the
# weekly sales history of older marketplaces with their holidays.
INPUT_TABLES = {
    **RAW_TABLES,
    "raw_order_updates": {
        "update_id": WHOLE,
        "changed_at": TIME,
        "received_at": TIME,
        **SOURCE_TABLES["orders"],
    },
    "export_records": {
        "record_id": WHOLE,
        "export_date": "date",
        "source_table": TEXT,
        "file_name": TEXT,
        "record_no": WHOLE,
        "record_text": TEXT,
    },
    "sales_history": {
        "market_id": WHOLE,
        "product_category": TEXT,
        "week_start": "date",
        "total_sales": MONEY,
    },
    "holidays": {"holiday_date": "date", "holiday_name": TEXT},
}

# Accepted values for categorical columns, as defined by the source system.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)


def schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_TABLES[table].items()
    )
