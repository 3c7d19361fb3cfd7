"""Model registry: the available models, their dependencies and how each is published."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwise.models import core, marts, staging
from stallwise.models.training import TrainingWindow
from stallwise.operators.frames import empty_frame
from stallwise.operators.joins import join_broadcast_if_small
from stallwise.session import run_concurrently
from stallwise.sources.parquet import read_table
from stallwise.sources.schemas import schema_ddl
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse

LAYERS = ("staging", "core", "marts")
PEER_MART = "mart_peer_benchmarks"
WEEKLY_MART = "mart_weekly_category_sales"
_PURCHASE = "order_purchase_date"


@dataclass(frozen=True)
class Model:
    """A model definition. ``derive`` is called with the ``inputs`` tables, or with the session if there are none.

    ``amount`` is the model's monetary column, and ``by_month`` is the date column used to partition it by month.
    """

    layer: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    amount: str = "NULL"
    by_month: str | None = None

    @property
    def parents(self) -> list[str]:
        """The names of the direct upstream models, excluding raw tables."""
        return [name for name in self.inputs if name in MODELS]


MODELS = {
    "stg_orders": Model("staging", staging.orders, ("raw_orders",)),
    "stg_order_items": Model(
        "staging", staging.order_items, ("raw_order_items",), "item_price"
    ),
    "stg_order_payments": Model(
        "staging", staging.order_payments, ("raw_order_payments",), "payment_value"
    ),
    "stg_order_reviews": Model(
        "staging", staging.order_reviews, ("raw_order_reviews",)
    ),
    "stg_products": Model("staging", staging.products, ("raw_products",)),
    "stg_sellers": Model("staging", staging.sellers, ("raw_sellers",)),
    "stg_customers": Model("staging", staging.customers, ("raw_customers",)),
    "stg_category_translation": Model(
        "staging", staging.category_translation, ("raw_category_translation",)
    ),
    "dim_date": Model("core", core.calendar),
    "dim_product": Model(
        "core", core.product_dimension, ("stg_products", "stg_category_translation")
    ),
    "dim_merchant": Model(
        "core",
        core.merchant_dimension,
        ("stg_sellers", "stg_order_items", "dim_product"),
        "lifetime_gmv",
    ),
    "fct_orders": Model(
        "core",
        core.sales_fact,
        ("stg_order_items", "stg_orders", "stg_order_reviews"),
        "item_revenue",
        _PURCHASE,
    ),
    "fct_payments": Model(
        "core",
        core.payment_fact,
        ("stg_order_payments", "stg_orders"),
        "payment_value",
        _PURCHASE,
    ),
    "mart_peer_benchmarks": Model(
        "marts", marts.peer_benchmarks, ("fct_orders", "dim_merchant"), "gmv"
    ),
    "mart_payment_mix": Model(
        "marts", marts.payment_mix, ("fct_payments",), "payment_volume"
    ),
    "mart_weekly_category_sales": Model(
        "marts",
        marts.weekly_category_sales,
        ("fct_orders", "dim_product"),
        "total_sales",
    ),
}


def get_layer_models(layer: str) -> tuple[str, ...]:
    """Return the names of the models in a layer."""
    return tuple(name for name, model in MODELS.items() if model.layer == layer)


# Models in a stage depend only on earlier stages, so they can be built concurrently.
BUILD_STAGES = (
    get_layer_models("staging"),
    ("dim_date", "dim_product"),
    ("dim_merchant", "fct_orders", "fct_payments"),
    get_layer_models("marts"),
)


class Tables(dict[str, DataFrame]):
    """Input tables and models keyed by name. Missing entries are lazily read or derived on first access."""

    def __init__(self, spark: SparkSession, read_input: Callable[[str], DataFrame]):
        super().__init__()
        self.spark, self.read_input = spark, read_input
        self._stored: dict[str, Warehouse | None] = {}

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._derive(name) if name in MODELS else self.read_input(name)
        return self[name]

    def is_stored(self, name: str) -> bool:
        """Return whether a model is read from a materialised table rather than derived."""
        return name in self._stored

    def categorised_sales(self) -> DataFrame:
        """Return sales of known products with their category, reusing the sales fact if it is materialised."""
        if self.is_stored("fct_orders"):
            return join_broadcast_if_small(
                self["fct_orders"], self["dim_product"], "product_id"
            )
        return core.categorised_sales(
            self["stg_order_items"], self["stg_orders"], self["dim_product"]
        )

    def merchant_months(self) -> DataFrame:
        """Return the peer mart if it is materialised, otherwise its rows without the peer medians."""
        if self.is_stored(PEER_MART):
            return self[PEER_MART]
        return marts.merchant_months(self["fct_orders"], self["dim_merchant"])

    def use_stored(self, name: str, warehouse: Warehouse) -> None:
        """Use the model's warehouse table for later lookups instead of deriving it."""
        self[name], self._stored[name] = warehouse.read(name), warehouse

    def publish(self, name: str, warehouse: Warehouse | None = None) -> DataFrame:
        """Register a model as a temp view. Given a warehouse, a non-staging model also overwrites its table."""
        if warehouse and MODELS[name].layer != "staging":
            warehouse.publish(
                warehouse.draft(name, self._derive(name), MODELS[name].by_month)
            )
            self.use_stored(name, warehouse)
        self[name].createOrReplaceTempView(name)
        return self[name]

    def compute_once(self, layers: Collection[str]) -> "Tables":
        """Materialise the models in ``layers`` to scratch files for repeated reads, skipping any already stored."""

        def materialise_model(name: str) -> None:
            self[name], self._stored[name] = materialise(self._derive(name)), None

        for stage in BUILD_STAGES:
            pending = [
                name
                for name in stage
                if MODELS[name].layer in layers and not self.is_stored(name)
            ]
            run_concurrently(self.spark, materialise_model, pending)
        return self

    def _derive(self, name: str) -> DataFrame:
        if name == WEEKLY_MART and not self.is_stored("fct_orders"):
            return marts.compute_weekly_metrics(self.categorised_sales())
        inputs = [self[source] for source in MODELS[name].inputs] or [self.spark]
        if (
            name == WEEKLY_MART
            and (warehouse := self._stored["fct_orders"])
            and warehouse.is_monthly("fct_orders")
        ):
            inputs[0] = warehouse.read(
                "fct_orders", TrainingWindow.of(inputs[0]).months
            )
        return MODELS[name].derive(*inputs)


def open_tables(spark: SparkSession, data_dir: str, reviews: bool = True) -> Tables:
    """Open the input tables in a directory and the models derived from them.

    If the directory is a warehouse, its stored tables and models are used as is. Any other input
    is read from ``<table>.parquet``. Jobs that do not need review scores can pass ``reviews=False``
    to prune reviews from the query plan. This is safe because that join never adds or removes a sale.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.tables
    tables = Tables(
        spark,
        lambda name: (
            warehouse.read(name)
            if name in stored
            else read_table(spark, data_dir, name)
        ),
    )
    for name in MODELS.keys() & stored:
        tables.use_stored(name, warehouse)
    if not reviews:
        tables["stg_order_reviews"] = empty_frame(
            spark, schema_ddl("raw_order_reviews")
        )
    return tables
