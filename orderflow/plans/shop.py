"""The shop's model graph over one folder of raw tables.

``Shop`` wires the staging models, the fact tables and their detail frames
together lazily. Nothing runs until a caller acts on a returned DataFrame, so
Catalyst sees (and prunes) the whole chain from Parquet scan to result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import facts, staging
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table


class Shop:
    """Staging models and fact tables derived from ``raw_*`` and ``products`` tables."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None, *, raw_orders: DataFrame | None = None,
                 raw_customer: DataFrame | None = None, products: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._overrides = {"raw_orders": raw_orders, "raw_customer": raw_customer, "products": products}

    def table(self, name: str) -> DataFrame:
        given = self._overrides.get(name)
        return given if given is not None else read_table(self.spark, self.base_dir, name)

    @property
    def raw_orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def raw_customer(self) -> DataFrame:
        return self.table("raw_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    def with_orders(self, raw_orders: DataFrame) -> Shop:
        """The same shop with another raw orders table (for example an earlier snapshot)."""
        return Shop(self.spark, self.base_dir, raw_orders=raw_orders,
                    raw_customer=self._overrides["raw_customer"], products=self._overrides["products"])

    def typed_once(self) -> Shop:
        """The same shop with its orders typed and written now, for jobs that read them several times."""
        checkpoint_root(self.spark)
        shop = Shop(self.spark, self.base_dir, **self._overrides)
        shop.stg_orders = self.stg_orders.checkpoint()
        return shop

    # Staging models.
    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.raw_customer)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.products)

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return staging.stg_order_lines(self.stg_orders, self.stg_products)

    # Key refusal.
    @cached_property
    def customers(self) -> facts.Refusal:
        return facts.accepted_customers(self.stg_customer)

    @cached_property
    def orders(self) -> facts.Refusal:
        return facts.accepted_orders(self.stg_orders)

    # Facts and their detail frames.
    @cached_property
    def fact_customer(self) -> DataFrame:
        return facts.fact_customer(self.customers.accepted)

    @cached_property
    def line_detail(self) -> DataFrame:
        return facts.order_line_detail(self.orders.accepted)

    @cached_property
    def fact_order_line(self) -> DataFrame:
        return self.line_detail.select(*facts.FACT_ORDER_LINE_COLUMNS)

    @cached_property
    def order_detail(self) -> DataFrame:
        return facts.orders_detail(self.orders.accepted, self.customers.accepted)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.order_detail.select(*facts.FACT_ORDERS_COLUMNS)
