"""Build customer and order documents from sign-up forms and basket picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.parts import flatten_address, split_address, split_name

CUSTOMER_DOCUMENT_FIELDS = (
    "id", "created_time", "full_name", "salulation", "first_name", "last_name", "full_address",
    "street_number", "street_name", "city", "postcode", "state",
)
ORDER_DOCUMENT_FIELDS = ("created_at", "id", "customer_id", "order_products", "order_quantity")


def split_names(signups: DataFrame) -> DataFrame:
    """Title, first and last name of each sign-up's full name."""
    parts = split_name(F.col("full_name"))
    return signups.select("signup_id", "full_name", *[parts[k].alias(k) for k in ("salulation", "first_name", "last_name")])


def split_addresses(signups: DataFrame) -> DataFrame:
    """Street number, street name, city, postcode and state of each sign-up's address."""
    flat = signups.select("signup_id", flatten_address(F.col("full_address")).alias("full_address"))
    parts = split_address(F.col("full_address"))
    return flat.select("signup_id", "full_address", *[v.alias(k) for k, v in parts.items()])


def run_stamp() -> F.Column:
    """The run's start as local time text; one value for the whole query."""
    return F.date_format(F.localtimestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def customer_documents(signups: DataFrame) -> DataFrame:
    """Customer documents with split name and address, a new random id and the run's time."""
    a = signups.select("signup_id", "full_name", flatten_address(F.col("full_address")).alias("full_address"))
    names = split_name(F.col("full_name"))
    addr = split_address(F.col("full_address"))
    return a.select(
        "signup_id",
        F.expr("uuid()").alias("id"),
        run_stamp().alias("created_time"),
        "full_name",
        names["salulation"].alias("salulation"),
        names["first_name"].alias("first_name"),
        names["last_name"].alias("last_name"),
        "full_address",
        *[addr[k].alias(k) for k in ("street_number", "street_name", "city", "postcode", "state")],
    )


def pack_baskets(cart_picks: DataFrame) -> DataFrame:
    """Price and quantity maps per order reference; a later pick of a product overwrites earlier ones.

    Picks are first reduced to the winning pick per (order, product) with map-side
    combining, so the per-order step sees at most one entry per product.
    """
    latest = cart_picks.groupBy("order_ref", "product_name").agg(
        F.max_by(
            F.struct("unit_price", "quantity"),
            F.struct("seq", "picked_at", "unit_price", "quantity"),
        ).alias("pick"),
        F.max("customer_id").alias("customer_id"),
    )
    named = F.col("product_name").isNotNull()
    per_order = latest.groupBy("order_ref").agg(
        F.max("customer_id").alias("customer_id"),
        F.collect_list(F.when(named, F.struct("product_name", F.col("pick.unit_price")))).alias("_p"),
        F.collect_list(F.when(named, F.struct("product_name", F.col("pick.quantity")))).alias("_q"),
    )
    products = F.map_from_entries(F.array_sort("_p")).cast("map<string,double>")
    quantities = F.map_from_entries(F.array_sort("_q")).cast("map<string,int>")
    return per_order.select(
        "order_ref", "customer_id",
        products.alias("order_products"),
        quantities.alias("order_quantity"),
        F.size("_p").alias("n_products"),
    )


def order_documents(baskets: DataFrame) -> DataFrame:
    """Order documents from packed baskets with a new random id and the run's time."""
    return baskets.select(
        "order_ref",
        F.expr("uuid()").alias("id"),
        run_stamp().alias("created_at"),
        "customer_id", "order_products", "order_quantity",
    )
