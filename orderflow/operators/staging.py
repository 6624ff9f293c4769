"""Staging models: clean and type the raw text tables.

Each model is a pure ``DataFrame -> DataFrame`` function of native expressions,
so a chain of them compiles into one scan-filter-project pipeline. Casts are
strict: text that cannot be typed fails the job instead of turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.json import PRICE_TYPE, QUANTITY_TYPE, strict_cast, strict_timestamp_ntz, with_baskets
from orderflow.functions.text import trim_spaces

STG_CUSTOMER_COLUMNS = (
    "customer_id", "created_at", "full_name", "salutation", "first_name", "last_name",
    "street_number", "street_name", "city", "postcode", "state", "full_address",
)
STG_ORDER_LINE_COLUMNS = (
    "order_id", "created_at", "customer_id", "product_id", "product_name",
    "unit_price", "quantity", "line_total",
)


def keeps_customer(raw: DataFrame) -> Column:
    """Rows the customer model keeps: an id, and a state that is null or at most 2 characters untrimmed."""
    return raw["id"].isNotNull() & (raw["state"].isNull() | (F.length(raw["state"]) <= 2))


def stg_customer(raw_customer: DataFrame) -> DataFrame:
    """Clean customers: drop rows without id or with an over-long state, trim text, type the time."""
    r = raw_customer
    return r.where(keeps_customer(r)).select(
        r["id"].alias("customer_id"),
        strict_timestamp_ntz(r["created_time"], "created_time").alias("created_at"),
        trim_spaces(r["full_name"]).alias("full_name"),
        trim_spaces(r["salulation"]).alias("salutation"),
        trim_spaces(r["first_name"]).alias("first_name"),
        trim_spaces(r["last_name"]).alias("last_name"),
        r["street_number"].alias("street_number"),
        trim_spaces(r["street_name"]).alias("street_name"),
        trim_spaces(r["city"]).alias("city"),
        trim_spaces(r["postcode"]).alias("postcode"),
        F.upper(trim_spaces(r["state"])).alias("state"),
        trim_spaces(r["full_address"]).alias("full_address"),
    )


def stg_customer_rejects(raw_customer: DataFrame) -> DataFrame:
    """Raw customer rows the clean model drops, with the reason."""
    r = raw_customer
    reason = F.when(r["id"].isNull(), F.lit("null_id")).otherwise(F.lit("state_too_long"))
    return r.where(~F.coalesce(keeps_customer(r), F.lit(False))).select(
        "id", "state", "full_name", reason.alias("reason")
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed orders with an id: timestamp order time, baskets as maps of exact decimals."""
    return typed_orders(raw_orders.where(F.col("id").isNotNull()))


def typed_orders(raw_orders: DataFrame, *keep: str) -> DataFrame:
    """Every raw order row typed as in the orders model, rows without an id too, with the columns ``keep``."""
    r = raw_orders
    return with_baskets(
        r,
        [
            ("order_products", "order_products", PRICE_TYPE, "price"),
            ("order_quantity", "order_quantity", QUANTITY_TYPE, "quantity"),
        ],
        [
            r["id"].alias("order_id"),
            strict_timestamp_ntz(r["created_date"], "created_date").alias("created_at"),
            r["customer_id"],
            *[r[c] for c in keep],
        ],
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Typed catalogue: integer ids, two-decimal prices, trimmed names and categories."""
    p = products
    return p.select(
        strict_cast(p["product_id"], "int", "product_id").alias("product_id"),
        trim_spaces(p["product_name"]).alias("product_name"),
        strict_cast(p["price"], PRICE_TYPE, "price").alias("price"),
        trim_spaces(p["category"]).alias("category"),
    )


def matched_basket(order_products: Column, order_quantity: Column) -> Column:
    """Price-map entries whose key is also in the quantity map (case-sensitive)."""
    return F.map_filter(order_products, lambda k, v: F.map_contains_key(order_quantity, k))


def to_quantity(q: Column) -> Column:
    """Rounded decimal quantity as int; a quantity beyond int range fails the job."""
    return F.coalesce(q.try_cast("int"), F.raise_error(F.concat(F.lit("quantity out of range: "), q.cast("string"))).cast("int"))


def explode_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """One row per product present in both baskets of each typed order row.

    The pairing happens inside the row (a map lookup), so it needs no shuffle.
    Columns: ``keep`` + product_name, unit_price, quantity, line_total.
    """
    o = orders
    exploded = o.select(
        *keep,
        F.explode(matched_basket(o["order_products"], o["order_quantity"])).alias("product_name", "unit_price"),
        o["order_quantity"].alias("_q"),
    )
    quantity = to_quantity(F.col("_q")[F.col("product_name")])
    return exploded.select(
        *keep, "product_name", "unit_price", quantity.alias("quantity")
    ).withColumn("line_total", F.col("unit_price") * F.col("quantity"))


def basket_cost(order_products: Column, order_quantity: Column) -> Column:
    """Exact sum of unit_price * quantity over an order's lines; null when it has none."""
    lines = F.map_entries(matched_basket(order_products, order_quantity))
    total = F.aggregate(
        lines,
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, e: acc + e["value"] * to_quantity(order_quantity[e["key"]]),
    )
    return F.when(F.size(lines) > 0, total)


def basket_units(order_products: Column, order_quantity: Column) -> Column:
    """Units over all lines of an order; 0 when it has none."""
    products = F.map_keys(matched_basket(order_products, order_quantity))
    return F.aggregate(products, F.lit(0).cast("bigint"), lambda units, p: units + to_quantity(order_quantity[p]))


def stg_order_lines(stg_orders_df: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    """Priced order lines with the catalogue's product id where the trimmed name matches.

    The catalogue join is an equi-join on the name; Spark broadcasts the catalogue
    when its measured size is under the broadcast threshold and otherwise shuffles.
    A name listed k times in the catalogue gives k lines.
    """
    lines = explode_lines(stg_orders_df, "order_id", "created_at", "customer_id")
    catalogue = stg_products_df.select("product_name", "product_id")
    joined = lines.join(catalogue, on="product_name", how="left")
    return joined.select(*STG_ORDER_LINE_COLUMNS)
