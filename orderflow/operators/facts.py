"""Fact tables: one typed row per key, refusing keys that carry conflicting rows.

A key is accepted when all of its rows are the same row. The check is one
aggregation per key of the least and greatest 64-bit digest of its rows, which
Spark combines map-side, so a key holding a large share of the rows never lands
whole in one task. Refused keys are returned with their rows for quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.joins import semi_join_filtered
from orderflow.operators.staging import basket_cost, explode_lines


@dataclass
class Refusal:
    """Accepted rows (one per key) and the refused keys' rows."""

    accepted: DataFrame
    refused: DataFrame


def one_row_per_key(df: DataFrame, key: str, compare: dict[str, Column] | None = None) -> Refusal:
    """Keep keys whose rows are all equal; refuse the others.

    ``compare`` overrides the comparison value of columns that are not orderable
    (maps): give an orderable column of equal content, such as sorted entries.
    Rows with a null key are dropped.
    """
    compare = compare or {}
    cols = [c for c in df.columns if c != key]
    keyed = df.where(F.col(key).isNotNull())
    # The hash skips nulls and runs on from one list into the next, so it also takes in where both are.
    lists = [F.size(form) for form in compare.values()]
    digest = F.xxhash64(*[compare.get(c, F.col(c)) for c in cols], *[F.col(c).isNull() for c in cols], *lists)
    ends = [F.min("_digest").alias("lo"), F.max("_digest").alias("hi")]

    # Each row is carried once, beside its digest.
    rows = keyed.select(key, F.struct(*cols).alias("_row"), digest.alias("_digest"))
    accepted = rows.groupBy(key).agg(F.first("_row").alias("row"), *ends).where("lo = hi").select(key, "row.*")
    refused_keys = rows.groupBy(key).agg(*ends).where("lo != hi").select(key)
    return Refusal(accepted, semi_join_filtered(keyed, refused_keys, [key]))


def sorted_entries(m: Column) -> Column:
    """Orderable form of a map with equal content: its entries sorted by key."""
    return F.array_sort(F.map_entries(m))


def accepted_orders(stg_orders_df: DataFrame) -> Refusal:
    """One typed order row per order id; ids with two or more different rows are refused."""
    return one_row_per_key(
        stg_orders_df,
        "order_id",
        {"order_products": sorted_entries(F.col("order_products")), "order_quantity": sorted_entries(F.col("order_quantity"))},
    )


def accepted_customers(stg_customer_df: DataFrame) -> Refusal:
    """One clean customer row per id; ids with two or more different rows are refused."""
    return one_row_per_key(stg_customer_df, "customer_id")


def fact_customer(customers: DataFrame) -> DataFrame:
    """Typed customer facts from accepted customers; a street number beyond int range is null."""
    c = customers
    return c.select(
        c["customer_id"].alias("id"),
        c["created_at"].alias("created_time"),
        "full_name", "salutation", "first_name", "last_name", "full_address",
        F.when(c["street_number"].rlike(r"^[+-]?[0-9]+$"), c["street_number"].try_cast("int")).alias("street_number"),
        "street_name", "city", "postcode", "state",
    )


FACT_ORDER_LINE_COLUMNS = ("id", "created_date", "customer_id", "product", "quantity", "value")
FACT_ORDERS_COLUMNS = (
    "id", "created_date", "customer_id", "full_address", "street_number", "street_name",
    "city", "postcode", "state", "cost",
)


def order_line_detail(orders: DataFrame) -> DataFrame:
    """Fact order lines plus the exact decimal ``line_total`` behind ``value``."""
    lines = explode_lines(orders, "order_id", "created_at", "customer_id")
    return lines.select(
        F.col("order_id").alias("id"),
        F.col("created_at").alias("created_date"),
        "customer_id",
        F.col("product_name").alias("product"),
        "quantity",
        F.col("line_total").cast("double").alias("value"),
        "line_total",
    )


def fact_order_line(orders: DataFrame) -> DataFrame:
    """One line per accepted order and product; (id, product) is unique as basket keys are."""
    return order_line_detail(orders).select(*FACT_ORDER_LINE_COLUMNS)


def orders_detail(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact orders plus the exact ``cost_exact`` and the number of lines ``n_lines``.

    The cost is summed inside each order row from its own basket, so it needs no
    shuffle; the customer lookup is the only join. A customer id shared by a large
    share of orders is split across tasks by adaptive skew-join handling.
    """
    cost = basket_cost(F.col("order_products"), F.col("order_quantity"))
    o = orders.select(
        F.col("order_id").alias("id"),
        F.col("created_at").alias("created_date"),
        "customer_id",
        cost.alias("cost_exact"),
        F.size(F.map_filter(F.col("order_products"), lambda k, v: F.map_contains_key(F.col("order_quantity"), k)))
        .alias("_n"),
    )
    addr = customers.select(
        "customer_id", "full_address", "street_number", "street_name", "city", "postcode", "state",
    )
    j = o.join(addr, on="customer_id", how="left")
    return j.select(
        *[c for c in FACT_ORDERS_COLUMNS if c != "cost"],
        F.col("cost_exact").cast("double").alias("cost"),
        "cost_exact",
        F.greatest(F.col("_n"), F.lit(0)).alias("n_lines"),
    )


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every accepted order with its customer's address and its exact total cost."""
    return orders_detail(orders, customers).select(*FACT_ORDERS_COLUMNS)


def conflicting_keys(df: DataFrame, key: str, compare: dict[str, Column] | None = None) -> DataFrame:
    """Keys with two or more different rows: the number of distinct rows and the columns that differ.

    Columns in ``compare`` are compared through the given form (for maps, their
    sorted entries). Exact repeats count once; null differs from any value.
    """
    compare = compare or {}
    cols = [c for c in df.columns if c != key]
    forms = [compare.get(c, F.col(c)).alias(c) for c in cols]
    rows = df.where(F.col(key).isNotNull()).select(key, *forms).distinct()
    aggs = [F.count("*").alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    stats = rows.groupBy(key).agg(*aggs).where(F.col("versions") > 1)
    differs = [
        F.when((F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
               F.lit(c))
        for c in cols
    ]
    return stats.select(
        F.col(key).alias("key"), "versions",
        F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull())).alias("differing_columns"),
    )
