"""Customer linkage: duplicate identities and households.

Neither job enumerates pairs of customers. Customers sharing a key (a normalised
name and address, an address, or a name with a postcode) are linked through the
key's smallest customer id. Households are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import normalise_text
from orderflow.operators.components import connected_components


def duplicate_customers(stg_customer_df: DataFrame) -> DataFrame:
    """Customer ids sharing a normalised (name, address) with at least one other id."""
    people = stg_customer_df.where(F.col("full_name").isNotNull() & F.col("full_address").isNotNull()).select(
        "customer_id",
        normalise_text(F.col("full_name")).alias("name"),
        normalise_text(F.col("full_address")).alias("address"),
    ).distinct()
    groups = people.groupBy("name", "address").agg(
        F.count("*").alias("group_size"), F.min("customer_id").alias("group_key")
    ).where(F.col("group_size") > 1)
    return people.join(groups, on=["name", "address"]).select(
        "customer_id", "group_key", "group_size", "name", "address"
    )


def household_edges(stg_customer_df: DataFrame) -> DataFrame:
    """(customer_id, key) links: a shared non-empty normalised address, or name with postcode."""
    c = stg_customer_df.where(F.col("customer_id").isNotNull())
    address = normalise_text(F.col("full_address"))
    name = normalise_text(F.col("full_name"))
    by_address = c.select("customer_id", F.concat(F.lit("a:"), address).alias("key")).where(
        address.isNotNull() & (address != "")
    )
    by_name = c.select(
        "customer_id", F.concat(F.lit("n:"), name, F.lit("\u0000"), F.col("postcode")).alias("key")
    ).where(name.isNotNull() & (name != "") & F.col("postcode").isNotNull() & (F.col("postcode") != ""))
    return by_address.unionByName(by_name).distinct()


def household_linkage(stg_customer_df: DataFrame) -> DataFrame:
    """Household of every customer id: its connected component and the component size.

    Customers sharing a key are all linked to the key's smallest customer id, one
    edge each, so a key shared by many customers adds no pairs.
    """
    nodes = stg_customer_df.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    shared = household_edges(stg_customer_df)
    first = shared.groupBy("key").agg(F.min("customer_id").alias("first_id"))
    components = connected_components(shared.join(first, on="key").select("customer_id", "first_id"))
    labels = nodes.join(components.withColumnRenamed("node", "customer_id"), on="customer_id", how="left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("household_id")
    )
    sizes = labels.groupBy("household_id").agg(F.count("*").alias("household_size"))
    return labels.join(sizes, on="household_id").select("customer_id", "household_id", "household_size")
