"""Batch jobs over a folder of the shop's tables.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import analytics, audits, checks, demand
from orderflow.operators.checks import union_all
from orderflow.functions.states import US_STATE_CODES
from orderflow.plans.shop import Shop
from orderflow.sources.tables import read_table


# Staging models.
def stg_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).stg_customer


def stg_customer_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderflow.operators.staging import stg_customer_rejects as rejects

    return rejects(read_table(spark, base_dir, "raw_customer"))


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).stg_orders


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).stg_products


def stg_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).stg_order_lines


# Rows of the fact tables, without writing them; ``orderflow.plans.jobs`` has the jobs that do.
def fact_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).fact_customer


def fact_order_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).fact_order_line


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return Shop(spark, base_dir).fact_orders


# Data tests.
def _relations(shop: Shop) -> dict[str, DataFrame]:
    return {
        "raw_customer": shop.raw_customer,
        "raw_orders": shop.raw_orders,
        "stg_customer": shop.stg_customer,
        "stg_orders": shop.stg_orders,
    }


UNIQUE_KEYS = (("raw_customer", "id"), ("raw_orders", "id"), ("stg_customer", "customer_id"), ("stg_orders", "order_id"))
NOT_NULL_COLUMNS = (
    ("raw_customer", ("id",)),
    ("raw_orders", ("id", "customer_id")),
    ("stg_customer", ("customer_id", "full_name")),
    ("stg_orders", ("order_id", "created_at", "customer_id", "order_quantity")),
)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated key values of the raw and staged order and customer tables."""
    rel = _relations(Shop(spark, base_dir))
    return union_all([
        checks.repeated_values(rel[r], c).select(
            F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for r, c in UNIQUE_KEYS
    ])


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null rows and all rows for each column the data tests require to be filled."""
    rel = _relations(Shop(spark, base_dir))
    return union_all([checks.null_counts(rel[r], r, list(cols)) for r, cols in NOT_NULL_COLUMNS])


def check_accepted_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """State values outside the accepted codes, raw and cleaned."""
    rel = _relations(Shop(spark, base_dir))
    return union_all([
        checks.rejected_values(rel[r], "state", US_STATE_CODES).select(
            F.lit(r).alias("relation"), F.col("value").alias("state"), "occurrences"
        )
        for r in ("raw_customer", "stg_customer")
    ])


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose customer id matches no customer, raw and cleaned."""
    shop = Shop(spark, base_dir)
    raw = checks.orphans(shop.raw_orders, "customer_id", shop.raw_customer, "id").select(
        F.lit("raw_orders").alias("relation"), F.col("id").alias("order_id"), "customer_id"
    )
    stg = checks.orphans(shop.stg_orders, "customer_id", shop.stg_customer, "customer_id").select(
        F.lit("stg_orders").alias("relation"), "order_id", "customer_id"
    )
    return raw.unionByName(stg)


# Audits.
def validate_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.validate_baskets(read_table(spark, base_dir, "raw_orders"))


def basket_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.basket_mismatches(Shop(spark, base_dir).stg_orders)


def customer_parts_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.customer_parts_mismatch(read_table(spark, base_dir, "raw_customer"))


def conflicting_order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.conflicting_order_versions(read_table(spark, base_dir, "raw_orders"))


def address_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.address_quality_report(Shop(spark, base_dir).stg_customer)


def unmatched_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = Shop(spark, base_dir)
    return audits.unmatched_product_names(shop.stg_order_lines, shop.stg_products)


def catalog_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = Shop(spark, base_dir)
    return audits.catalog_price_drift(shop.stg_order_lines, shop.stg_products)


# Reports over the facts.
def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_revenue(Shop(spark, base_dir).line_detail)


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_by_product(Shop(spark, base_dir).line_detail)


def revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_by_state(Shop(spark, base_dir).order_detail)


def monthly_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = Shop(spark, base_dir)
    return analytics.monthly_category_revenue(shop.line_detail, shop.stg_products)


def order_line_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """List value, promotion discount and revenue per month and category."""
    shop = Shop(spark, base_dir)
    return analytics.order_line_margin(shop.line_detail, shop.stg_products)


def reconcile_orders_to_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which raw order rows, and how much value, reach the fact tables, and why the others do not."""
    from orderflow.operators.reconciliation import reconcile_orders
    from orderflow.operators.staging import typed_orders

    return reconcile_orders(typed_orders(read_table(spark, base_dir, "raw_orders")))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_lifetime_value(Shop(spark, base_dir).order_detail)


def top_customers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_customers_by_spend(analytics.customer_lifetime_value(Shop(spark, base_dir).order_detail))


def top_products_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_products_per_month(Shop(spark, base_dir).line_detail)


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(Shop(spark, base_dir).order_detail)


def orders_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.orders_by_weekday_hour(Shop(spark, base_dir).order_detail)


def customer_growth_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = Shop(spark, base_dir)
    return analytics.customer_growth_monthly(shop.fact_customer, shop.order_detail)


def product_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.product_pair_affinity(Shop(spark, base_dir).orders.accepted)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cohort_retention(Shop(spark, base_dir).order_detail)


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rfm_segments(analytics.customer_lifetime_value(Shop(spark, base_dir).order_detail))


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_order_gaps(Shop(spark, base_dir).order_detail)


def running_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.running_customer_spend(Shop(spark, base_dir).order_detail)


def product_rolling_7d_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.product_rolling_7d_units(Shop(spark, base_dir).line_detail)


def state_month_revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.state_month_revenue_cube(Shop(spark, base_dir).order_detail)


def cart_build_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cart_build_time(read_table(spark, base_dir, "cart_picks"))


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_daily(Shop(spark, base_dir).order_detail)


def approx_line_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = Shop(spark, base_dir)
    return analytics.approx_line_value_quantiles(shop.line_detail, shop.stg_products)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_top_products(Shop(spark, base_dir).line_detail)


# Customer linkage.
def duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderflow.operators.linkage import duplicate_customers as duplicates

    return duplicates(Shop(spark, base_dir).stg_customer)


def household_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderflow.operators.linkage import household_linkage as households

    return households(Shop(spark, base_dir).stg_customer)


# Repeat buyers.
def repeat_buyer_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the repeat-buyer model on the order history and score every ordering customer."""
    from orderflow.operators.model import fit_repeat_buyer, score_customers

    orders = Shop(spark, base_dir).order_detail
    return score_customers(fit_repeat_buyer(orders), orders)


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten catalogue products for each customer that buyers of the same products also bought."""
    shop = Shop(spark, base_dir)
    return demand.recommend_products(shop.fact_order_line, shop.stg_products)


def forecast_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units of each product for the next eight weeks, and a test of the forecast on the last eight."""
    return demand.forecast_demand(Shop(spark, base_dir).fact_order_line)


def refused_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys the fact build refuses: customer and order ids with conflicting staged rows, and what differs."""
    from orderflow.operators.facts import conflicting_keys, sorted_entries

    shop = Shop(spark, base_dir)
    customers = conflicting_keys(shop.stg_customer, "customer_id").select(
        F.lit("fact.customer").alias("table_name"), "key", "versions", "differing_columns"
    )
    maps = {c: sorted_entries(F.col(c)) for c in ("order_products", "order_quantity")}
    orders = conflicting_keys(shop.stg_orders, "order_id", maps).select(
        F.lit("fact.orders").alias("table_name"), "key", "versions", "differing_columns"
    )
    return customers.unionByName(orders)
