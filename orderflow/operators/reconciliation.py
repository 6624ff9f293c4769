"""Account for raw rows: which of them reach the fact tables, and why the others do not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.facts import sorted_entries
from orderflow.operators.staging import basket_cost

ORDER_OUTCOMES = ("no_id", "refused", "repeat", "no_lines", "loaded")
_MONEY = "decimal(38,2)"


def reconcile_orders(typed_orders: DataFrame) -> DataFrame:
    """Rows, order ids, value and unmatched basket keys per outcome of the fact build.

    Outcomes, the first that applies: ``no_id``; ``refused`` (the id has different
    rows); ``repeat`` (all but one of equal rows); ``no_lines`` (no product in both
    baskets); ``loaded``. Rows are compared by a digest of their typed content, so one
    aggregation per id, combined map-side, decides all of its rows.
    """
    prices, quantities = F.col("order_products"), F.col("order_quantity")

    def keys(m: Column) -> Column:
        return F.coalesce(F.map_keys(m), F.array().cast("array<string>"))

    content = F.to_json(F.struct("created_at", "customer_id", sorted_entries(prices).alias("p"), sorted_entries(quantities).alias("q")))
    lost = F.size(F.array_except(keys(prices), keys(quantities))) + F.size(F.array_except(keys(quantities), keys(prices)))
    rows = typed_orders.select(
        "order_id", F.sha2(content, 256).alias("digest"), basket_cost(prices, quantities).alias("value"),
        lost.cast("bigint").alias("lost"),
    )
    per_id = rows.groupBy("order_id").agg(
        F.count("*").alias("n"), (F.min("digest") == F.max("digest")).alias("same"), F.max("value").alias("one"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(_MONEY).alias("value"), F.max("lost").alias("one_lost"), F.sum("lost").alias("lost"),
    )

    def part(outcome: Column, n: Column, ids: Column, value: Column, lost_keys: Column) -> Column:
        return F.struct(outcome.alias("outcome"), n.cast("bigint").alias("n"), ids.cast("bigint").alias("ids"),
                        value.cast(_MONEY).alias("value"), lost_keys.cast("bigint").alias("lost"))

    n, value, lost_keys, has_id = F.col("n"), F.col("value"), F.col("lost"), F.col("order_id").isNotNull()
    one = F.coalesce("one", F.lit(0))
    whole = part(F.when(has_id, "refused").otherwise("no_id"), n, has_id, value, lost_keys)
    first = part(F.when(F.col("one").isNull(), "no_lines").otherwise("loaded"), F.lit(1), F.lit(1), one, F.col("one_lost"))
    others = part(F.lit("repeat"), n - 1, n > 1, value - one, lost_keys - F.col("one_lost"))
    parts = per_id.select(F.inline(F.when(has_id & F.col("same"), F.array(first, others)).otherwise(F.array(whole))))
    none = typed_orders.sparkSession.createDataFrame([(o, 0, 0, 0) for o in ORDER_OUTCOMES], "outcome string, n bigint, ids bigint, lost bigint")
    return parts.unionByName(none.withColumn("value", F.lit(0).cast(_MONEY))).groupBy("outcome").agg(
        F.sum("n").alias("row_count"), F.sum("ids").alias("order_ids"), F.sum("value").cast("double").alias("value"),
        F.sum("lost").alias("lost_keys"),
    )
