"""Keep an orders table current by merging the order change feed into it.

The table is an external Parquet table partitioned by the month of the order
time text. A merge takes each changed order's last change (greatest log offset),
works out the rows that differ from the stored ones, and rewrites only the month
partitions holding such rows; applying the same changes again finds no
difference and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.changes import ORDER_ROW_COLUMNS
from orderflow.sources.warehouse import NO_DATE, PARTITION, ensure_database, publish_table, replace_partitions

ORDERS_TABLE = "feed.orders"
_ROW = ("order_id", *ORDER_ROW_COLUMNS, "last_op")


def month_of_text(created_date: Column) -> Column:
    """Partition of an order: the 'yyyy-MM' prefix of its time text, or 'none'."""
    return F.when(created_date.rlike(r"^\d{4}-\d{2}"), F.substring(created_date, 1, 7)).otherwise(F.lit(NO_DATE))


def create_orders_table(spark: SparkSession, raw_orders: DataFrame, root: str) -> None:
    """(Re)create the orders table from raw orders: non-null ids, exact repeats once."""
    ensure_database(spark, "feed", root)
    rows = raw_orders.where(F.col("id").isNotNull()).select(
        F.col("id").alias("order_id"), *ORDER_ROW_COLUMNS
    ).distinct().withColumn("last_op", F.lit(None).cast("string"))
    publish_table(spark, ORDERS_TABLE, rows.withColumn(PARTITION, month_of_text(F.col("created_date"))), root)


def merge_order_changes(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Upsert each changed order's last change; a last 'd' removes the order. Returns the touched partitions."""
    last = changes.groupBy("order_id").agg(
        F.max_by(F.struct("op", *ORDER_ROW_COLUMNS), "log_offset").alias("c")
    )
    upserts = last.where(F.col("c.op") != "d").select(
        "order_id", *[F.col(f"c.{c}").alias(c) for c in ORDER_ROW_COLUMNS], F.col("c.op").alias("last_op")
    ).withColumn(PARTITION, month_of_text(F.col("created_date")))
    stored = spark.table(ORDERS_TABLE)
    changed_ids = last.select("order_id")
    old = stored.join(changed_ids, on="order_id", how="left_semi")
    new_rows = F.struct(*_ROW)
    # Rows present on one side only: stored rows that go away or change, and rows that come in.
    gone = old.select(new_rows.alias("r"), PARTITION).join(
        upserts.select(new_rows.alias("r"), PARTITION), on=["r", PARTITION], how="left_anti")
    coming = upserts.select(new_rows.alias("r"), PARTITION).join(
        old.select(new_rows.alias("r"), PARTITION), on=["r", PARTITION], how="left_anti")
    touched = gone.select(PARTITION).union(coming.select(PARTITION)).distinct()
    parts = sorted(r[0] for r in touched.collect())
    if parts:
        kept = stored.where(F.col(PARTITION).isin(parts)).join(changed_ids, on="order_id", how="left_anti")
        content = kept.unionByName(upserts.where(F.col(PARTITION).isin(parts)))
        replace_partitions(spark, ORDERS_TABLE, content, parts, root)
    return spark.createDataFrame([(p,) for p in parts], f"{PARTITION} string")


def orders_table(spark: SparkSession) -> DataFrame:
    return spark.table(ORDERS_TABLE).select(*_ROW)
