"""Ordered running values within a key that may hold a large share of all rows.

A window partitioned by the key puts each key's rows in one task; one customer
with a third of all orders would then sort a third of the data alone. Here the
rows are range-partitioned on (key, order columns), so a hot key is spread over
consecutive partitions, and the window runs per (partition, key). Each
partition's first key may continue from earlier partitions: a boundary table with
at most two rows per partition carries the row count, the running sum and the
last ordering value into the next partitions. It is the only data combined across
partitions, and its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root


def running_within_key(df: DataFrame, key: str, order: list[str], value: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add ``_seq`` (1-based position of the row in its key, by ``order``), ``_prev``
    (the previous row's ``order[0]``, null for the first) and, when ``value`` is
    given, ``_cum`` (sum of non-null ``value`` up to and including the row; null if none).

    ``order`` must make the order within a key total (end with a unique column).
    Rows with a null key are not expected.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # The range split is sampled at run time; the checkpoint fixes it for the passes below.
    staged = df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    w = Window.partitionBy("_pid", key).orderBy(*order)
    cols = [F.row_number().over(w).alias("_lrn"), F.lag(order[0]).over(w).alias("_llag")]
    if value:
        cols.append(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_lsum"))
    local = staged.select("*", *cols)

    bounds = staged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    # One row per partition: bounded by the partition count.
    edge = staged.join(F.broadcast(bounds), on="_pid").where((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
    aggs = [F.count("*").alias("_n"), F.max(order[0]).alias("_lastval")]
    if value:
        aggs.append(F.sum(value).alias("_s"))
    summary = edge.groupBy("_pid", key).agg(*aggs)
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_n").over(before).alias("_cn"), F.max("_lastval").over(before).alias("_cprev")]
    if value:
        carry_cols.append(F.sum("_s").over(before).alias("_cs"))
    carry = summary.select("_pid", key, *carry_cols)

    # At most two rows per partition of the range split.
    j = local.join(F.broadcast(carry), on=["_pid", key], how="left")
    out = j.withColumn("_seq", (F.col("_lrn") + F.coalesce(F.col("_cn"), F.lit(0))).cast("int")).withColumn(
        "_prev", F.when(F.col("_lrn") == 1, F.col("_cprev")).otherwise(F.col("_llag"))
    )
    if value:
        out = out.withColumn(
            "_cum",
            F.when(F.col("_lsum").isNull() & F.col("_cs").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("_lsum"), F.lit(0)) + F.coalesce(F.col("_cs"), F.lit(0))
            ),
        )
    return out.drop("_pid", "_lrn", "_llag", "_lsum", "_cn", "_cprev", "_cs")


def latest_within_key(df: DataFrame, key: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_latest``: the greatest non-null ``value`` of the row and those before it in its key, by ``order``; null if none.

    Rows with a null key are not expected. Between partitions, only the greatest key of
    all earlier ones with its greatest value is carried on: no other key continues.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # The range split is sampled at run time; the checkpoint fixes it for the passes below.
    staged = df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    w = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = staged.groupBy("_pid").agg(F.max(F.struct(F.col(key).alias("key"), F.col(value).alias("value"))).alias("_end"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    carry = ends.select("_pid", F.max("_end").over(before).alias("_carry"))
    carried = F.when(F.col("_carry.key") == F.col(key), F.col("_carry.value"))
    out = staged.withColumn("_own", F.max(value).over(w)).join(F.broadcast(carry), "_pid")
    return out.withColumn("_latest", F.greatest("_own", carried)).drop("_pid", "_own", "_carry")
