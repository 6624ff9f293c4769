"""Distributed positions in a global sort order.

A window function without ``partitionBy`` moves every row into one task. Here a
global sort range-partitions the rows across tasks; each row's position is its
index inside its partition plus the number of rows in all earlier partitions.
Only the per-partition counts (one row per partition) are combined centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    The sorted rows are checkpointed to the shared checkpoint folder so that the
    counting pass and the numbering pass see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    staged = (
        df.sort(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count, not the data.
    numbered = staged.join(F.broadcast(offsets), on="_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def ntile_of_position(pos: Column, n: Column | int, groups: int) -> Column:
    """Group number 1..groups of 0-based position ``pos`` among ``n`` rows.

    Consecutive groups whose sizes differ by at most one, larger groups first.
    """
    n = n if isinstance(n, Column) else F.lit(n)
    q = F.floor(n / groups).cast("bigint")
    r = (n - q * groups).cast("bigint")
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
