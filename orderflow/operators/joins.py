"""Joins that filter a wide table by keys before shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash slots of the broadcast filter: at most this many 8-byte numbers, whatever the keys' number and length.
FILTER_SLOTS = 1 << 20


def filter_near(big: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """All rows of ``big`` whose ``on`` values occur in ``keys``, and a few others, without a shuffle of ``big``.

    The hash slots that the keys fall into are broadcast, a table of fixed greatest size.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(FILTER_SLOTS)).alias("_slot")
    slots = keys.select(slot).distinct()
    return big.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")


def semi_join_filtered(big: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``big`` whose ``on`` values occur in ``keys``.

    Most other rows are dropped where ``big`` is read; what passes is joined with the
    keys themselves, so the result is exact however many keys there are.
    """
    return filter_near(big, keys, on).join(keys.select(*on).distinct(), on, "left_semi")
