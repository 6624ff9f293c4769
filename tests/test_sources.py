"""Folder, CSV and catalog sources; the primary-key gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators.checks import enforce_primary_key
from orderflow.plans.warehouse import load_product_catalogue, load_warehouse
from orderflow.sources.tables import read_products_csv
from orderflow.sources.warehouse import WAREHOUSE_TABLES


def test_products_csv_keeps_text(spark, tmp_path):
    (tmp_path / "products.csv").write_text('product_id,product_name,price,category\n1,Boots,1500,footwear\n3," Shirt ",430,tops\n')
    rows = sorted(tuple(r) for r in read_products_csv(spark, str(tmp_path / "products.csv")).collect())
    assert rows == [("1", "Boots", "1500", "footwear"), ("3", " Shirt ", "430", "tops")]


def test_products_csv_finds_columns_by_name(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        'price,category,product_id,product_name\n5,,7,"a ""b"", \\\r\nc"\n5,,7,"a ""b"", \\\r\nc"\n', newline="")
    got = load_product_catalogue(spark, str(tmp_path / "products.csv"), str(tmp_path / "root")).collect()
    assert [tuple(r) for r in got] == [("7", 'a "b", \\\r\nc', "5", None)] * 2


def test_warehouse_loads_keyed_rows_once(spark, tmp_path):
    """Made-up orders: a repeat, an id with two rows, a null id and a clean one."""
    columns = "id string, created_date string, customer_id string, order_products string, order_quantity string"
    rows = [("a", "t", "c", "{}", None)] * 2 + [("b", "t", "c", "{}", "{}"), ("b", "u", "c", "{}", "{}"), (None, "t", "c", "{}", "{}")]
    orders = spark.createDataFrame(rows, columns)
    customers = spark.createDataFrame([], WAREHOUSE_TABLES["staging.customer"])

    def load(*more: tuple) -> tuple:
        report = load_warehouse(spark, customers, orders.union(spark.createDataFrame(list(more), columns)), str(tmp_path), "probe_")
        found = {r.table_name: r for r in report.collect()}
        assert len(found) == 5 and found["fact.order_line"].key_columns == "id,product"
        return found["staging.orders"].row_count, found["staging.orders"].refused_rows

    assert load() == (1, 3)
    assert load() == (1, 3)
    assert load(("a", "later", "c", "{}", "{}"), ("d", "t", None, None, None)) == (2, 4)
    assert {r.id for r in spark.table("probe_staging.orders").collect()} == {"a", "d"}


def test_primary_key_gate(spark):
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), ("s", 5)], "k string, v int")
    target = spark.createDataFrame([("s",), ("t",)], "k string")
    accepted, refused = enforce_primary_key(batch, target, ["k"])
    assert sorted(tuple(r) for r in accepted.collect()) == [("a", 1)]
    assert sorted((r.v, r.reason) for r in refused.collect()) == [(2, "repeated_key"), (3, "repeated_key"),
                                                                  (4, "null_key"), (5, "stored_key")]


def test_compaction_keeps_rows_and_folds_old_batches(spark, tmp_path):
    from pyspark.sql import functions as F

    from orderflow.sources.warehouse import PARTITION, compact_batches, partition_values, publish_table, replace_partition

    root = str(tmp_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS feed LOCATION '{root}/feed.db'")
    base = spark.createDataFrame([(0, "x")], "n int, v string").withColumn(PARTITION, F.lit("initial"))
    publish_table(spark, "feed.compaction_probe", base, root)
    for b in range(5):
        part = f"batch-{b:09d}"
        rows = spark.createDataFrame([(b, "a"), (b, "b")], "n int, v string")
        replace_partition(spark, "feed.compaction_probe", rows, part, root)
    before = sorted(tuple(r) for r in spark.table("feed.compaction_probe").drop(PARTITION).collect())
    assert compact_batches(spark, "feed.compaction_probe", root, keep_last=2) == 3
    after = sorted(tuple(r) for r in spark.table("feed.compaction_probe").drop(PARTITION).collect())
    parts = partition_values(spark, "feed.compaction_probe")
    assert after == before
    assert len(parts) == 4 and sum(p.startswith("batch-") for p in parts) == 2
