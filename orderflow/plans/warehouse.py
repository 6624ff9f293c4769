"""Build and maintain the fact tables in the catalog.

``refresh_fact_tables`` rebuilds the three facts wholly; ``merge_fact_tables``
works out the facts of new, changed and deleted keys only, and rewrites the month
partitions that hold them. Refused keys and their rows go to quarantine tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.checks import enforce_primary_key, union_all
from orderflow.operators.joins import semi_join_filtered
from orderflow.plans.shop import Shop
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_products_csv
from orderflow.sources.warehouse import (
    PARTITION,
    WAREHOUSE_KEYS,
    create_warehouse,
    ensure_database,
    month_partition,
    publish_table,
    replace_partition,
    replace_partitions,
)


@dataclass(frozen=True)
class FactSpec:
    name: str
    key: tuple[str, ...]
    date_column: str


FACT_TABLES = (
    FactSpec("fact.customer", ("id",), "created_time"),
    FactSpec("fact.order_line", ("id", "product"), "created_date"),
    FactSpec("fact.orders", ("id",), "created_date"),
)


# For each raw table: where the digests of its rows are stored, and the facts that have its ids.
DIGESTS = {
    "raw_customer": ("fact.customer_digests", ("fact.customer",)),
    "raw_orders": ("fact.order_digests", ("fact.orders", "fact.order_line")),
}


def _facts_of(shop: Shop, name: str) -> DataFrame:
    return getattr(shop, name.replace(".", "_"))


def _refused(shop: Shop) -> dict[str, tuple[DataFrame, str]]:
    return {
        "fact.customer": (shop.customers.refused, "customer_id"),
        "fact.order_line": (shop.orders.refused, "order_id"),
        "fact.orders": (shop.orders.refused, "order_id"),
    }


def _partitioned(df: DataFrame, spec: FactSpec) -> DataFrame:
    return df.withColumn(PARTITION, month_partition(F.col(spec.date_column)))


def _quarantine_rows(df: DataFrame) -> DataFrame:
    """Refused rows as text columns, so maps and timestamps of either entity fit one table shape."""
    return df.select(*[F.col(c).cast("string").alias(c) if not dict(df.dtypes)[c].startswith("map") else F.to_json(c).alias(c)
                       for c in df.columns]).withColumn(PARTITION, F.lit("refused"))


def publish_fact(spark: SparkSession, shop: Shop, name: str, root: str) -> DataFrame:
    """Replace the fact table ``name`` and the quarantine table of its refused rows; return the stored facts."""
    ensure_database(spark, "fact", root)
    spec = next(s for s in FACT_TABLES if s.name == name)
    shop = shop if name == "fact.customer" else shop.typed_once()
    publish_table(spark, name, _partitioned(_facts_of(shop, name), spec), root)
    entity = "fact.customer" if name == "fact.customer" else "fact.orders"
    publish_table(spark, f"{entity}_refused", _quarantine_rows(_refused(shop)[name][0]), root)
    _forget_inputs(spark, name, root)
    return spark.table(name).drop(PARTITION)


def load_keyed(spark: SparkSession, name: str, rows: DataFrame, root: str) -> None:
    """Append to table ``name`` the rows whose id is new and unique; the others go to ``<name>_refused``.

    Equal rows count once, and rows that either table already holds are left out, so
    loading the same rows again, also after a stop, adds nothing twice.
    """
    checkpoint_root(spark)
    quarantine = f"{name}_refused"
    known = spark.table(name).select(*rows.columns).unionByName(spark.table(quarantine).select(*rows.columns))
    accepted, refused = enforce_primary_key(rows.subtract(known), known, ["id"])
    # Decided once, before either table changes.
    decided = accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(refused).checkpoint()
    part = f"load-{uuid.uuid4().hex}"
    replace_partition(spark, quarantine, decided.where("reason is not null"), part, root)
    replace_partition(spark, name, decided.where("reason is null").drop("reason"), part, root)


def load_warehouse(spark: SparkSession, raw_customer: DataFrame, raw_orders: DataFrame, root: str, prefix: str = "") -> DataFrame:
    """Create what is missing of the warehouse, load the raw rows into its staging tables and report all tables."""
    create_warehouse(spark, root, prefix)
    load_keyed(spark, f"{prefix}staging.customer", raw_customer, root)
    load_keyed(spark, f"{prefix}staging.orders", raw_orders, root)
    report = []
    for table, keys in WAREHOUSE_KEYS.items():
        stored = spark.table(prefix + table).drop(PARTITION)
        n_refused = spark.table(f"{prefix}{table}_refused").count() if table.startswith("staging.") else 0
        report.append((table, len(stored.columns), ",".join(keys), stored.count(), n_refused))
    return spark.createDataFrame(
        report, "table_name string, column_count int, key_columns string, row_count bigint, refused_rows bigint")


def load_product_catalogue(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Replace the table ``raw.products`` with the records of a catalogue file, and return it."""
    ensure_database(spark, "raw", root)
    publish_table(spark, "raw.products", read_products_csv(spark, csv_path).withColumn(PARTITION, F.lit("catalogue")), root)
    return spark.table("raw.products").drop(PARTITION)


def refresh_fact_tables(spark: SparkSession, shop: Shop, root: str) -> DataFrame:
    """Rebuild fact.customer, fact.order_line and fact.orders from ``shop``; report rows and refused keys."""
    ensure_database(spark, "fact", root)
    report, shop = [], shop.typed_once()
    refused = _refused(shop)
    quarantined = set()
    for spec in FACT_TABLES:
        df = _facts_of(shop, spec.name)
        publish_table(spark, spec.name, _partitioned(df, spec), root)
        rows, key = refused[spec.name]
        quarantine = f"{spec.name}_refused" if spec.name == "fact.customer" else "fact.orders_refused"
        if quarantine not in quarantined:
            publish_table(spark, quarantine, _quarantine_rows(rows), root)
            quarantined.add(quarantine)
        written = spark.table(spec.name).count()
        n_refused = rows.select(key).distinct().count()
        report.append((spec.name, written, n_refused))
    _remember_inputs(spark, shop, root)
    return spark.createDataFrame(report, "table_name string, rows_written bigint, refused_keys bigint")


def row_digests(rows: DataFrame) -> DataFrame:
    """(id, digest): one value for all rows of an id, whatever their order; equal rows give equal values."""
    content = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return rows.where("id is not null").groupBy("id").agg(F.concat_ws(" ", *sums).alias("digest"))


def _remember_inputs(spark: SparkSession, shop: Shop, root: str) -> None:
    """Store the digests of the rows that the stored facts were built from."""
    for source, (stored, _) in DIGESTS.items():
        publish_table(spark, stored, row_digests(shop.table(source)).withColumn(PARTITION, F.lit("all")), root)


def _forget_inputs(spark: SparkSession, name: str, root: str) -> None:
    """A fact table was replaced on its own: the next merge has to compare all of its rows."""
    for stored, facts in DIGESTS.values():
        if name in facts and spark.catalog.tableExists(stored):
            publish_table(spark, stored, spark.table(stored).where("false"), root)


def changed_ids(spark: SparkSession, shop: Shop, source: str) -> DataFrame:
    """Ids of a raw table whose rows are not those that the stored facts were built from."""
    stored, facts = DIGESTS[source]
    if spark.catalog.tableExists(stored) and not spark.table(stored).isEmpty():
        known = spark.table(stored).select("id", F.col("digest").alias("known"))
    else:
        ids = [spark.table(name).select("id") for name in facts]
        known = union_all(ids).distinct().withColumn("known", F.lit(""))
    both = row_digests(shop.table(source)).join(known, "id", "full_outer")
    return both.where(~F.col("digest").eqNullSafe(F.col("known"))).select("id").checkpoint()


def diff_by_key(stored: DataFrame, current: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Per key: 'insert', 'delete' or 'update' (rows differ, nulls equal), with both partitions."""
    cols = [c for c in current.columns if c not in key and c != PARTITION]
    s = stored.select(*key, F.struct(*cols).alias("_old"), F.col(PARTITION).alias("_old_part"))
    c = current.select(*key, F.struct(*cols).alias("_new"), F.col(PARTITION).alias("_new_part"))
    j = s.join(c, on=list(key), how="full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
    )
    return j.select(*key, change.alias("change"), "_old_part", "_new_part").where(F.col("change").isNotNull())


def _merge(spark: SparkSession, spec: FactSpec, facts: DataFrame, ids: DataFrame, root: str) -> dict[str, int]:
    """Make ``facts`` the rows of ``ids`` in a stored fact table; rewrites only partitions where they differ."""
    current = _partitioned(facts, spec).checkpoint()
    stored = spark.table(spec.name)
    changes = diff_by_key(semi_join_filtered(stored, ids, ["id"]), current, spec.key)
    counts, touched = dict.fromkeys(("insert", "update", "delete"), 0), set()
    # One row for each kind of change and pair of partitions.
    for row in changes.groupBy("change", "_old_part", "_new_part").count().collect():
        counts[row.change] += row["count"]
        touched.update({row._old_part, row._new_part} - {None})
    if touched:
        in_touched = F.col(PARTITION).isin(*touched)
        others = stored.where(in_touched).join(ids, "id", "left_anti")
        replace_partitions(spark, spec.name, others.unionByName(current.where(in_touched)), sorted(touched), root)
    return counts


def merge_fact_tables(spark: SparkSession, shop: Shop, root: str) -> DataFrame:
    """Bring the stored fact tables up to date with ``shop``, evaluating only what changed.

    The raw rows are compared by their digests with those of the last build. Facts are
    worked out for the ids that differ, and for the orders of customers that differ. A
    merge that stopped is completed by running it again.
    """
    checkpoint_root(spark)
    customers, orders = (changed_ids(spark, shop, source) for source in DIGESTS)
    moved = semi_join_filtered(shop.raw_orders, customers.withColumnRenamed("id", "customer_id"), ["customer_id"])
    orders = orders.unionByName(moved.where("id is not null").select("id")).distinct().checkpoint()
    raw_orders = semi_join_filtered(shop.raw_orders, orders, ["id"]).checkpoint()
    buyers = raw_orders.select(F.col("customer_id").alias("id")).distinct()
    by_customer = Shop(spark, raw_customer=semi_join_filtered(shop.raw_customer, customers, ["id"]))
    by_order = Shop(spark, raw_orders=raw_orders, raw_customer=semi_join_filtered(shop.raw_customer, buyers, ["id"]))

    by_order, report = by_order.typed_once(), []
    for spec in FACT_TABLES:
        part, ids = (by_customer, customers) if spec.name == "fact.customer" else (by_order, orders)
        counts = _merge(spark, spec, _facts_of(part, spec.name), ids, root)
        report.append((spec.name, counts["insert"], counts["update"], counts["delete"]))
    _remember_inputs(spark, shop, root)
    return spark.createDataFrame(report, "table_name string, inserted bigint, updated bigint, deleted bigint")
