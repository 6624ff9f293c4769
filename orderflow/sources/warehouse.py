"""Catalog tables of the warehouse: Parquet data partitioned by month or by load, behind one view each.

A table is a view over its current version, a partitioned table of its own. Every write
goes to a new folder, and readers see it through a single catalog statement: a
partition is added or moved in place, anything larger becomes a new version that the
view is switched to. So a table is wholly old or wholly new wherever a write stops, and
running the write again completes it. A new version shares the folders of all
partitions that did not change. Nothing is deleted: versions and folders that no view
shows are left to a retention job. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "part"
NO_DATE = "none"


def month_partition(c: Column) -> Column:
    """Partition value of a timestamp: its month as 'yyyy-MM', or 'none' when null."""
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit(NO_DATE))


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")


def stream_partition(checkpoint_dir: str, batch_id: int) -> str:
    """Partition of one micro-batch: the same when it is retried, another for a stream with another checkpoint."""
    return f"batch-{zlib.crc32(checkpoint_dir.encode()):08x}-{batch_id:09d}"


def new_folder(root: str, name: str) -> str:
    return f"{root}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"


def _new_version(spark: SparkSession, name: str, columns: str, path: str) -> str:
    """A table that no view shows yet, with the partitions found under ``path``."""
    version = f"{name}_v{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
    return version


def _show_version(spark: SparkSession, name: str, version: str) -> None:
    """Switch readers of ``name`` to another version, in one statement."""
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT * FROM {version}")


def current_version(spark: SparkSession, name: str) -> str:
    """The partitioned table that ``name`` shows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first()[1].split()[-1]


def _spec(part: str) -> str:
    return f"PARTITION ({PARTITION} = '{part}')"


def partition_values(spark: SparkSession, name: str) -> list[str]:
    return [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {current_version(spark, name)}").collect()]


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def publish_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> None:
    """Replace table ``name`` wholly with ``df`` (which carries a ``part`` column)."""
    path = new_folder(root, name)
    df.write.partitionBy(PARTITION).parquet(path)
    _show_version(spark, name, _new_version(spark, name, _columns(df), path))


def replace_partition(spark: SparkSession, name: str, df: DataFrame, part: str, root: str) -> None:
    """Make ``df`` (without a ``part`` column) the rows of one partition of ``name``, which may be new."""
    path = new_folder(root, name)
    df.write.parquet(path)
    version = current_version(spark, name)
    if part in partition_values(spark, name):
        spark.sql(f"ALTER TABLE {version} {_spec(part)} SET LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {version} ADD {_spec(part)} LOCATION '{path}'")
    spark.catalog.refreshTable(version)


def replace_partitions(spark: SparkSession, name: str, df: DataFrame, parts: list[str], root: str) -> None:
    """Replace partitions ``parts`` of ``name`` with the rows of ``df`` (which carries a ``part`` column), all at once."""
    path = new_folder(root, name)
    df.write.partitionBy(PARTITION).parquet(path)
    old = current_version(spark, name)
    kept = []
    for part in set(partition_values(spark, name)).difference(parts):
        where = spark.sql(f"DESCRIBE TABLE EXTENDED {old} {_spec(part)}").where("col_name = 'Location'").first()[1]
        kept.append(f"{_spec(part)} LOCATION '{where}'")
    new = _new_version(spark, name, _columns(spark.table(old)), path)
    if kept:
        spark.sql(f"ALTER TABLE {new} ADD {' '.join(kept)}")
    _show_version(spark, name, new)


# Warehouse tables and their columns (besides the partition column), created empty when missing.
WAREHOUSE_TABLES = {
    "staging.orders": "id string, created_date string, customer_id string, order_products string, order_quantity string",
    "staging.customer": "id string, created_time string, full_name string, salulation string, first_name string, "
                    "last_name string, full_address string, street_number string, street_name string, city string, "
                    "postcode string, state string",
    "fact.customer": "id string, created_time timestamp_ntz, full_name string, salutation string, first_name string, "
                     "last_name string, full_address string, street_number int, street_name string, city string, "
                     "postcode string, state string",
    "fact.orders": "id string, created_date timestamp_ntz, customer_id string, full_address string, "
                   "street_number string, street_name string, city string, postcode string, state string, cost double",
    "fact.order_line": "id string, created_date timestamp_ntz, customer_id string, product string, quantity int, "
                       "value double",
}


WAREHOUSE_KEYS = {name: ["id", "product"] if name == "fact.order_line" else ["id"] for name in WAREHOUSE_TABLES}


def create_warehouse(spark: SparkSession, root: str, prefix: str = "") -> None:
    """Create the staging and fact databases and their tables when missing; running it again changes nothing.

    Beside each staging table stands ``<name>_refused`` for rows its key refuses.
    ``prefix`` before the database names keeps several warehouses apart in one catalog.
    """
    refused = {f"{name}_refused": f"{columns}, reason string" for name, columns in WAREHOUSE_TABLES.items()
               if name.startswith("staging.")}
    for table, columns in (WAREHOUSE_TABLES | refused).items():
        name = prefix + table
        ensure_database(spark, name.split(".")[0], root)
        if not spark.catalog.tableExists(name):
            publish_table(spark, name, spark.createDataFrame([], f"{columns}, {PARTITION} string"), root)


def compact_batches(spark: SparkSession, name: str, root: str, keep_last: int = 10, prefix: str = "batch-") -> int:
    """Fold all but the newest ``keep_last`` batch partitions of ``name`` into one partition.

    Rows are unchanged. The newest batches stay separate, so a retried batch can
    still replace its own partition. Returns the number of partitions folded.
    """
    batches = sorted(part for part in partition_values(spark, name) if part.startswith(prefix))
    old = batches[: max(len(batches) - keep_last, 0)]
    if len(old) < 2:
        return 0
    rows = spark.table(name).where(F.col(PARTITION).isin(old))
    replace_partitions(spark, name, rows.withColumn(PARTITION, F.lit(f"compacted-{uuid.uuid4().hex}")), old, root)
    return len(old)
