"""Read the shop's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import scratch_path


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet and read again: worked out once, however often they are read."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def table_path(base_dir: str, name: str) -> str:
    single = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(single):
        return single
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir`` as ``name.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


PRODUCT_COLUMNS = ("product_id", "product_name", "price", "category")


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue from CSV files with a header line, every column as text.

    Columns are found by name, whatever their order. Text is kept as written, with
    outer spaces and line breaks; quotes are doubled inside quoted fields. An empty
    field is null.
    """
    records = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"',
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return records.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in PRODUCT_COLUMNS])
