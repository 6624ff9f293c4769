"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

SHOP_TABLES = ("products", "raw_customer", "raw_orders", "orders_snapshot", "landing_files",
               "order_changes", "cart_picks", "signups")


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def differences(spark_df, base_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Empty when the Spark rows equal the SQL rows as multisets (floats to 10 digits)."""
    cols, expected = duckdb_rows(base_dir, sql)
    got = spark_df.collect()
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {spark_df.columns} != {cols}")
    a = Counter(tuple(normalise(x) for x in r) for r in got)
    b = Counter(tuple(normalise(x) for x in r) for r in expected)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    if only_spark or only_sql:
        problems.append(f"{len(got)} spark rows vs {len(expected)} sql rows")
        problems += [f"spark only: {r}" for r in only_spark[:limit]]
        problems += [f"sql only: {r}" for r in only_sql[:limit]]
    return problems
