"""Data tests: unique, not null, accepted values and relationships.

A test is a query of offending rows and passes when there are none. Each check
is a grouped aggregation or an anti join; a relation's null checks share one
scan through ``count_if``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.states import US_STATE_CODES


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in two or more rows, with their row count."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count("*").alias("occurrences")).where(
        F.col("occurrences") > 1
    )


def null_counts(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """One row per column: null rows and all rows of the relation, from a single scan."""
    agg = df.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    return agg.select(F.lit(relation).alias("relation"), stacked.alias("s"), "total_rows").select(
        "relation", "s.column_name", "s.null_rows", "total_rows"
    )


def rejected_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted``, with their row count."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(accepted)).groupBy(c.alias("value")).agg(
        F.count("*").alias("occurrences")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` equals no value of ``parent.field``.

    A left anti join: adaptive execution splits a hot child key across tasks.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


@dataclass(frozen=True)
class DataTest:
    kind: str
    relation: str
    column: str
    parent: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.relation}_{self.column}"

    @property
    def severity(self) -> str:
        return "warn" if self.kind == "accepted_values" else "error"


# The seventeen declared data tests of the raw and staging relations.
DATA_TESTS = (
    DataTest("unique", "raw_customer", "id"),
    DataTest("not_null", "raw_customer", "id"),
    DataTest("accepted_values", "raw_customer", "state"),
    DataTest("unique", "raw_orders", "id"),
    DataTest("not_null", "raw_orders", "id"),
    DataTest("not_null", "raw_orders", "customer_id"),
    DataTest("relationships", "raw_orders", "customer_id", ("raw_customer", "id")),
    DataTest("unique", "stg_customer", "customer_id"),
    DataTest("not_null", "stg_customer", "customer_id"),
    DataTest("not_null", "stg_customer", "full_name"),
    DataTest("accepted_values", "stg_customer", "state"),
    DataTest("unique", "stg_orders", "order_id"),
    DataTest("not_null", "stg_orders", "order_id"),
    DataTest("not_null", "stg_orders", "created_at"),
    DataTest("not_null", "stg_orders", "customer_id"),
    DataTest("not_null", "stg_orders", "order_quantity"),
    DataTest("relationships", "stg_orders", "customer_id", ("stg_customer", "customer_id")),
)


def failure_count(test: DataTest, relations: dict[str, DataFrame]) -> DataFrame:
    """One row (test_name, failures) for a test other than not_null."""
    df = relations[test.relation]
    if test.kind == "unique":
        bad = repeated_values(df, test.column)
    elif test.kind == "accepted_values":
        bad = rejected_values(df, test.column, US_STATE_CODES)
    elif test.kind == "relationships":
        parent, field = test.parent
        bad = orphans(df, test.column, relations[parent], field)
    else:
        raise ValueError(test.kind)
    return bad.agg(F.count("*").alias("failures")).select(F.lit(test.name).alias("test_name"), "failures")


def run_data_tests(relations: dict[str, DataFrame], tests=DATA_TESTS) -> DataFrame:
    """Run every test and report test_name, kind, relation, column_name, severity, failures, status.

    All tests run even when some fail; null checks of one relation share a scan.
    """
    counts = []
    by_relation: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.kind == "not_null":
            by_relation.setdefault(t.relation, []).append(t)
        else:
            counts.append(failure_count(t, relations))
    for relation, ts in by_relation.items():
        nulls = null_counts(relations[relation], relation, [t.column for t in ts])
        counts.append(
            nulls.select(
                F.concat(F.lit("not_null_"), F.col("relation"), F.lit("_"), F.col("column_name")).alias("test_name"),
                F.col("null_rows").alias("failures"),
            )
        )
    spark = next(iter(relations.values())).sparkSession
    meta = spark.createDataFrame(
        [(t.name, t.kind, t.relation, t.column, t.severity) for t in tests],
        "test_name string, kind string, relation string, column_name string, severity string",
    )
    report = meta.join(union_all(counts), on="test_name", how="left")
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.select(
        "test_name", "kind", "relation", "column_name", "severity",
        F.col("failures").cast("bigint").alias("failures"), status.alias("status"),
    )


def enforce_primary_key(batch: DataFrame, target: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into rows that may be appended to ``target`` and refused rows with a reason.

    Refused: a null key part ('null_key'), a key that occurs more than once in the
    batch ('repeated_key'), or a key already stored in ``target`` ('stored_key').
    The stored check reads ``target``'s key columns filtered by the batch's keys.
    """
    from orderflow.operators.joins import semi_join_filtered

    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = batch.where(~null_key)
    stored = semi_join_filtered(target.select(*keys), keyed, keys).distinct().withColumn("_stored", F.lit(True))
    per_key = keyed.groupBy(*keys).agg(F.count("*").alias("_n"))
    counted = keyed.join(per_key, on=keys).join(stored, on=keys, how="left")
    reason = F.when(F.col("_n") > 1, F.lit("repeated_key")).when(F.col("_stored").isNotNull(), F.lit("stored_key"))
    decided = counted.withColumn("reason", reason).drop("_n", "_stored")
    accepted = decided.where(F.col("reason").isNull()).drop("reason")
    refused = decided.where(F.col("reason").isNotNull()).unionByName(
        batch.where(null_key).withColumn("reason", F.lit("null_key"))
    )
    return accepted, refused
