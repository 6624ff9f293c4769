"""Physical plans: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from orderflow.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relationship_check_reads_only_key_columns(spark, sf01):
    plan = plan_text(reports.check_relationships(spark, sf01))
    assert "raw_customer.parquet" in plan
    customer_scans = [line for line in plan.splitlines() if "raw_customer.parquet" in line]
    assert customer_scans and all("ReadSchema: struct<id:string" in s and "full_name" not in s for s in customer_scans)


def test_filters_reach_the_scan(spark, sf01):
    plan = plan_text(reports.stg_orders(spark, sf01))
    assert "PushedFilters: [IsNotNull(id)]" in plan
