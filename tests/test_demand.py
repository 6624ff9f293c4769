"""Demand forecasts: exact on made-up lines, and no worse than the plain mean on the test tables."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from orderflow.operators import demand
from orderflow.operators.demand import forecast_demand, recommend_products
from orderflow.plans.reports import forecast_product_demand

from tests.conftest import data_root

SCHEMA = "product string, quantity int, created_date timestamp_ntz"


def test_weeks_and_parts(spark):
    """Made-up lines: two units each week, one product sold only long ago, one only in the unfinished week."""
    monday = datetime(2026, 3, 2, 23, 59)
    lines = [("steady", 1, monday - timedelta(days=7 * i + d)) for i in range(40) for d in (0, 1)]
    lines += [("old", 9, monday - timedelta(days=400)), ("new", 5, monday), ("none", 5, None)]
    rows = forecast_demand(spark.createDataFrame(lines, SCHEMA)).collect()
    assert {r.product for r in rows} == {"steady", "old", "new"} and len(rows) == 48
    last = date(2026, 2, 23)
    for r in rows:
        place = (r.week_start - last).days // 7
        assert r.week_start.weekday() == 0 and -8 < place <= 8 and r.part == ("future" if place > 0 else "test")
        assert r.actual_units == (None if place > 0 else 2 if r.product == "steady" else 0)
        assert r.forecast_units == (2 if r.product == "steady" else 0)
    assert forecast_demand(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_error_against_the_mean_of_eight_weeks(spark, scale):
    folder = os.path.join(data_root(), scale)
    from orderflow.plans.shop import Shop

    rows = [r for r in forecast_product_demand(spark, folder).collect() if r.part == "test"]
    first = min(r.week_start for r in rows)
    before = defaultdict(int)
    for r in Shop(spark, folder).fact_order_line.where("created_date is not null").collect():
        if timedelta(0) < first - r.created_date.date() <= timedelta(weeks=8):
            before[r["product"]] += r.quantity
    ours = sum((r.actual_units - r.forecast_units) ** 2 for r in rows)
    plain = sum((r.actual_units - before[r["product"]] / 8) ** 2 for r in rows)
    assert ours <= 1.05 * plain


@pytest.mark.parametrize("share", [demand.SHARE, 40])
def test_recommendations_are_scored_inside_tasks(spark, monkeypatch, share):
    """Made-up purchases in one share and in many: the exact best products, without a shuffled row for each score."""
    monkeypatch.setattr(demand, "SHARE", share)
    bought = {f"c{i}": {f"p{i * j % 23}" for j in range(1, 2 + i % 5)} for i in range(60)}
    lines = spark.createDataFrame([(c, p) for c, own in bought.items() for p in own] + [(None, "p1"), ("", "p2")], "customer_id string, product string")
    catalogue = spark.createDataFrame([(f"p{i}",) for i in range(20)] * 2, "product_name string")
    result = recommend_products(lines, catalogue, 3)
    expected = set()
    for customer, own in bought.items():
        scores = {p: sum(len(own & other) for c, other in bought.items() if p in other) for p in {f"p{i}" for i in range(20)} - own}
        best = sorted((-score, p) for p, score in scores.items() if score)[:3]
        expected |= {(customer, rank, p, -below) for rank, (below, p) in enumerate(best, 1)}
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()
