"""Jobs without a fixed answer, checked against brute force, exact counts or held-out accuracy."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from orderflow.operators import analytics, linkage
from orderflow.plans import feeds, reports
from orderflow.plans.shop import Shop

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_approx_distinct_customers_within_five_percent(spark, sf01):
    orders = Shop(spark, sf01).order_detail
    approx = {r.order_date: r for r in analytics.approx_distinct_customers_daily(orders).collect()}
    exact = (orders.where(F.col("created_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy(F.to_date("created_date").alias("d")).agg(F.count_distinct("customer_id").alias("n"),
                                                                  F.count("*").alias("orders")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert approx[r.d].orders == r.orders
        assert abs(approx[r.d].approx_customers - r.n) <= 0.05 * r.n


def _exact_quantile(values: list[float], q: float) -> float:
    values = sorted(values)
    need = math.ceil(q * len(values))
    return values[max(need, 1) - 1]


def test_approx_quantiles_within_stated_bounds(spark, sf01):
    shop = Shop(spark, sf01)
    got = {r.category: r for r in analytics.approx_line_value_quantiles(shop.line_detail, shop.stg_products).collect()}
    lines = analytics.with_category(shop.line_detail, shop.stg_products).select("category", "value").collect()
    by_cat: dict = {}
    for r in lines:
        by_cat.setdefault(r.category, []).append(r.value)
    for cat, values in by_cat.items():
        values.sort()
        row = got[cat]
        assert row.lines == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = _exact_quantile(values, q)
            close = abs(v - exact) <= 0.05 * abs(exact)
            rank_ok = v in values and abs(values.index(v) - values.index(exact)) <= 0.01 * len(values) + 1
            assert close or rank_ok, (cat, q, v, exact)


def test_approx_top_products_bounds(spark, sf01):
    lines = Shop(spark, sf01).line_detail
    got = analytics.approx_top_products(lines).collect()
    exact = {r.product: r.u for r in lines.groupBy("product").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.approx_units - exact[r.product]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    returned = {r.product for r in got}
    for p, u in exact.items():
        if u > twentieth + 2 * 0.001 * total:
            assert p in returned


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict = {}
    for c, k in edges:
        by_key.setdefault(k, []).append(c)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_households_equal_brute_force_components(spark, sf01):
    stg = Shop(spark, sf01).stg_customer
    got = {r.customer_id: (r.household_id, r.household_size) for r in linkage.household_linkage(stg).collect()}
    nodes = [r.customer_id for r in stg.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().collect()]
    edges = [(r.customer_id, r.key) for r in linkage.household_edges(stg).collect()]
    roots = _components(nodes, edges)
    sizes: dict = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}


def test_households_on_chain_of_links(spark):
    # Made-up customers: c1-c2 share an address, c2-c3 a name and postcode, c4 alone.
    stg = spark.createDataFrame(
        [("c3", "Ann Lee", "2 Elm", "111"), ("c2", "ann  lee", "1 Oak", "111"), ("c1", "Bo Kim", "1 OAK", "222"),
         ("c4", "Cy Poe", "", "")],
        "customer_id string, full_name string, full_address string, postcode string",
    )
    got = {r.customer_id: (r.household_id, r.household_size) for r in linkage.household_linkage(stg).collect()}
    assert got == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3), "c4": ("c4", 1)}


def test_repeat_buyer_model_beats_chance_on_held_out_customers(spark, sf01):
    scored = reports.repeat_buyer_model(spark, sf01)
    rows = scored.collect()
    assert rows and all(0.0 <= r.reorder_probability <= 1.0 for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows)
    assert rows[0].holdout_auc > 0.5


def test_customer_documents(spark, sf01, tmp_path):
    docs = feeds.produce_customer_documents(spark, sf01, str(tmp_path / "customers")).collect()
    names = {r.signup_id: r for r in feeds.split_names(spark, sf01).collect()}
    addresses = {r.signup_id: r for r in feeds.split_addresses(spark, sf01).collect()}
    assert len(docs) == len(names)
    assert len({d.id for d in docs}) == len(docs) and all(UUID4.match(d.id) for d in docs)
    assert len({d.created_time for d in docs}) == 1
    assert re.match(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$", docs[0].created_time)
    for d in docs:
        n, a = names[d.signup_id], addresses[d.signup_id]
        assert (d.full_name, d.salulation, d.first_name, d.last_name) == (n.full_name, n.salulation, n.first_name,
                                                                          n.last_name)
        assert (d.full_address, d.street_number, d.street_name, d.city, d.postcode, d.state) == tuple(a)[1:]


def test_order_documents(spark, sf01, tmp_path):
    docs = feeds.produce_order_documents(spark, sf01, str(tmp_path / "orders")).collect()
    baskets = {r.order_ref: r for r in feeds.pack_baskets(spark, sf01).collect()}
    assert len(docs) == len(baskets)
    assert all(UUID4.match(d.id) and d.id != d.order_ref for d in docs)
    for d in docs:
        b = baskets[d.order_ref]
        assert (d.customer_id, d.order_products, d.order_quantity) == (b.customer_id, b.order_products, b.order_quantity)


def test_stg_order_lines_plan_parses_each_basket_once_without_shuffle(spark, sf01):
    plan = reports.stg_order_lines(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 2
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_running_within_key_spreads_a_hot_key(spark):
    from orderflow.operators.sequences import running_within_key

    # Made-up rows: key "hot" holds most rows, so it spans several range partitions.
    rows = [("hot", i, float(i % 7) if i % 5 else None) for i in range(500)]
    rows += [(f"k{i % 13}", i, float(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = {(r.k, r.t): (r._seq, r._prev, r._cum) for r in running_within_key(df, "k", ["t"], "v", partitions=7).collect()}
    expected = {}
    by_key: dict = {}
    for k, t, v in sorted(rows):
        prev = by_key.get(k)
        n, last, total = prev if prev else (0, None, None)
        total = total if v is None else (v if total is None else total + v)
        expected[(k, t)] = (n + 1, last, total)
        by_key[k] = (n + 1, t, total)
    assert got == expected


def test_refused_fact_keys_are_the_refused_keys(spark, odd):
    got = reports.refused_fact_keys(spark, odd).collect()
    shop = Shop(spark, odd)
    refused_customers = {r.customer_id for r in shop.customers.refused.select("customer_id").distinct().collect()}
    refused_orders = {r.order_id for r in shop.orders.refused.select("order_id").distinct().collect()}
    assert {r.key for r in got if r.table_name == "fact.customer"} == refused_customers
    assert {r.key for r in got if r.table_name == "fact.orders"} == refused_orders
    assert all(r.versions >= 2 and r.differing_columns for r in got)
