"""Merged fact tables equal a rebuild, and only what changed is worked out again."""

from __future__ import annotations

from orderflow.plans import warehouse
from orderflow.plans.shop import Shop
from orderflow.sources.warehouse import PARTITION, WAREHOUSE_TABLES

BASKET = '{"Tee": 2.5, "Sock": 1}'


def order(order_id, day="2026-01-05", customer="c1", quantity=BASKET):
    return (order_id, day and f"{day} 10:00:00", customer, BASKET, quantity)


def customer(customer_id, city="Bay"):
    return (customer_id, "2026-01-01 09:00:00", "A B", None, "A", "B", "1 X", "1", "X", city, "1", "UT")


def test_merges_equal_rebuilds(spark, tmp_path):
    """Made-up orders: changed, moved to another month, gone, repeated, refused, and with a customer who moved."""
    orders, customers = (WAREHOUSE_TABLES[name] for name in ("staging.orders", "staging.customer"))
    builds = [
        ([order("o1"), order("o2"), order("o3", None), order("o4"), order("o4"), order("o5", customer="c2")], [customer("c1"), customer("c2")]),
        ([order("o1", quantity='{"Tee": 1}'), order("o2", "2026-02-05"), order("o4"), order("o6"), order("o5", customer="c2")],
         [customer("c1"), customer("c2", "Dale")]),
        ([order("o1", quantity='{"Tee": 1}'), order("o2"), order("o2", "2026-03-01"), order(None), order("o7", customer=None)],
         [customer("c2", None), customer("c3"), customer("c3", "Dale")]),
    ]
    changes = []
    for i, (order_rows, customer_rows) in enumerate(builds):
        shop = Shop(spark, raw_orders=spark.createDataFrame(order_rows, orders), raw_customer=spark.createDataFrame(customer_rows, customers))
        if i == 0:
            warehouse.refresh_fact_tables(spark, shop, str(tmp_path))
        for _ in range(2):
            changes.append([tuple(r)[1:] for r in warehouse.merge_fact_tables(spark, shop, str(tmp_path)).collect()])
        for name, want in (("customer", shop.fact_customer), ("orders", shop.fact_orders), ("order_line", shop.fact_order_line)):
            stored = spark.table(f"fact.{name}").drop(PARTITION)
            assert sorted(map(str, stored.collect())) == sorted(map(str, want.collect())), name
    none = [(0, 0, 0)] * 3
    assert changes[:2] == [none, none] and changes[3] == changes[5] == none
    assert changes[2] == [(0, 1, 0), (2, 3, 3), (1, 3, 1)]

    # An unchanged order is not evaluated: its basket is not read again.
    bad = order("o9")[:3] + ("no basket", BASKET)
    warehouse.publish_table(spark, "fact.order_digests", warehouse.row_digests(
        spark.createDataFrame([*order_rows, bad], orders)).selectExpr("*", "'all' as part"), str(tmp_path))
    shop = Shop(spark, raw_orders=spark.createDataFrame([*order_rows, bad, order("o8")], orders), raw_customer=shop.raw_customer)
    assert warehouse.merge_fact_tables(spark, shop, str(tmp_path)).where("table_name = 'fact.orders'").first().inserted == 1
