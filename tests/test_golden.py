"""Hand-derived cases: name and address splitting, the staging models, data tests and strict parsing."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderflow.functions.parts import flatten_address, split_address, split_name
from orderflow.operators import checks, documents, facts, staging
from orderflow.plans.shop import Shop

NAMES = [
    ("Ann Lee", "", "Ann", "Lee"),
    ("Dr. Ann Lee", "Dr.", "Ann", "Lee"),
    ("Ann Lee Jr.", "", "Ann", "Lee"),
    ("Miss Ann Lee", "", "Miss", "Ann"),
    ("Ann  Lee", "", "Ann", ""),
    ("Cher", "", "Cher", None),
    ("Dr. Lee", "Dr.", "Lee", None),
    (None, "", "", ""),
    ("\tAnn Lee", "", "\tAnn", "Lee"),
]

ADDRESSES = [
    ("12 Oak Street Salem, OR 97301", 12, "Oak Street", "Salem", "97301", "OR"),
    ("007 Elm Road Apt. 4 New Haven, CT 06510", 7, "Elm Road Apt. 4 New", "Haven", "06510", "CT"),
    ("PSC 1234, Box 5678 APO AE 09012", 9999999999, "", "1234", "09012", "Box"),
    ("USS Ray FPO AP 96601", 9999999999, "Ray FPO AP", "96601", "", ""),
    ("5 Bay Ponce,", 5, "Bay", "Ponce", "", ""),
    ("1 A St, Reno, NV 89501", 1, "A", "St", "Reno", "Reno"),
    ("", 9999999999, "", "", "", ""),
    ("12 Oak St\nSalem, OR 97301", 12, "Oak St", "Salem", "97301", "OR"),
]


def test_split_names(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAMES], "full_name string")
    parts = split_name(F.col("full_name"))
    got = df.select("full_name", *[parts[k].alias(k) for k in ("salulation", "first_name", "last_name")]).collect()
    assert [tuple(r) for r in got] == NAMES


def test_split_addresses(spark):
    df = spark.createDataFrame([(a,) for a, *_ in ADDRESSES], "full_address string")
    parts = split_address(flatten_address(F.col("full_address")))
    got = df.select(*[parts[k].alias(k) for k in ("street_number", "street_name", "city", "postcode", "state")])
    assert [tuple(r) for r in got.collect()] == [tuple(x[1:]) for x in ADDRESSES]


def _raw_customer(spark):
    # Made-up customers for the test.
    rows = [
        ("c1", " Ann Lee ", "or"), ("c2", None, None), ("c3", "Bo Kim", "Box"), ("c4", "Cy Poe", ""),
        ("c5", "Di Fox", " CA"), ("c6", "Ed Paz", "PR"), ("c6", "Ed Paz", "PR"), (None, "Flo Orr", "TX"),
    ]
    cols = ["created_time", "salulation", "first_name", "last_name", "full_address", "street_number", "street_name",
            "city", "postcode"]
    df = spark.createDataFrame(rows, "id string, full_name string, state string")
    return df.select("id", *[F.lit(None).cast("string").alias(c) for c in cols[:1]], "full_name",
                     *[F.lit(None).cast("string").alias(c) for c in cols[1:]], "state")


def _raw_orders(spark):
    # Made-up orders for the test.
    rows = [
        ("o1", "2026-03-08 02:30:00.123456", "c1", '{"Boots":1500.0,"Shirt":430.0}', '{"Shirt":1,"Boots":2}'),
        ("o2", "2026-03-08 10:00:00", "c3", '{"Tee":190.0,"Hat":1.005}', '{"Hat":2.5,"Bag":1}'),
        ("o3", "2026-03-08 10:00:00", "c9", "{}", "{}"),
        ("o4", None, "c1", '{"Tee":190.0}', None),
        ("o5", "2026-03-08 10:00:00", None, '{"Tee":100,"Tee":180.0}', '{"Tee":1}'),
        (None, "2026-03-08 10:00:00", "c1", '{"Tee":190.0}', '{"Tee":1}'),
    ]
    return spark.createDataFrame(
        rows, "id string, created_date string, customer_id string, order_products string, order_quantity string"
    )


def _products(spark):
    rows = [("1", "Boots", "1500", "footwear"), ("2", "Bag", "1300", "accessories"), ("3", " Shirt ", "430", "tops"),
            ("4", "Trouser", "549", "bottoms"), ("5", "Tee", "190", "tops")]
    return spark.createDataFrame(rows, "product_id string, product_name string, price string, category string")


@pytest.fixture()
def shop(spark):
    return Shop(spark, raw_orders=_raw_orders(spark), raw_customer=_raw_customer(spark), products=_products(spark))


def test_stg_customer_keeps_and_cleans(shop):
    got = sorted((r.customer_id, r.full_name, r.state) for r in shop.stg_customer.collect())
    assert got == [("c1", "Ann Lee", "OR"), ("c2", None, None), ("c4", "Cy Poe", ""), ("c6", "Ed Paz", "PR"),
                   ("c6", "Ed Paz", "PR")]
    rejects = staging.stg_customer_rejects(shop.raw_customer).collect()
    assert sorted((r.id or "", r.reason) for r in rejects) == [("", "null_id"), ("c3", "state_too_long"),
                                                              ("c5", "state_too_long")]


def test_stg_order_lines(shop):
    got = sorted(
        (r.order_id, r.customer_id, r.product_id, r.product_name, r.unit_price, r.quantity, r.line_total)
        for r in shop.stg_order_lines.collect()
    )
    assert got == [
        ("o1", "c1", 1, "Boots", Decimal("1500.00"), 2, Decimal("3000.00")),
        ("o1", "c1", 3, "Shirt", Decimal("430.00"), 1, Decimal("430.00")),
        ("o2", "c3", None, "Hat", Decimal("1.01"), 3, Decimal("3.03")),
        ("o5", None, 5, "Tee", Decimal("180.00"), 1, Decimal("180.00")),
    ]


def test_fact_order_costs(shop):
    got = {r.id: r.cost for r in shop.fact_orders.collect()}
    assert got == {"o1": 3430.0, "o2": 3.03, "o3": None, "o4": None, "o5": 180.0}


def test_seventeen_data_tests(shop):
    relations = {"raw_customer": shop.raw_customer, "raw_orders": shop.raw_orders,
                 "stg_customer": shop.stg_customer, "stg_orders": shop.stg_orders}
    got = {r.test_name: (r.failures, r.status) for r in checks.run_data_tests(relations).collect()}
    expected = {
        "unique_raw_customer_id": 1, "not_null_raw_customer_id": 1, "accepted_values_raw_customer_state": 5,
        "unique_raw_orders_id": 0, "not_null_raw_orders_id": 1, "not_null_raw_orders_customer_id": 1,
        "relationships_raw_orders_customer_id": 1, "unique_stg_customer_customer_id": 1,
        "not_null_stg_customer_customer_id": 0, "not_null_stg_customer_full_name": 1,
        "accepted_values_stg_customer_state": 2, "unique_stg_orders_order_id": 0, "not_null_stg_orders_order_id": 0,
        "not_null_stg_orders_created_at": 1, "not_null_stg_orders_customer_id": 1,
        "not_null_stg_orders_order_quantity": 1, "relationships_stg_orders_customer_id": 2,
    }
    assert {k: v[0] for k, v in got.items()} == expected
    assert got["accepted_values_stg_customer_state"][1] == "warn"
    assert got["unique_raw_orders_id"][1] == "pass"
    assert got["unique_raw_customer_id"][1] == "fail"


@pytest.mark.parametrize(
    "created, products, quantities",
    [
        ("", '{"a":1}', '{"a":1}'),
        ("2026-03-08 10:00:00", "", '{"a":1}'),
        ("2026-03-08 10:00:00", "{x", '{"a":1}'),
        ("2026-03-08 10:00:00", "[1]", '{"a":1}'),
        ("2026-03-08 10:00:00", '{"a":true}', '{"a":1}'),
        ("2026-03-08 10:00:00", '{"a":1e9}', '{"a":1}'),
        ("2026-03-08 10:00:00", '{"a":"3"}', '{"a":1}'),
        ("2026-03-08 10:00:00", '{"a":1}', '{"a":1e10}'),
    ],
)
def test_bad_order_text_fails_the_job(spark, created, products, quantities):
    raw = spark.createDataFrame([("o1", created, "c1", products, quantities)],
                                "id string, created_date string, customer_id string, order_products string, "
                                "order_quantity string")
    with pytest.raises(PySparkException):
        staging.stg_orders(raw).collect()


def test_refused_keys(spark):
    df = spark.createDataFrame([("k1", "a"), ("k1", "a"), ("k2", "a"), ("k2", "b"), (None, "c")], "k string, v string")
    r = facts.one_row_per_key(df, "k")
    assert [tuple(x) for x in r.accepted.collect()] == [("k1", "a")]
    assert sorted(tuple(x) for x in r.refused.collect()) == [("k2", "a"), ("k2", "b")]


def test_pack_baskets_later_pick_wins(spark):
    # Made-up basket picks for the test.
    picks = spark.createDataFrame(
        [("r1", "c1", 1, "Tee", 10.0, 1), ("r1", "c1", 2, "Tee", 12.0, 2), ("r1", "c2", 3, "Hat", 5.0, None),
         ("r1", "c1", 3, "Hat", 5.0, None), ("r2", "c3", 1, None, 1.0, 1)],
        "order_ref string, customer_id string, seq int, product_name string, unit_price double, quantity int",
    ).withColumn("picked_at", F.current_timestamp())
    got = {r.order_ref: r for r in documents.pack_baskets(picks).collect()}
    assert got["r1"].order_products == {"Tee": 12.0, "Hat": 5.0}
    assert got["r1"].order_quantity == {"Tee": 2, "Hat": None}
    assert got["r1"].customer_id == "c2" and got["r1"].n_products == 2
    assert got["r2"].order_products == {} and got["r2"].n_products == 0
