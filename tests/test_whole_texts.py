"""JSON texts count only as a whole; loads append; long chains of links end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderflow.functions.json import variant_map
from orderflow.operators.components import connected_components


def test_only_one_whole_object_is_read(spark):
    texts = {
        '{"a":1}': True, ' {"a":1}\n': True, '{"a":1,"a":2}': True, "{}": True,
        '{"a":1}{"b":2}': False, '{"a":1} xyz': False, '{"a":1}]': False, '{"a":1},{"b":2}': False, "{'a':1}": False,
        '{"a":NaN}': False, '{"a":1': False, "[]": False, "null": False, "": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", variant_map(F.col("t")).isNotNull()).collect()
    assert {t: read for t, read in rows} == texts


def test_a_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(300)] + [("x", "y"), ("z", "z")], "a string, b string")
    got = dict(connected_components(edges).collect())
    assert got == {f"{i:04}": "0000" for i in range(301)} | {"x": "x", "y": "x"}
