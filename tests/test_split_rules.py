"""Name and address splitting agree with a plain statement of the token rules on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.functions.parts import NO_STREET_NUMBER, flatten_address, split_address, split_name


def name_rule(name):
    if name is None:
        return ("", "", "")
    t = name.split(" ")
    k = 1 if "." in t[0] else 0

    def tok(i):
        return t[i] if i < len(t) else None

    return (t[0] if k else "", tok(k), tok(k + 1))


def address_rule(address):
    a = "" if address is None else address.replace("\n", " ")
    first = a.split(" ")[0]
    number = int(first) if re.fullmatch(r"[+-]?[0-9]+", first) and abs(int(first)) < 2**63 else NO_STREET_NUMBER
    h = a.split(",")[0].split(" ")
    street = " ".join(h[1:-1]) if len(h) >= 3 else ""
    parts = a.split(",")
    r = parts[1] if len(parts) > 1 else ""
    words = re.findall(r"[^ \t\n\x0b\f\r]+", r)
    postcode = words[-1] if words else ""
    state = words[0] if words else ""
    return (number, street, h[-1], postcode, state)


# Text made of the characters that matter to the rules, plus some letters.
pieces = st.sampled_from([" ", "  ", ".", ",", "\n", "\t", "12", "007", "-3", "Dr.", "Ann", "Lee", "Box", "é", "CA",
                          "97301", "APO", "\r"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=10).map("".join))


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_split_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    names = split_name(F.col("t"))
    addr = split_address(flatten_address(F.col("t")))
    got = df.select(
        "t", *[names[k].alias(k) for k in ("salulation", "first_name", "last_name")],
        *[addr[k].alias(k) for k in ("street_number", "street_name", "city", "postcode", "state")],
    ).collect()
    for r in got:
        assert (r.salulation, r.first_name, r.last_name) == name_rule(r.t), r.t
        assert (r.street_number, r.street_name, r.city, r.postcode, r.state) == address_rule(r.t), r.t
