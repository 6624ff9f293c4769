"""A write that stops anywhere leaves its table wholly old or wholly new, and can be run again."""

from __future__ import annotations

import os

import pytest
from orderflow.sources import warehouse

SCHEMA = "n int, part string"


class Stopped(Exception):
    pass


def rows(spark, name: str) -> list[tuple]:
    return sorted(tuple(row) for row in spark.table(name).collect())


def stops(spark, monkeypatch, name: str, write, before: list[tuple], after: list[tuple]) -> None:
    """Stop ``write`` before each of its catalog statements in turn; then let it finish."""
    run, statements = type(spark).sql, []
    for allowed in range(100):
        statements.clear()

        def limited(session, text, *args, **kwargs):
            if text.split()[0] in ("ALTER", "CREATE", "DROP"):
                statements.append(text)
                if len(statements) > allowed:
                    raise Stopped
            return run(session, text, *args, **kwargs)

        with monkeypatch.context() as patched:
            patched.setattr(type(spark), "sql", limited)
            try:
                write()
                break
            except Stopped:
                pass
        assert rows(spark, name) in (before, after)
    assert rows(spark, name) == after and allowed > 0


@pytest.fixture
def table(spark, tmp_path) -> tuple[str, str, list[tuple]]:
    """A table of three partitions, its root folder and its rows."""
    root, name = str(tmp_path), "switches.probe"
    warehouse.ensure_database(spark, "switches", root)
    before = [(1, "a"), (2, "a"), (3, "b"), (4, "c")]
    warehouse.publish_table(spark, name, spark.createDataFrame(before, SCHEMA), root)
    return name, root, before


def test_whole_table(spark, monkeypatch, table):
    name, root, before = table
    after = [(5, "a"), (6, "d")]
    new = spark.createDataFrame(after, SCHEMA)
    stops(spark, monkeypatch, name, lambda: warehouse.publish_table(spark, name, new, root), before, after)


def test_several_partitions(spark, monkeypatch, table):
    name, root, before = table
    new = spark.createDataFrame([(1, "b"), (7, "d")], SCHEMA)
    after = [(1, "b"), (4, "c"), (7, "d")]
    stops(spark, monkeypatch, name, lambda: warehouse.replace_partitions(spark, name, new, ["a", "b", "d"], root), before, after)


@pytest.mark.parametrize("part", ["a", "z"])
def test_one_partition(spark, monkeypatch, table, part):
    name, root, before = table
    after = sorted([row for row in before if row[1] != part] + [(9, part)])
    new = spark.createDataFrame([(9,)], "n int")
    stops(spark, monkeypatch, name, lambda: warehouse.replace_partition(spark, name, new, part, root), before, after)


def test_compaction(spark, monkeypatch, table):
    name, root, _ = table
    spark.table(name).createOrReplaceTempView("probe_before")
    before = sorted(n for n, _ in rows(spark, name))
    run = type(spark).sql
    for allowed in range(4):
        count = iter(range(100))

        def limited(session, text, *args, **kwargs):
            if text.split()[0] in ("ALTER", "CREATE") and next(count) >= allowed:
                raise Stopped
            return run(session, text, *args, **kwargs)

        with monkeypatch.context() as patched:
            patched.setattr(type(spark), "sql", limited)
            try:
                warehouse.compact_batches(spark, name, root, keep_last=1, prefix="")
            except Stopped:
                pass
        assert sorted(n for n, _ in rows(spark, name)) == before
    assert warehouse.compact_batches(spark, name, root, keep_last=1, prefix="") in (0, 2)
    assert sorted(n for n, _ in rows(spark, name)) == before
