"""Operators that compare rows with each other, against brute force over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderflow.llm import line_dedup, near_duplicates, quote_links, top_products
from orderflow.operators.sequences import latest_within_key


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies and near copies of made-up texts, with short, empty, blank and null ones."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows: list[str | None] = [None, "", " \n ", "a b c", "A B\tC", "one two three four five"]
    for _ in range(6):
        base = pick.choices(words, k=120)
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            rows.append("\n".join(" ".join(copy[i : i + 20]) for i in range(0, 120, 20)))
    return rows


def sets_of(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_classes(spark, texts):
    ids = list(range(len(texts)))
    group = dict(zip(ids, ids))
    sets = list(map(sets_of, texts))
    for a in ids:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    rows = spark.createDataFrame(list(zip(ids, texts)) + [(None, "w1 w2")], "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows).collect()
    assert {r.doc_id: r.component_id for r in got} == group and len(got) == len(ids)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicates(rows.where("false")).isEmpty()


def test_repeated_lines_go(spark, texts):
    earlier, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(line.encode().lower().split())
            repeats = bool(words) and any(100 * len(words & x) >= 80 * len(words | x) for x in earlier)
            if words:
                earlier.append(words)
            if not repeats:
                kept.append(line)
        left = "\n".join(kept)
        if left == text or text is None or left.split():
            want[i] = text if text is None else left
    rows = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, gone string")
    got = line_dedup.deduplicate_lines(rows).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.gone == "x" and r.n_chars == (None if r.text is None else len(r.text)) for r in got if r.n_removed)
    assert line_dedup.deduplicate_lines(rows.where("false")).isEmpty()


@pytest.mark.parametrize(("tile", "many"), [(1 << 12, 1000), (16, 1000), (16, 20)])
def test_large_groups_of_variants(spark, monkeypatch, tile, many):
    """Made-up variants of one line, some similar to none but a late one: equal to brute force, however they are sliced."""
    monkeypatch.setattr(line_dedup, "TILE", tile)
    monkeypatch.setattr(line_dedup, "MANY", many)
    pick = random.Random(8)
    base = [f"w{i}" for i in range(30)]
    lines = []
    for _ in range(400):
        line = list(base)
        for at in pick.sample(range(30), pick.choice([2, 3, 4, 5, 6])):
            line[at] = f"x{pick.randrange(60)}"
        lines.append(" ".join(line))
    sets = [frozenset(line.split()) for line in lines]
    want = {i for i, x in enumerate(sets) if any(100 * len(x & y) >= 80 * len(x | y) for y in sets[:i])}
    rows = spark.createDataFrame([(i, line.encode()) for i, line in enumerate(lines)], "doc_id long, text binary").repartition(5)
    assert {r.doc_id for r in line_dedup.repeated_lines(rows).collect()} == want and len(want) < 390


def test_short_lines_that_repeat_go(spark):
    # Made-up texts: lines of one and two words, and a paragraph written without spaces.
    texts = ["The end\nfirst", "the END", "春眠不覚暁処処聞啼鳥\nThe end.\n\nnew", "春眠不覚暁処処聞啼鳥\nend", "first\nfirst\nlast one"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for percent in (80, 60, 100):
        got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.deduplicate_lines(rows, percent).collect()}
        assert got == {0: (texts[0], 0), 2: (texts[2], 0), 3: ("end", 1), 4: ("last one", 2)}


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 7)
    pick = random.Random(6)
    rows = [(i, [pick.randint(-9, 9) * (1 + i % 5) for _ in range(6)]) for i in range(600)]
    rows += [(i, [9, 9, 9, 9, 9, 9]) for i in range(600, 900)] + [(900, []), (901, [50])]
    vectors = spark.createDataFrame(rows + [(902, None), (903, [1, None]), (None, [1])], "vec_id long, vector array<long>")
    got = top_products.top_products(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()
    want = []
    for i, q in rows:
        if i % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)[:5]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_conversations_from_quotes(spark):
    # Made-up messages for the test.
    rows = [
        (1, "user", "How do I sort?\nThanks"), (2, "helper", "> how do I  sort?\n> Thanks\n\nUse order by."),
        (3, "user", ">> How do I sort?\n> Use order by.\nGreat"), (4, "user", "Thanks"), (5, None, None),
        (6, "helper", "> unknown words\nHello"), (6, "helper", "> unknown words\nHello"), (7, "user", "> Hello"),
    ]
    got = quote_links.linked_conversations(spark.createDataFrame(rows, "message_id long, role string, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 1, None, "user", "How do I sort?\nThanks"), (1, 2, 2, 1, "helper", "Use order by."),
        (1, 3, 3, 2, "user", "Great"), (4, 1, 4, None, "user", "Thanks"), (5, 1, 5, None, None, ""),
        (6, 1, 6, None, "helper", "Hello"), (6, 2, 7, 6, "user", ""),
    ]


def test_replies_stay_in_their_copy_of_a_conversation(spark):
    # Made-up messages: a conversation and its copy, then two at once with the same short answer.
    talk = [("user", "How do I sort?"), ("helper", "> How do I sort?\n\nUse order by."),
            ("user", ">> How do I sort?\n> Use order by.\n\nThanks")]
    rows = [(i, *turn) for i, turn in enumerate(talk + talk, 1)] + [
        (11, "user", "Is it red?"), (12, "user", "Is it blue?"), (13, "helper", "> Is it red?\nYes"),
        (14, "helper", "> Is it blue?\nYes"), (15, "user", ">> Is it red?\n> Yes\nGood")]
    got = quote_links.linked_conversations(spark.createDataFrame(rows, "message_id long, role string, text string"))
    assert {r.message_id: r.parent_id for r in got.collect()} == {
        1: None, 2: 1, 3: 2, 4: None, 5: 4, 6: 5, 11: None, 12: None, 13: 11, 14: 12, 15: 13}


def test_deeper_quotes_link_where_the_answered_message_is_missing(spark):
    # Made-up messages: the one that 2 answers is missing, the one that 4 answers is empty.
    rows = [(1, "user", "Is it red?"), (2, "user", ">> Is it red?\n> It may be.\nGood"), (3, "helper", None),
            (4, "user", ">>> Is it red?\n>> Good\n> \nHello?"), (5, "user", ">> Never seen\n> Nor this\nNew")]
    got = quote_links.linked_conversations(spark.createDataFrame(rows, "message_id long, role string, text string"))
    assert {r.message_id: r.parent_id for r in got.collect()} == {1: None, 2: 1, 3: None, 4: 2, 5: None}


def test_latest_value_across_partitions(spark):
    rows = [(k, i, i if i % 7 == 3 else None) for k, n in ((1, 5), (2, 300), (3, 2), (4, 40)) for i in range(n)]
    frame = spark.createDataFrame(rows, "k int, i int, v int")
    for r in latest_within_key(frame, "k", ["i"], "v", partitions=9).collect():
        assert r._latest == max((i for i in range(r.i + 1) if i % 7 == 3), default=None)


def test_similar_lines_share_a_first_step():
    """Made-up lines of random words: any two of a similarity of 0.8 must meet under a step."""
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    counts = random.integers(0, 50, line_dedup.COUNT_SLOTS)
    for _ in range(400):
        size = int(random.integers(3, 60))
        one = set(random.choice(words, size, replace=False))
        other = set(random.permutation(sorted(one))[: size - int(random.integers(0, 1 + size // 8))])
        other |= set(random.choice(words, int(random.integers(0, 1 + size // 8))))
        if min(len(one), len(other)) < 3 or 100 * len(one & other) < 80 * len(one | other):
            continue
        lines = line_dedup.Lines([1, 2], [" ".join(x).encode() for x in (one, other)], counts)
        steps = lines.first_steps(lines.sizes + (-60 * lines.sizes) // 100 + 1).to_pylist()
        assert set(steps[0]) & set(steps[1])


def test_short_lines_of_one_size_are_no_candidates():
    """Made-up lines under one step, with equal parity maps: different sets of five words each cannot reach 80 percent."""
    def found(*sizes: int) -> list[list[int]]:
        rows = {name: np.zeros(len(sizes), np.int64) for name in ("step", "cell", "place", "line_no", "after_doc", "after_line", *line_dedup.PARITY)}
        rows |= {"size": np.array(sizes), "doc_id": np.arange(len(sizes)), "sought": np.ones(len(sizes), bool), "after": np.full(len(sizes), -1)}
        return line_dedup.candidates(rows, 80, 8).tolist()

    assert found(5, 5, 5) == [[], [], []]
    assert found(5, 6) == found(20, 20) == [[1], [0], [0]]


@pytest.mark.parametrize("tile", [1 << 12, 30])
def test_lines_that_meet_by_chance_are_left_out(monkeypatch, tile):
    """Made-up lines under shared steps: only those pass that sizes and parity maps let be similar, or whose step is a large one."""
    monkeypatch.setattr(line_dedup, "TILE", tile)
    random = np.random.default_rng(1)
    step, size = random.integers(-20, 20, 800), random.integers(3, 40, 800)
    parity = random.integers(0, 1 << 62, 800).astype(np.uint64)
    parity[1::9], size[1::9] = parity[:-1:9] ^ np.uint64(8), size[:-1:9] + 1
    step[1::9] = step[:-1:9]
    order = np.lexsort((size, step))
    step, size, parity = step[order], size[order], parity[order]

    def similar(i: int, j: int) -> bool:
        both, (low, high) = int(size[i] + size[j]), sorted((int(size[i]), int(size[j])))
        apart = max(int(parity[i] ^ parity[j]).bit_count(), 1 + (low == high))
        return 100 * low >= 80 * high and 100 * (both - apart) >= 80 * (both + apart)

    under = [np.flatnonzero(step == x) for x in step]
    want = [len(rows) > tile or any(i != j and similar(i, j) for j in rows) for i, rows in enumerate(under)]
    assert line_dedup.possible(step, size, parity, 80).tolist() == want and 0 < sum(want) < 800
