"""Operators that measure texts against the whole collection, compared with brute force over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from orderflow.llm import collocations, fingerprints, resampling


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts of few different words, near copies, and null, empty, blank and very long ones."""
    pick = random.Random(8)
    words = ["New", "York", "café", "漢字", "a", "the", "it's", "x1", "_", "\x1c", "over", "Ünder", *(f"w{i}" for i in range(40))]
    marks = [" ", " ", " ", "  ", "\t", "\n", ". ", "; ", "\r\n", "-"]
    rows: list[str | None] = [None, "", " \n\t", "...", "one", "One  TWO", "a b c d", "new york " * 3000]
    for _ in range(40):
        text = [pick.choice(words) + pick.choice(marks) for _ in range(pick.randint(1, 150))]
        text[pick.randrange(len(text))] = "New York City "
        rows += ["".join(text), "".join([*text, pick.choice(words)]), "".join(text)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile, radius", [(1 << 14, 4), (3, 4), (1 << 14, 12), (1 << 14, 0)])
def test_similar_fingerprints(spark, documents, texts, monkeypatch, tile, radius):
    monkeypatch.setattr(fingerprints, "TILE", tile)
    marks = [expected_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for a in group[:]:
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = documents.unionByName(documents.limit(5)).unionByName(documents.selectExpr("cast(null as long) doc_id", "text", "lang", "phrase"))
    got = {r.doc_id: r[1:] for r in fingerprints.similar_fingerprints(rows, radius).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in range(len(texts))}
    assert fingerprints.similar_fingerprints(documents.where("false")).isEmpty()


def test_groups_within_tiles_follow_links_of_links():
    chain = np.array([(1 << i) - 1 for i in range(60)], np.uint64)
    assert set(fingerprints.groups_within(chain, chain[::-1], 1)) == {0}
    assert list(fingerprints.groups_within(chain[:3], chain[50:53], 1)) == list(range(6))


def expected_phrases(texts, max_words, min_count, covered_percent, top):
    counts, totals = {}, Counter()
    for i, text in enumerate(texts):
        lang = ["und", "en", "de"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if len(p) > 1 and n >= min_count}
        scored = []
        for phrase, a in candidates.items():
            score, k = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            if not any(100 * n >= covered_percent * a and len(p) > len(phrase)
                       and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for p, n in candidates.items()):
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        rows += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                 for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("max_words, min_count, covered, top", [(3, 10, 50, 2000), (4, 3, 80, 7), (2, 1, 50, 2000)])
def test_collocations(documents, texts, monkeypatch, max_words, min_count, covered, top):
    monkeypatch.setattr(collocations, "MINED_AT_ONCE", 500)
    monkeypatch.setattr(collocations, "COUNTED_AT_ONCE", 50)
    got = collocations.collocations(documents, max_words, min_count, covered, top).collect()
    assert sorted(map(tuple, got)) == sorted(expected_phrases(texts, max_words, min_count, covered, top))


def test_collocations_of_no_texts(documents):
    assert collocations.collocations(documents.where("false")).isEmpty()


def features(text: str | None, max_words: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_words", [1, 3])
def test_run_crcs_equal_those_of_the_runs(texts, max_words):
    for text in [*texts, "z" * 70_000 + " end"]:
        n_words, crcs = resampling.run_crcs((text or "").encode(), max_words)
        assert n_words == len(features(text, 1))
        assert crcs.tolist() == [crc32(feature.encode()) for feature in features(text, max_words)]


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (2, 50)])
def test_importance_resampling(spark, documents, texts, max_words, buckets):
    target = ["New York over under", None, "w1 w2 w3 new york"]

    def counted(rows):
        return Counter(crc32(f.encode()) % buckets for text in rows for f in features(text, max_words))

    raw, wanted = counted(texts), counted(target)
    all_raw, all_wanted = raw.total(), wanted.total()
    rows = []
    for i, text in enumerate(texts):
        found = [crc32(f.encode()) % buckets for f in features(text, max_words)]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (all_raw + buckets) / ((raw[b] + 1) * (all_wanted + buckets))))
                     for b in found)
        u = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    able = sorted((-score, i) for i, _, _, score in rows if len(features(texts[i], 1)) >= 20)
    drawn = {i: rank for rank, (_, i) in enumerate(able[: 30 * len(able) // 100], 1)}
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.importance_resample(documents, benchmark, 30, max_words, n_buckets=buckets).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(*row, drawn.get(row[0])) for row in rows]
    assert resampling.importance_resample(documents.where("false"), benchmark.where("false")).isEmpty()
