"""Operators on single texts: tokens, secrets, main text, rules, quality and mixing."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import byte_pairs, main_text, mixing, quality_model, quality_rules, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int"


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Texts made up for the test: null, empty, blank, long, repeated and in several scripts."""
    pick = random.Random(1)
    parts = ["a", "the", "of", " ", "  ", "\n", "é", "漢", "🎉", "'s", "12", "$", "　", "\x1c", "#", "Word", "ß"]
    mixed = ["".join(pick.choices(parts, k=pick.randint(1, 120))) for _ in range(60)]
    later = ["\U0003297C\uB51D", "a\u0558b 1\U0001247F2", " \U000323B0\U00033479!"]
    return [*later, None, "", " \n\t", "word", "a" * 5000, "one two three four five " * 400, *mixed, mixed[0]]


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    rows = [(i, t, [None, "en", "de", "xx"][i % 4], [None, "a", "b"][i % 3], None, 7) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokens_equal_those_of_the_reference_encoder(documents, odd_texts):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in byte_pairs.encode_documents(documents).collect()}
    for i, text in enumerate(odd_texts):
        assert rows[i].token_ids == encoder.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_corpus_holds_the_decoded_texts(spark, documents, odd_texts):
    rows = corpus_pipeline.encode(spark, documents, "").collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: text or "" for i, text in enumerate(odd_texts)}
    assert all(r.n_tokens == len(r.token_ids) for r in rows)


def test_quick_search_misses_no_later_letter_and_passes_over_common_ones():
    later = [c for c in map(chr, range(0x110000)) if byte_pairs.LATER_LETTERS.match(c)]
    assert all(map(byte_pairs.PERHAPS_LATER.match, later))
    assert not byte_pairs.PERHAPS_LATER.search("plain text, é, я, ש, 中文, 한국어")


def test_merges_that_open_an_earlier_merge():
    ranks = {bytes([b]): b for b in range(256)} | {b"bcd": 256, b"cd": 257, b"ab": 258, b"aa": 259}
    got = byte_pairs.replay_merges([b"bcdbcd", b"aaaaa", b"abcd"], ranks, byte_pairs.token_pairs(ranks))
    assert got == [[256, 256], [259, 259, 97], [97, 256]]


def test_base_secrets_and_learned_formats(spark):
    # All credentials are made up for the test.
    pick = random.Random(2)
    key = lambda: "AKIA" + "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
    words = ["".join(pick.choices(["over", "under", "stand", "ing", "counter", "part"], k=5)) for _ in range(300)]
    texts = [f"é token = '{key()}' and {w}" for w in words] + ["Token:short", None, "", f"see BXJD{key()[4:]} there"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r.secrets for r in found.collect()}
    for i in range(300):
        assert [x.kind for x in rows[i]] == ["assign", "access"]
        assert texts[i][rows[i][1].start : rows[i][1].end] == rows[i][1].value
    assert rows[300] == rows[301] == rows[302] == []
    assert [x.kind for x in rows[303]] == ["format"]
    spans = secret_scan.secret_spans(found).where("doc_id = 0").first()
    places = ",".join(f"{x.kind}:{x.start}:{x.end}" for x in rows[0])
    assert (spans.spans, spans.base_sha256) == (places, hashlib.sha256(places.encode()).hexdigest())


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("just text", "just text"),
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One,<br>two  <b>th</b>ree.<p>Four</article><footer>f</footer>",
     "A & B One, two three. Four"),
    ("<body><div class='cookie-notice'>ok?</div><div id=main><p>A long paragraph, with commas, that is the text.</p>"
     "<div class=ad>Buy</div><p>More.</p></div><section id=comments><p>first, great, post, really</p></section>",
     "A long paragraph, with commas, that is the text. More."),
    ("<div class='content with-sidebar'><div class='post comments-open'><p>The text, all of it.</p><p>And more.</p></div>"
     "<div class=sidebar><p>Other</p></div></div>", "The text, all of it. And more."),
    ("<article class='post hentry comments-open'><p>The text.</p></article><div class=related><p>Other, longer, texts</p></div>",
     "The text."),
    ("<article><p>A text that is short.</p></article><div id=comments><p>One, two, three, four, five, six, seven</p></div>",
     "A text that is short."),
    ("<div class=content-area><h1>T</h1><p>The text, in short.</p></div><div id=comments>" + "<div class=comment><p>Me, too</p></div>" * 9
     + "</div>", "T The text, in short."),
    ("<div class=widget><p>One.</p></div><div class=widget><p>Two.</p></div>", "One. Two."),
    ("<article><p>a<script>if (a<b) '</p>'</script> c<!-- x > y --></p><p hidden>no</p><p>unclosed", "a c unclosed"),
    # Whole pages in a form, and forms that are a small part of one.
    ("<form action=x><div><p>A text, in a form.</p><p>And more, as well.</p></div><input name=q></form>", "A text, in a form. And more, as well."),
    ("<div><p>A longer text, with commas, and words.</p><form><p>Join us</p><input></form></div>", "A longer text, with commas, and words."),
    # Stray quote marks, and 'hidden' as the name of a class or the value of another attribute.
    ("""<div><p class="a"">One, two.</p><p title=it's>Three.</p><p title="x > y">Four.</p></div>""", "One, two. Three. Four."),
    ("<div class='md:flex hidden lg:block' data-x='aria-hidden=true'><p>The text.</p></div>", "The text."),
    ("<div><p>The text.</p><p aria-hidden=true>no</p><p style='display: none'>no</p></div>", "The text."),
    # Short texts beside the best container.
    ("<body><p>Start.</p><div><p>The longest part, by far, of all.</p><p>More of it, here.</p></div><div><p>End.</p></div></body>",
     "Start. The longest part, by far, of all. More of it, here. End."),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>é 🎉</p>")], "page_id long, url string, html string")
    assert sorted(map(tuple, main_text.main_texts(pages).collect())) == [(1, None, "", 0), (2, "u", "é 🎉", 3)]


def test_rule_counts_equal_plain_counts(documents, odd_texts):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered), failed)
        assert tuple(rows[i])[1:7] == want
        assert not (failed and rows[i].kept)


def test_each_language_has_its_own_usual_characters(spark, monkeypatch):
    # Made-up texts: many of small letters in one language, a few of digits in another.
    letters = " ".join("".join(x) for x in zip("abcdefghijklmnopqrstuvwxyz" * 3, "bcdefghijklmnopqrstuvwxy" * 4))
    digits = " ".join(str(1000 + i) for i in range(80))
    rows = [(i, letters, "xx") for i in range(40)] + [(40, digits, "yy"), (41, digits, "yy"), (42, digits, "xx"), (43, letters, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for most in (quality_rules.BROADCAST_LANGUAGES, 0):
        monkeypatch.setattr(quality_rules, "BROADCAST_LANGUAGES", most)
        got = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
        assert len(got) == 44 and [i for i in got if not got[i].kept] == [42]
        assert all(got[i].character_distance == pytest.approx(0, abs=1e-6) for i in (40, 41, 43))


def test_quality_on_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    scored = [r for r in quality_model.document_quality(spark, sf01).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.95 * len(scored) > 50


def test_quality_without_labels(documents, odd_texts):
    none = documents.select("doc_id", F.lit(1).alias("quality")).where("false")
    assert [r.score for r in quality_model.quality_scores(documents, none).collect()] == [0.5] * len(odd_texts)


def test_mix_reaches_the_weights_and_keeps_columns(spark):
    rows = spark.range(30_000).selectExpr(
        "id as doc_id", "'t' as text", "case when id % 10 = 0 then null when id % 3 = 0 then 'a' else 'b' end as source",
        "1 as copies")
    mixed = mixing.mix_sources(rows, {"a": 3, None: 1, "b": 0}, rows=40_000)
    assert mixed.columns == ["doc_id", "text", "source", "copies", "copy_number"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", None} and abs(counts["a"] - 30_000) < 900 and abs(counts[None] - 10_000) < 500
    again = mixing.mix_sources(rows, {"a": 3, None: 1, "b": 0}, rows=40_000)
    assert mixed.exceptAll(again).isEmpty()
    assert mixing.mix_sources(rows.where("false")).isEmpty()


def test_poisson_inversion(spark):
    got = spark.range(1).select(mixing.poisson_distribution(F.lit(2.0))).first()[0]
    assert got[:3] == pytest.approx([0.1353352832, 0.4060058497, 0.6766764162]) and got[-1] == pytest.approx(1)


def test_training_rows_are_those_of_the_smallest_hashes(spark):
    pooled = spark.range(3000).select(F.col("id").alias("doc_id"), F.array(F.lit(0.5)).alias("pooled"))
    labels = pooled.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    first = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id")).limit(400).collect()]
    assert quality_model.training_rows(pooled, labels, 400).column("doc_id").to_pylist() == first
    assert len(quality_model.training_rows(pooled, labels, 5000)) == 3000


def test_contexts_do_not_depend_on_the_block_size(monkeypatch):
    texts = [b"", b"one two three two", b"three", b"One two 3 four " * 50]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    whole = next(quality_model._contexts(iter([batch])))
    monkeypatch.setattr(quality_model, "BLOCK_WORDS", 1)
    assert next(quality_model._contexts(iter([batch]))).equals(whole) and whole.num_rows > 4


def test_very_long_strings_are_judged_but_not_learned_from(spark):
    """Made-up credentials of one format, ordinary strings, and two long strings in either format."""
    pick = random.Random(4)
    keys = ["".join(pick.choices("ABCDEFGHJKLM23456789", k=24)) for _ in range(60)]
    paths = ["/".join(pick.choices(["usr", "share", "local", "lib", "docs"], k=6)) for _ in range(60)]
    texts = [f"token={k} in {p}" for k, p in zip(keys, paths)] + ["".join(keys * 40), "/".join(paths * 40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in secret_scan.find_secrets(documents).collect()}
    assert got[60] == [("format", 0, len(texts[60]))] and got[61] == []
    found = documents.where("doc_id >= 60").select(F.array(F.struct(F.lit("other").alias("kind"), F.col("text").alias("value"))).alias("found"))
    assert secret_scan.learn_formats(found) is None
