"""Frequent phrases whose words belong together, found in two passes over partitioned texts.

A phrase that occurs often enough in all texts does so, in proportion, in at least one
of their shards. So the first pass mines every shard on its own at a lowered support,
and the second counts only the phrases found there, over all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderflow.llm.words import combine, text_bytes, word_hashes
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

N_SHARDS = 4
UNKNOWN_LANGUAGE = "und"
# A-Z count as a-z, sentence marks and line breaks end a piece, and tabs separate words like spaces.
NORMALISED = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r" + bytes(range(65, 91)), b" " + b"\n" * 9 + bytes(range(97, 123)))
# Phrases mined or counted in memory before a task passes them on.
MINED_AT_ONCE = 1 << 21
COUNTED_AT_ONCE = 1 << 18
# Mined phrases are told apart by 48 bits of a hash: GROUP_BITS name a group, 32 the phrase in it.
GROUP_BITS = 16
# Slots of the map of locally frequent phrases, one bit each: 32 MB whatever the number of phrases.
SLOT_BITS = 28


class Phrases:
    """All runs of one to ``max_words`` words within the pieces of a text, with a hash for each."""

    def __init__(self, text: bytes, lang: str, max_words: int):
        pieces = (b" ".join(piece.split()) for piece in text.translate(NORMALISED).split(b"\n"))
        self.text = b"\n".join(piece for piece in pieces if piece)
        words, self.starts = word_hashes(self.text)
        self.n_words = len(words)
        self.ends = np.append(self.starts[1:] - 1, len(self.text))[: self.n_words]
        breaks = np.frombuffer(self.text + b"\n", np.uint8)[self.ends] == 0x0A
        piece = np.cumsum(breaks) - breaks
        seed = xxh3_64_intdigest(lang)
        self.firsts, hashes = [], []
        for n in range(1, min(max_words, self.n_words) + 1):
            last = self.n_words - n + 1
            inside = np.flatnonzero(piece[:last] == piece[n - 1 :])
            self.firsts.append(inside)
            hashes.append(combine((words[i : i + last][inside] for i in range(n)), seed ^ n))
        self.hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])

    def among(self, slots: np.ndarray) -> Iterator[bytes]:
        """Each occurrence of a phrase whose bit is set, words joined by spaces."""
        slot = slot_of(self.hashes)
        wanted = slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
        at = 0
        for n, firsts in enumerate(self.firsts):
            chosen = firsts[wanted[at : at + len(firsts)].astype(bool)]
            at += len(firsts)
            for start, end in zip(self.starts[chosen].tolist(), self.ends[chosen + n].tolist()):
                yield self.text[start:end]


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            yield lang.as_py(), text.as_py()


def _grouped(parts: list[np.ndarray], support: int, shard: int) -> pa.RecordBatch:
    """Mined phrases by the first bits of their hash; none more often than decides its support."""
    hashes, counts = np.unique(np.concatenate([*parts, np.empty(0, np.uint64)]), return_counts=True)
    hashes = np.repeat(hashes, np.minimum(counts, support))
    groups, starts = np.unique(hashes >> np.uint64(64 - GROUP_BITS), return_index=True)
    rest = (hashes >> np.uint64(32 - GROUP_BITS)).astype(np.uint32).view(np.int32)
    lists = pa.ListArray.from_arrays(np.append(starts, len(rest)).astype(np.int32), pa.array(rest))
    return pa.RecordBatch.from_arrays(
        [pa.array(groups.astype(np.int32)), pa.array(np.full(len(groups), shard, np.int32)), lists], ["group", "shard", "members"])


def frequent_in_a_shard(texts: DataFrame, max_words: int, min_count: int) -> np.ndarray:
    """A map of bits, set for every phrase that may occur ``min_count`` times in all texts.

    Each task belongs to one of N_SHARDS shards. A phrase that stays below
    ``min_count`` / N_SHARDS in every shard cannot reach ``min_count`` in all.
    """
    support = -(-min_count // N_SHARDS)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % N_SHARDS
        parts, n = [], 0
        for lang, text in _texts(batches):
            parts.append(Phrases(text, lang, max_words).hashes)
            n += len(parts[-1])
            if n >= MINED_AT_ONCE:
                yield _grouped(parts, support, shard)
                parts, n = [], 0
        yield _grouped(parts, support, shard)

    mined = texts.mapInArrow(mine, "group int, shard int, members array<int>").repartition("group")
    counts = mined.select("group", "shard", F.explode("members").alias("member")).groupBy("group", "shard", "member").count()
    found = counts.where(F.col("count") >= support)
    rest = SLOT_BITS - GROUP_BITS
    slot = F.shiftleft(F.col("group").cast("long"), rest) + F.shiftrightunsigned("member", 32 - rest)
    found = found.select((slot + 1).alias("slot"))  # Spark's bitmaps number their places from 1
    maps = found.groupBy(F.bitmap_bucket_number("slot").alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    slots = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    for row in maps.collect():  # at most 2^SLOT_BITS bits
        start = (row.number - 1) * len(row.bits)
        slots[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return slots


def phrase_counts(texts: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n): all phrases that occur ``min_count`` times; and (lang, n): all occurrences of words."""
    slots = texts.sparkSession.sparkContext.broadcast(frequent_in_a_shard(texts, max_words, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        words: Counter = Counter()
        for lang, text in _texts(batches):
            phrases = Phrases(text, lang, max_words)
            words[lang] += phrases.n_words
            counts.setdefault(lang, Counter()).update(phrases.among(slots.value))
            if sum(map(len, counts.values())) >= COUNTED_AT_ONCE:
                yield from _rows(counts)
                counts = {}
        yield from _rows(counts)
        yield _row_batch(list(words), [None] * len(words), list(words.values()))

    found = texts.mapInArrow(count, "lang string, phrase binary, n long")
    counted = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= min_count)).checkpoint()
    return counted.where("phrase is not null"), counted.where("phrase is null").select("lang", "n")


def _row_batch(langs: list[str], phrases: list[bytes | None], counts: list[int]) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, phrases in counts.items():
        yield _row_batch([lang] * len(phrases), list(phrases), list(phrases.values()))


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Phrases have two to ``max_words`` words, lie within a piece of text between
    sentence marks and line breaks, and occur at least ``min_count`` times. Cutting a
    phrase of a occurrences into parts of l and r occurrences gives a * a / (l * r); the
    lowest value over all cuts is its score, in millionths rounded down. A phrase is left
    out if a longer frequent one that holds it has ``covered_percent`` of its occurrences.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, ordered by
    score, a and phrase.

    Null, empty and blank texts hold no phrase; a null language counts as 'und'.
    Repeated documents count each time. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text_bytes())
    counts, totals = phrase_counts(texts, max_words, min_count)
    words = F.split("phrase", " ")
    split = counts.withColumn("words", words).withColumn("size", F.size("words"))
    phrases = split.where("size > 1")

    size = F.col("size")
    cuts = phrases.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("left"),
                       _joined(F.col("words"), F.col("k") + 1, size - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = "decimal(19,0)"
    score = F.expr(f"cast(1000000 * (cast(a as {exact}) * cast(a as {exact})) div (cast(l as {exact}) * cast(r as {exact})) as long)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    def parts(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _joined(F.col("words"), i, n))

    covers = [
        phrases.where(size > n).select("lang", F.explode(parts(n)).alias("phrase"), F.col("n").alias("longer"))
        for n in range(2, max_words)
    ]
    for longer in covers:
        most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        held = F.expr(f"100 * longer >= {covered_percent} * a")
        scored = scored.join(most, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False))).drop("longer")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
