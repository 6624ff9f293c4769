"""Near-duplicate documents by SimHash: fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderflow.llm.words import text_bytes
from orderflow.operators.components import connected_components
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
# Shingles hashed at once, so that their bits stay small.
PIECE = 1 << 14
# Fingerprints of a tile, and comparisons made at once.
TILE = 1 << 14
BLOCK = 1 << 20


def fingerprint(text: bytes) -> int:
    """64 bits, each 1 if it is set in over half the hashes of the text's shingles; 0 for a text without words."""
    line = b" ".join(text.lower().split())
    if not line:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20), len(line))
    width = min(SHINGLE_WORDS, len(ends))
    starts = np.append(0, ends[:-1] + 1)[: len(ends) - width + 1]
    ends = ends[width - 1 :]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), PIECE):
        spans = zip(starts[i : i + PIECE].tolist(), ends[i : i + PIECE].tolist())
        hashes = np.array([xxh64_intdigest(line[start:end], HASH_SEED) for start, end in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])


def groups_within(one: np.ndarray, other: np.ndarray, radius: int) -> np.ndarray:
    """For each member of both tiles, the place of the first one it is linked with, over any number of links.

    Links are pairs of one tile with the other that differ in at most ``radius`` bits.
    """
    first = np.arange(len(one) + len(other))
    height = max(1, BLOCK // len(other))
    for top in range(0, len(one), height):
        near = np.bitwise_count(one[top : top + height, None] ^ other) <= radius
        a, b = np.nonzero(near)
        a, b = a + top, b + len(one)
        while len(a):
            low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
            apart = low < high
            a, b = a[apart], b[apart]
            np.minimum.at(first, high[apart], low[apart])
            while (first != first[first]).any():
                first = first[first]
    return first


def _linked(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parents = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (tile.values.to_numpy().view(np.uint64) for tile in (one, other))
                members = np.concatenate([one, other])
                first = members[groups_within(one, other, radius)]
                linked = first != members
                nodes.append(members[linked])
                parents.append(first[linked])
            columns = [pa.array(np.concatenate(ends).view(np.int64)) for ends in (nodes, parents)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return compare


def tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(part, bits, ones, slice, members): fingerprints that agree in one part of their bits and in the number of ones.

    The 64 bits are cut into ``radius`` + 1 parts. Fingerprints that differ in at most
    ``radius`` bits agree wholly in at least one part, so they meet under its bits. A
    tile that would pass TILE members is cut into slices.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    parts = F.array(*[
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low) for low, high in zip(cuts, cuts[1:])
    ])
    key = ["part", "bits", "ones"]
    placed = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.posexplode(parts).alias("part", "bits"))
    large = placed.groupBy(*key).count().where(F.col("count") > TILE)
    sliced = placed.join(large, key, "left").withColumn(
        "slice", F.pmod(F.xxhash64("fingerprint"), F.ceil(F.coalesce("count", F.lit(1)) / TILE)))
    return sliced.groupBy(*key, "slice").agg(F.collect_list("fingerprint").alias("members"))


def similar_fingerprints(documents: DataFrame, radius: int = 4) -> DataFrame:
    """Group documents linked by SimHash fingerprints that differ in at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id reachable over links. A text of fewer than four words is one shingle. A
    null, empty or blank text has the fingerprint 0, linked like any other. Rows
    without a doc_id take no part. A repeated doc_id gives one row; if its texts
    differ, it has the smallest of their fingerprints.

    Equal fingerprints are compared once. Tiles are compared by exclusive-or and bit
    counts; pairs of tiles whose numbers of ones differ by more than ``radius`` are
    skipped, since no two of their members can be linked. Of the links found in a pair
    of tiles, each member passes on one, so large groups never become all their pairs.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.where("doc_id is not null").select("doc_id", text_bytes())
    marked = rows.mapInArrow(_fingerprints, "doc_id long, fingerprint long").groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint")).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()

    tiled = tiles(nodes, radius).checkpoint()
    one, other = tiled.alias("one"), tiled.alias("other")
    ahead = F.struct("one.ones", "one.slice") <= F.struct("other.ones", "other.slice")
    within = F.col("other.ones") - F.col("one.ones") <= radius
    alone = F.expr("one.ones = other.ones and one.slice = other.slice and size(one.members) = 1")
    meet = F.expr("one.part = other.part and one.bits = other.bits")
    pairs = one.join(other, meet & ahead & within & ~alone).select(
        F.col("one.members").alias("one"), F.col("other.members").alias("other"))
    links = pairs.mapInArrow(_linked(radius), "a long, b long").distinct().checkpoint()

    found = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of every document of the table ``documents``."""
    return similar_fingerprints(read_table(spark, folder, "documents"))
