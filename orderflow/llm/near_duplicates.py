"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.words import combine, parity_map, shingle_set, text_bytes, word_hashes
from orderflow.operators.components import connected_components
from orderflow.operators.joins import semi_join_filtered
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

SHINGLE_WORDS = 5
# Two documents with a Jaccard similarity of 0.85 share none of 32 bands of 4 rows once in 10^10 pairs.
BANDS, ROWS = 32, 4
UNIVERSE_BITS = 20
PARITY_BITS = 1024


@cache
def _permutations(seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and every circular shift of the second one as a row of a view."""
    random = np.random.default_rng(seed)
    first, second = (random.permutation(1 << UNIVERSE_BITS).astype(np.uint32) for _ in range(2))
    around = np.concatenate([second, second[: BANDS * ROWS - 1]])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty set: coordinate k uses the second permutation shifted by k."""
    first, shifts = _permutations()
    at = first[shingles >> np.uint64(64 - UNIVERSE_BITS)]
    lowest = shifts[at[:2048]].min(axis=0)
    for i in range(2048, len(at), 2048):
        np.minimum(lowest, shifts[at[i : i + 2048]].min(axis=0), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates.reshape(BANDS, ROWS).astype(np.uint64)
    return combine([np.arange(BANDS, dtype=np.uint64), *rows.T], ROWS).view(np.int64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*arrays, np.empty(0, np.int64)]), kind))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    for batch in batches:
        sizes, keys, bands, parities = [], [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(word_hashes(text)[0], SHINGLE_WORDS)
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(signature(shingles)) if len(shingles) else none)
            parities.append(parity_map(shingles, PARITY_BITS) if len(shingles) else none)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             _lists(bands, pa.int64()), _lists(parities, pa.int64())],
            ["doc_id", "n_shingles", "set_key", "bands", "parity"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(word_hashes(text)[0], SHINGLE_WORDS).view(np.int64) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets, pa.int64())], ["doc_id", "shingles"])


def _possible(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or parity maps rule the similarity out."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum(
        (F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)),
        F.lit(0),
    )
    sizes = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return sizes & ((100 + percent) * differ <= (100 - percent) * (size_a + size_b))


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (doc_id, other_id) whose full shingle sets reach the similarity."""
    pairs = pairs.checkpoint()
    wanted = pairs.select("doc_id").union(pairs.select("other_id")).distinct()
    sets = semi_join_filtered(documents, wanted, ["doc_id"]).mapInArrow(
        _shingle_sets, "doc_id long, shingles array<long>"
    )
    others = sets.select(F.col("doc_id").alias("other_id"), F.col("shingles").alias("other_shingles"))
    both = pairs.join(sets, "doc_id").join(others, "other_id")
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    union = F.size("shingles") + F.size("other_shingles") - shared
    return both.where(100 * shared >= percent * union).select("doc_id", "other_id").checkpoint()


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100 of their 5-word shingles.

    Returns doc_id, n_shingles (size of the document's set), component_id (the
    smallest doc_id reachable over links) and kept (whether that is the document
    itself). A text of fewer than five words is one shingle; one without words is
    linked with nothing. Rows without a doc_id take no part. A repeated doc_id
    gives one row; if its texts differ, the row describes one of them.

    Documents with equal sets are one node from the start. Within a band's group
    every member is first compared with the smallest doc_id only; the components
    found so decide which pairs are still open, so a large group of copies never
    becomes all its pairs. Sizes and parity maps drop pairs that cannot be similar;
    the rest is confirmed on the full sets.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.where("doc_id is not null").select("doc_id", text_bytes())
    sketches = texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>, parity array<long>"
    ).checkpoint()
    nodes = sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands", "parity")).alias("node")
    ).select("set_key", "node.*").checkpoint()
    outline = nodes.select("doc_id", "n_shingles", "parity")

    members = nodes.select("doc_id", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    members = members.join(groups.where("first_id < last_id"), "band").select("band", "doc_id", "first_id").checkpoint()

    def compared(pairs: DataFrame) -> DataFrame:
        with_sizes = pairs.join(outline.alias("a"), F.col("a.doc_id") == pairs.first_id).join(
            outline.alias("b"), F.col("b.doc_id") == pairs.later_id
        )
        possible = with_sizes.where(_possible("a", "b", percent))
        return _confirmed(possible.select(F.col("later_id").alias("doc_id"), F.col("first_id").alias("other_id")),
                          texts, percent)

    stars = members.where("doc_id > first_id").select(F.col("doc_id").alias("later_id"), "first_id").distinct()
    links = compared(stars)

    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    labelled = members.select("band", "doc_id").join(found, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    open_bands = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_members = labelled.join(open_bands.where("low < high"), "band").join(outline, "doc_id").select(
        "band", "doc_id", "component", "n_shingles", "parity"
    ).checkpoint()
    a, b = open_members.alias("a"), open_members.alias("b")
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component"))
    rest = a.join(b, apart & _possible("a", "b", percent)).select(
        F.col("a.doc_id").alias("doc_id"), F.col("b.doc_id").alias("other_id")
    ).distinct()
    links = links.unionByName(_confirmed(rest, texts, percent))

    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    classes = nodes.select("set_key", "doc_id").join(found, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    result = sketches.groupBy("doc_id").agg(F.min(F.struct("set_key", "n_shingles")).alias("s")).select("doc_id", "s.*")
    return result.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.expr("doc_id = component_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the table ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
