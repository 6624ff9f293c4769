"""Exact search for the largest inner products, longest vectors first, pruned by residual lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

VECTOR_BLOCK = 4096
QUERY_BLOCK = 1024
STEP = 512
# Share of the leading rotated components that the partial sums cover.
HEAD = 4

RESULT = "query_id long, vec_id long, score long"


def _gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | None = None
    for batch in batches:
        for i in range(0, batch.num_rows, 8192):
            part = _matrix(batch.column("vector").slice(i, 8192).to_pylist()).astype(float)
            product = part.T @ part
            if total is None or len(product) > len(total):
                total, product = product, total if total is not None else np.zeros((0, 0))
            total[: len(product), : len(product)] += product
    if total is not None:
        rows, columns = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (rows, columns, total)], ["i", "j", "value"])


def _matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    width = max([width, *map(len, vectors)])
    return np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors]).reshape(-1, width)


def rotation(vectors: DataFrame) -> np.ndarray:
    """The right singular vectors of all rows as columns, by falling singular value; their size is the dimension's."""
    cells = vectors.mapInArrow(_gram, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    table = cells.toArrow()
    if not len(table):
        return np.eye(0)
    i, j, value = (table.column(c).to_numpy() for c in ("i", "j", "value"))
    gram = np.zeros((i.max() + 1, i.max() + 1))
    gram[i, j] = value
    return np.linalg.eigh(gram)[1][:, ::-1]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, basis: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of a block for each query, among those that reach its ``floor``.

    An inner product is at most the partial sum over the leading rotated components
    plus the product of the lengths of what remains (Cauchy-Schwarz); only pairs
    whose bound reaches the query's k-th best score so far are computed in full.
    """
    vectors = vectors.sort_values(["length", "vec_id"], ascending=[False, True])
    q, v = _matrix(list(queries["query"]), len(basis)), _matrix(list(vectors["vector"]), len(basis))
    head = max(1, len(basis) // HEAD)
    rotated_q, rotated_v = q @ basis, v @ basis
    rest_q, rest_v = (np.linalg.norm(x[:, head:], axis=1) for x in (rotated_q, rotated_v))
    query_ids, ids, lengths = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy(), vectors["length"].to_numpy()
    floor = queries["floor"].to_numpy(float, na_value=-np.inf).copy()
    longest = queries["query_length"].to_numpy()
    best = np.empty((0, 3), np.int64)  # query's row, score, vector's row
    for i in range(0, len(v), STEP):
        if np.all(longest * lengths[i] * (1 + 1e-9) + 1e-6 < floor):
            break
        bound = rotated_q[:, :head] @ rotated_v[i : i + STEP, :head].T + np.outer(rest_q, rest_v[i : i + STEP])
        slack = 1e-6 + 1e-9 * np.outer(longest, lengths[i : i + STEP])
        a, b = np.nonzero((bound + slack >= floor[:, None]) & (query_ids[:, None] != ids[None, i : i + STEP]))
        scores = np.einsum("ij,ij->i", q[a], v[i + b])
        reached = scores >= floor[a]
        best = np.concatenate([best, np.column_stack([a, scores, i + b])[reached]])
        best = best[np.lexsort((ids[best[:, 2]], -best[:, 1], best[:, 0]))]
        place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        best = best[place < k]
        last = best[place[place < k] == k - 1]
        floor[last[:, 0]] = np.maximum(floor[last[:, 0]], last[:, 1])
    return pd.DataFrame({"query_id": query_ids[best[:, 0]], "vec_id": ids[best[:, 2]], "score": best[:, 1]})


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to the smaller id.

    Both inputs have vec_id and vector, an array of integers; the result has query_id,
    rank (from 1), vec_id and score. A vector with the query's own id is no candidate.
    Shorter vectors count as filled up with zeros. Rows with a null id, vector or
    component take no part; a repeated id counts once, with the vector that sorts
    first. Inner products must fit in 64 bits.

    The vectors are sorted by length into blocks. All queries search the block of
    the longest vectors; the k-th score found there rules out, for each block of
    queries, the blocks whose vectors are too short to reach it.
    """
    checkpoint_root(vectors.sparkSession)

    def clean(rows: DataFrame) -> DataFrame:
        whole = rows.where(F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        single = whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        return single.withColumn("length", F.sqrt(squares))

    candidates, asked = clean(vectors), clean(queries)
    n_blocks = max(1, -(-candidates.count() // VECTOR_BLOCK))
    candidates = candidates.repartitionByRange(n_blocks, F.desc("length"), "vec_id").withColumn(
        "block", F.spark_partition_id()).checkpoint()
    n_groups = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("query_length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int").alias("asked"),
    ).checkpoint()
    shared = vectors.sparkSession.sparkContext.broadcast(rotation(candidates.select("vector")))

    def search(pairs: DataFrame, with_floor: DataFrame) -> DataFrame:
        """Search the given pairs of query block and vector block."""
        left = with_floor.join(pairs, "asked").groupBy("asked", "block")
        right = candidates.join(pairs.select(F.col("asked").alias("by"), "block"), "block").groupBy("by", "block")
        return left.cogroup(right).applyInPandas(lambda q, v: search_block(q, v, shared.value, k), RESULT)

    groups = asked.select("asked").distinct()
    first = search(groups.withColumn("block", F.lit(0)), asked.withColumn("floor", F.lit(None).cast("double"))).checkpoint()
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    asked = asked.join(floors, "query_id", "left").checkpoint()
    # The shortest vector that can still matter to a group of queries; without a floor, any can.
    reach = F.when(F.col("floor") > 0, F.col("floor") / F.col("query_length") * (1 - 1e-9)).otherwise(0.0)
    needed = asked.groupBy("asked").agg(F.min(reach).alias("reach"))
    blocks = candidates.where("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    pairs = needed.join(blocks, F.col("longest") >= F.col("reach")).select("asked", "block").checkpoint()
    found = first.unionByName(search(pairs, asked))

    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.order")).alias("score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
