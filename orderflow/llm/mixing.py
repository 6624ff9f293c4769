"""Mixing document sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import read_table

# Without given weights, a source weighs as its share of the documents to this power: small sources gain.
SHARE_EXPONENT = 0.7
# A Poisson draw of a high mean is the sum of draws of at most this mean, for which 100 terms pass 1 - 2^-53.
MEAN_PER_DRAW = 16.0
TERMS = 100
# Size up to which the table of sources is broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def poisson_distribution(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events as an array of TERMS + 1 numbers."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state.p * mean / k
        return F.struct(p.alias("p"), F.concat(state.sums, F.array(F.element_at(state.sums, -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, add, lambda state: state.sums)


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def repetition_rates(documents: DataFrame, weights: dict[str | None, float] | None, rows: int | None) -> DataFrame:
    """source, n_draws and the distribution of one draw, for every source that has a weight."""
    sizes = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(SHARE_EXPONENT))
    else:
        weight = F.lit(float(weights.get(None, 0.0)))
        for name, value in weights.items():
            if name is not None:
                weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
        weight = F.when(F.col("source").isNull(), float(weights.get(None, 0.0))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight).where("weight > 0")
    totals = sizes.agg(F.sum("n"), F.sum("weight"), F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 1000)).first()
    target, all_weights = rows if rows is not None else totals[0] or 0, totals[1] or 1.0
    mean = F.col("weight") / all_weights * target / F.col("n")
    draws = F.greatest(F.ceil(mean / MEAN_PER_DRAW), F.lit(1))
    rates = sizes.select("source", draws.cast("int").alias("n_draws"), (mean / draws).alias("mean")).select(
        "source", "n_draws", poisson_distribution(F.col("mean")).alias("distribution")
    )
    return F.broadcast(rates) if (totals[2] or 0) <= BROADCAST_BYTES else rates


def mix_sources(
    documents: DataFrame, weights: dict[str | None, float] | None = None, rows: int | None = None, seed: int = 0
) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share, in random order.

    ``weights`` gives sources their relative weights; the key None stands for a null
    source and for every source not named. ``rows`` is the expected size of the mix,
    by default that of the documents with a weight. A document of a source with the
    mean repetition rate r appears k times with the Poisson probability of k at r,
    found by inverting the distribution at a number hashed from the document's id
    (its text if the id is null), ``seed`` and draw, so that a rerun gives the same
    mix. All input columns are returned, and ``copy_number`` from 1 unless the input
    has a column of that name. An empty input gives an empty mix.
    """
    names = documents.columns
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    held = documents.select(F.struct(*names).alias("row"), F.col("source").alias("source"), key.alias("key"))
    rates = repetition_rates(documents, weights, rows).withColumnRenamed("source", "rated_source")
    rated = held.join(rates, F.col("source").eqNullSafe(F.col("rated_source")))

    def draw(total: Column, number: Column) -> Column:
        at = uniform(F.col("key"), F.lit(seed), number)
        return total + F.size(F.filter("distribution", lambda p: p <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("n_draws")), F.lit(0), draw)
    repeated = rated.select("row", "key", copies.alias("copies")).where("copies > 0").select(
        "row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_number")
    )
    place = F.xxhash64("key", F.lit(seed), F.lit("place"), "copy_number")
    mixed = repeated.select("row", "copy_number", place.alias("place")).repartition("place").sortWithinPartitions("place")
    extra = [] if "copy_number" in names else ["copy_number"]
    return mixed.select("row.*", *extra)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` with small sources raised towards equal shares."""
    return mix_sources(read_table(spark, folder, "documents"))
