"""From raw documents to token ids: the stages of the training corpus, each over all that the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.byte_pairs import encode_documents
from orderflow.llm.line_dedup import deduplicate_lines
from orderflow.llm.mixing import mix_sources
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.quality_model import held_out, quality_scores
from orderflow.session import scratch_path
from orderflow.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are more likely of quality 0 than of quality 1; held-out labels are not learned from."""
    scores = quality_scores(docs, read_table(spark, folder, "labels").where(~held_out()))
    low = scores.where("score < 0.5").select("doc_id").distinct()
    return docs.join(low, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents made of nothing else."""
    return deduplicate_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, from a similarity of 0.8."""
    repeats = near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, and the text decoded from them."""
    return encode_documents(docs).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").cast("string").alias("decoded"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
