"""Drawing the documents whose words are distributed most like those of a target collection.

Texts are compared by hashed runs of words. The CRC-32 of a run comes from the running
CRCs of its text: a text is scanned once, whatever the number of words in a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.words import text_bytes
from orderflow.operators.ranking import global_row_number
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

# Words are runs of digits, letters and bytes beyond ASCII; every other byte separates them. A-Z count as a-z.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
NORMALISED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
SPACE = np.uint32(crc32(b" "))


def _advance(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit numbers, given by its values for each of their four bytes."""
    octets = np.ascontiguousarray(crcs, "<u4").view(np.uint8).reshape(-1, 4)
    return tables[0][octets[:, 0]] ^ tables[1][octets[:, 1]] ^ tables[2][octets[:, 2]] ^ tables[3][octets[:, 3]]


@cache
def _zero_bytes(level: int) -> np.ndarray:
    """The map of a CRC that 2^level zero bytes after its text make, without their own share."""
    if level:
        half = _zero_bytes(level - 1)
        return _advance(half.ravel(), half).reshape(4, 256)
    step = [crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)]
    return np.array([step, *([b << 8 * place for b in range(256)] for place in range(3))], np.uint32)


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a prefix of each CRC leaves in the CRC of a text that goes on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for level in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> level & 1)
        crcs[longer] = _advance(crcs[longer], _zero_bytes(level))
    return crcs


def run_crcs(text: bytes, max_words: int) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of one to ``max_words`` words joined by single spaces."""
    words = text.lower().translate(NORMALISED).split()
    if not words:
        return 0, np.empty(0, np.uint32)
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32)
    ends = np.cumsum([0, *(len(word) + 1 for word in words)])
    before = shifted(after[:-1], np.ones(len(words), np.int64)) ^ SPACE
    runs = [
        after[n:] ^ shifted(before[: len(words) - n + 1], ends[n:] - ends[: len(words) - n + 1] - 1)
        for n in range(1, min(max_words, len(words)) + 1)
    ]
    return len(words), np.concatenate(runs)


def bucket_counts(texts: DataFrame, max_words: int, n_buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                crcs = run_crcs(text.as_py(), max_words)[1]
                counts += np.bincount(crcs % np.uint32(n_buckets), minlength=n_buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(text_bytes()).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(n_buckets, np.int64)
    for row in found.collect():  # one row for each bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares of each bucket, target to raw, rounded down."""
    n = len(raw)
    ratios = (target + 1.0) * (float(raw.sum()) + n) / ((raw + 1.0) * (float(target.sum()) + n))
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def _weigher(gains: np.ndarray, max_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, crcs = run_crcs(text.as_py(), max_words)
                rows.append((n_words, len(crcs), int(gains[crcs % np.uint32(len(gains))].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def importance_resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, min_words: int = 20,
    n_buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, favouring those that resemble the ``target`` texts.

    Features of a text are its runs of one to ``max_words`` words, hashed into
    buckets. A document's weight is the sum of its features' log ratios between
    target and documents, in thousandths. Gumbel noise hashed from the document's id
    turns the highest scores into a random draw by weight. Returns doc_id,
    n_features, weight, score and rank: 1 for the highest score, null if not drawn.

    Documents with fewer than ``min_words`` words are never drawn but count in the
    distribution. A null or empty text has no features and weight 0. Rows without a
    doc_id are not returned; rows that share one are scored each for itself. Without
    target texts every bucket counts as equally likely there.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.where("doc_id is not null").select("doc_id", text_bytes())
    gains = bucket_gains(bucket_counts(rows, max_words, n_buckets), bucket_counts(target, max_words, n_buckets))
    weights = rows.mapInArrow(_weigher(gains, max_words), "doc_id long, n_words long, n_features long, weight long")
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), "doc_id"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / float(1 << 32))))
    scored = weights.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("long_enough")
    ).checkpoint()
    n_drawn = percent * scored.where("long_enough").count() // 100
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id"), F.col("weight")]
    placed = global_row_number(scored, order, "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < n_drawn, F.col("place") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the table ``documents`` drawn for its likeness to the texts of ``benchmark``."""
    return importance_resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
