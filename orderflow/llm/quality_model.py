"""A quality classifier: random-indexing word vectors, pooled per document, and a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.words import text_bytes
from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

# Vectors belong to slots: words share the first SLOTS by hash, word forms the next, and one marks a repeated word.
SLOTS = 4096
REPEATED = 2 * SLOTS
DIMENSIONS = 64
NONZEROS = 4
REMEMBERED_WORDS = 300_000

# The network is fitted on at most this many labelled documents, taken in hash order.
TRAINING_ROWS = 20_000
# Words whose contexts are added up together.
BLOCK_WORDS = 100_000
HIDDEN = 32
EPOCHS = 40

_HIGH = bytes(range(128, 256))
_FORMS = bytes(
    b"0"[0] if 48 <= c <= 57 else b"A"[0] if 65 <= c <= 90 else b"a"[0] if 97 <= c <= 122 else c for c in range(256)
)


def word_form(word: bytes) -> bytes:
    """A word's outline: A, a and 0 for runs of capitals, small letters and digits, one of each run of marks."""
    return bytes(c for c, _ in groupby(word.translate(_FORMS, _HIGH)))


class Slots(dict):
    """Word -> its two slots in one number, for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        form = SLOTS + xxhash.xxh3_64_intdigest(word_form(word)) % SLOTS
        value = self[word] = xxhash.xxh3_64_intdigest(word.lower()) % SLOTS << 32 | form
        return value

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The slots of the words and of their forms, a word equal to the one before marked as repeated."""
        words = text.split()
        both = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        forms = both & 0xFFFFFFFF
        forms[1:][both[1:] == both[:-1]] = REPEATED
        return both >> 32, forms


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The random sparse vector of each slot: places and signs of its few non-zero components."""
    random = np.random.default_rng(3)
    shape = (REPEATED + 1, NONZEROS)
    return random.integers(0, DIMENSIONS, shape), random.choice([-1.0, 1.0], shape)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot, the sum of the index vectors of the word forms next to it."""
    slots, (places, signs) = Slots(), _index_vectors()
    sums = np.zeros((REPEATED + 1) * DIMENSIONS)

    def add(at: np.ndarray, neighbours: np.ndarray) -> None:
        for k in range(NONZEROS):
            cells = at * DIMENSIONS + places[neighbours, k]
            np.add(sums, np.bincount(cells, signs[neighbours, k], len(sums)), out=sums)

    for batch in batches:
        block: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0
        texts = batch.column("text").to_pylist()
        for i, text in enumerate(texts):
            block.append(slots.of(text))
            held += len(block[-1][0])
            if i + 1 == len(texts) or held > BLOCK_WORDS:
                for_words = [(w[:-1], f[1:]) for w, f in block] + [(w[1:], f[:-1]) for w, f in block]
                for_forms = [(f[:-1], f[1:]) for _, f in block] + [(f[1:], f[:-1]) for _, f in block]
                add(*(np.concatenate(x) for x in zip(*for_words, *for_forms)))
                block, held = [], 0
    table = sums.reshape(-1, DIMENSIONS)
    used = np.flatnonzero(np.abs(table).sum(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(pa.array(table[used, i], pa.float64()) for i in range(DIMENSIONS))],
        ["slot", *(f"d{i}" for i in range(DIMENSIONS))],
    )


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit context vectors of all slots, summed over every text; a table of fixed size."""
    columns = [f"d{i}" for i in range(DIMENSIONS)]
    parts = documents.select(text_bytes()).mapInArrow(_contexts, "slot int, " + ", ".join(f"{c} double" for c in columns))
    sums = parts.groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    vectors = np.zeros((REPEATED + 1, DIMENSIONS), np.float32)
    if len(sums):
        table = np.column_stack([sums.column(c).to_numpy() for c in columns])
        vectors[sums.column("slot").to_numpy()] = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return vectors


def pooled_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """doc_id and the mean vectors of its words and of their forms; zeros without words."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, vectors = Slots(), shared.value
        for batch in batches:
            pooled = np.zeros((batch.num_rows, 2 * DIMENSIONS), np.float32)
            for row, text in zip(pooled, batch.column("text").to_pylist()):
                words, forms = slots.of(text)
                if len(words):
                    counts = np.bincount(forms - SLOTS, minlength=SLOTS + 1)
                    used = np.flatnonzero(counts)
                    row[:DIMENSIONS] = sum(vectors[words[i : i + 4096]].sum(axis=0) for i in range(0, len(words), 4096))
                    row[DIMENSIONS:] = counts[used] @ vectors[used + SLOTS]
                    row /= len(words)
            ends = np.arange(0, pooled.size + 1, 2 * DIMENSIONS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, pooled.ravel())], ["doc_id", "pooled"])

    return documents.select("doc_id", text_bytes()).mapInArrow(pool, "doc_id long, pooled array<float>")


@dataclass
class Network:
    """Two layers, with the inputs' centre and scale, and a temperature that calibrates the probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.maximum((inputs - self.centre) / self.scale @ first + bias, 0) @ second + last

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -40, 40)))


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Fit on four fifths of the rows by Adam; choose the temperature on the rest."""
    random = np.random.default_rng(5)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    centre, scale = inputs[used].mean(axis=0), inputs[used].std(axis=0) + 1e-3
    layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    network = Network(centre, scale, layers)
    means, squares = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    scaled, step = (inputs - centre) / scale, 0
    for _ in range(EPOCHS):
        random.shuffle(used)
        for i in range(0, len(used), 128):
            x, y = scaled[used[i : i + 128]], labels[used[i : i + 128]]
            hidden = np.maximum(x @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -40, 40))) - y) / len(y)
            back = np.outer(error, layers[2]) * (hidden > 0)
            step += 1
            for layer, slope, mean, square in zip(
                layers, (x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)),
                means, squares,
            ):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                layer -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, sign = network.logits(inputs[held]), 1 - 2 * labels[held]
        network.temperature = float(min(np.geomspace(0.25, 8, 60),
                                        key=lambda t: np.logaddexp(0, sign * logits / t).mean()))
    return network


def training_rows(pooled: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> pa.Table:
    """The labelled rows with the ``most`` smallest hashes of their doc_id.

    A bound on the hash, for a fifth more rows than wanted, goes first, so that the
    task which picks them reads about as many as it returns, however many there are.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.2 * most / max(known.count(), 1), 1.0)
    order = F.xxhash64("doc_id")
    if share < 1:
        known = known.where(order <= int((2 * share - 1) * 2**63))
    return pooled.join(known, "doc_id").orderBy(order, "doc_id").limit(most).toArrow()


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score``, the probability that a text has quality 1, for every row of ``documents``.

    ``labels`` has doc_id and quality (0 or 1); only texts are inputs of a score.
    Word vectors cover all texts; the network is fitted on at most TRAINING_ROWS
    labelled ones. Empty and null texts get the score of a text without words. If
    the labels are not of both kinds, every score is the share of quality 1, or one
    half without labels.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    pooled = pooled_vectors(documents, word_vectors(documents)).checkpoint()
    rows = training_rows(pooled, labels)
    marks = rows.column("quality").to_numpy().astype(float)
    if 0 < marks.sum() < len(marks):
        inputs = np.array(rows.column("pooled").to_pylist(), np.float64)
        network = fit_network(inputs, marks)
    else:
        return pooled.select("doc_id", F.lit(float(marks.mean()) if len(marks) else 0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("pooled").flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(network.probabilities(inputs), pa.float64())], ["doc_id", "score"])

    return pooled.mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third whose labels are only for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the table ``documents``, learned from the labels that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return quality_scores(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
