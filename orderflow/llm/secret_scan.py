"""Secrets in texts: fixed patterns, and strings whose format resembles that of known credentials.

The format is a probabilistic automaton learned from labelled credentials: their
prefix tree, whose statistically compatible states are merged. A second automaton,
learned from ordinary strings, gives the likelihood to compare with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log, log2, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root
from orderflow.sources.tables import read_table

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "format")

# Distinct strings of each label from which the automata are learned, taken in hash order.
LEARNED_STRINGS = 2000
# Longer strings, such as embedded images, are judged but not learned from.
LEARNED_LENGTH = 512
# Two states differ if a frequency differs by more than a Hoeffding bound of this confidence allows.
MERGE_ALPHA = 0.05
# Bits per character by which the credential format must be likelier than the ordinary one.
MIN_GAIN = 0.5

FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def scan(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the base matches, and of other long strings as kind 'other'."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    runs = [m.span() for m in RUN.finditer(text)]
    for start, end in runs:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text, start, end)]
    taken = sorted(x[1:3] for x in found)
    others = [(s, e) for s, e in runs if not any(a < e and s < b for a, b in taken)] if taken else runs
    return found + [("other", s, e, text[s:e]) for s, e in others]


def _scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "value"), x)) for x in scan(text.as_py())]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, FOUND)], ["doc_id", "found"])


def symbols(value: str) -> str:
    """A string with each character replaced by its class; punctuation stands for itself."""
    return value.translate(_CLASSES)


_CLASSES = str.maketrans(
    dict.fromkeys("0123456789", "0") | dict.fromkeys("abcdef", "a") | dict.fromkeys("ghijklmnopqrstuvwxyz", "g")
    | dict.fromkeys("ABCDEF", "A") | dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")
)
ALPHABET = 5 + len("+/_.=-")


class FormatAutomaton:
    """A probabilistic automaton learned from example strings by merging prefix-tree states."""

    def __init__(self, examples: list[str]):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            state = 0
            for symbol in symbols(example):
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.counts.append({})
                    self.next.append({})
                    self.ends.append(0)
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._merge_states()
        self.totals = [self.ends[i] + sum(c.values()) for i, c in enumerate(self.counts)]

    def _size(self, state: int) -> int:
        return self.ends[state] + sum(self.counts[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the frequencies of both states, and of all states reached alike from them, may be equal."""
        open_pairs, seen = [(a, b)], set()
        while open_pairs:
            a, b = open_pairs.pop()
            if a == b or (a, b) in seen:
                continue
            seen.add((a, b))
            n, m = self._size(a), self._size(b)
            if not n or not m:
                continue
            bound = sqrt(0.5 * log(2 / MERGE_ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    open_pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ends[into] += self.ends[state]
            for symbol, count in self.counts[state].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + count
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]

    def _merge_states(self) -> None:
        settled = [0]
        border = [(0, symbol) for symbol in sorted(self.next[0])]
        while border:
            source, symbol = border.pop(0)
            state = self.next[source][symbol]
            if state in settled:
                continue
            match = next((known for known in settled if self._compatible(known, state)), None)
            if match is None:
                settled.append(state)
                border += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[source][symbol] = match
                self._fold(match, state)
                border += [(known, s) for known in settled for s in sorted(self.next[known])
                           if self.next[known][s] not in settled and (known, s) not in border]

    def likelihood(self, value: str) -> float:
        """log2 of the string's probability, per character; unseen continuations count as seen half a time."""
        state, total = 0, 0.0
        text = symbols(value)
        for symbol in text:
            total += log2((self.counts[state].get(symbol, 0) + 0.5) / (self.totals[state] + 0.5 * (ALPHABET + 1)))
            state = self.next[state].get(symbol, 0)
        total += log2((self.ends[state] + 0.5) / (self.totals[state] + 0.5 * (ALPHABET + 1)))
        return total / (len(text) + 1)


def learn_formats(found: DataFrame) -> tuple[FormatAutomaton, FormatAutomaton] | None:
    """Automata of credentials and of ordinary strings; None unless there are examples of both.

    The base matches label the credentials. LEARNED_STRINGS distinct strings of
    each label and of at most LEARNED_LENGTH characters are read, whatever the number of texts.
    """
    strings = found.select(F.explode("found").alias("x")).select(
        (F.col("x.kind") != "other").alias("secret"), F.col("x.value").alias("value")
    ).where(F.length("value") <= LEARNED_LENGTH).distinct()
    labelled = [
        [row.value for row in strings.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value")
         .limit(LEARNED_STRINGS).collect()]
        for secret in (True, False)
    ]
    return (FormatAutomaton(labelled[0]), FormatAutomaton(labelled[1])) if all(labelled) else None


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end, value, gain), of every row of ``documents``.

    Positions are code points, the end exclusive. Kinds: 'assign' (a value of twelve
    or more characters given to a password, token or the like), 'access' (AKIA key
    ids), 'hex' (sixteen or more hexadecimal digits), and 'format' (any other string
    of sixteen or more characters that the learned credential format makes likelier,
    by MIN_GAIN bits per character, than the ordinary one; ``gain`` has the bits).
    A null or empty text has no secrets.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(
        _scan_texts, "doc_id long, found array<struct<kind string, start int, end int, value string>>"
    ).checkpoint()
    formats = spark.sparkContext.broadcast(learn_formats(found))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets = []
            for strings in batch.column("found").to_pylist():
                kept = []
                for x in strings:
                    if x["kind"] == "other":
                        if not formats.value:
                            continue
                        secret, ordinary = formats.value
                        gain = secret.likelihood(x["value"]) - ordinary.likelihood(x["value"])
                        if gain < MIN_GAIN:
                            continue
                        x |= {"kind": "format", "gain": gain}
                    kept.append(x)
                secrets.append(sorted(kept, key=lambda x: (x["start"], KINDS.index(x["kind"]))))
            kind = pa.list_(pa.struct([*FOUND.value_type, ("gain", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, kind)], ["doc_id", "secrets"])

    return found.mapInArrow(
        judge, "doc_id long, secrets array<struct<kind string, start int, end int, value string, gain double>>"
    )


def secret_spans(secrets: DataFrame) -> DataFrame:
    """Counts per kind and the positions of all secrets of each text; base_sha256 covers the fixed patterns."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x.kind != "format")
    return secrets.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), count("format"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret positions in every document of the table ``documents``."""
    return secret_spans(find_secrets(read_table(spark, folder, "documents")))
