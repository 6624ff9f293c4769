"""Byte-level BPE: texts to token ids by replaying the vocabulary's merges, and ids back to bytes."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import read_table

# The split pattern that belongs to the rank files: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and digits that the ``regex`` module knows and the vocabulary's own splitter does not, as code points.
LATER_LETTERS = re.compile("[" + "".join(
    "-".join(chr(int(end, 16)) for end in span.split("-")) for span in """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959
10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8
16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128
1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed
1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f""".split()) + "]")
# Those of up to four hexadecimal digits and every longer code point: a single table lookup for most characters.
PERHAPS_LATER = re.compile(re.sub("[\U00010000-\U0010FFFF].*", "\U00010000-\U0010FFFF]", LATER_LETTERS.pattern))
UNASSIGNED = "\U000E0FFF"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters of text whose words are merged together, and words remembered between such blocks.
BLOCK_CHARS = 200_000
REMEMBERED_WORDS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file; the rank is also the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def token_pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """Rank of what two neighbouring tokens merge into, by both ids in one number."""
    pairs = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    return pairs


def replay_merges(words: list[bytes], ranks: dict[bytes, int], pairs: dict[int, int]) -> list[list[int]]:
    """Token ids of many words at once; ``pairs`` as from token_pairs.

    An index leads from each pair of neighbouring tokens (by the rank of what they
    merge into) to its positions in all words. The pair of lowest rank is merged
    everywhere, from left to right, and only the pairs next to a merge are indexed
    anew. A merge that gives rise to a pair of lower rank interrupts its own round.
    """
    if not words:
        return []
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    ends = np.cumsum([len(word) for word in words])
    single = np.array([ranks[bytes([byte])] for byte in range(256)])
    tokens = single[text].tolist()
    after, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
    after[ends - 1], before[ends[:-1]] = -1, -1

    # What each token merges into with the next one, by rank; -1 for nothing.
    spelled = text[:-1] << 8 | text[1:]
    first = np.full(1 << 16, -1)
    for pair in np.flatnonzero(np.bincount(spelled, minlength=1 << 16)).tolist():
        first[pair] = pairs.get(int(single[pair >> 8]) << 32 | int(single[pair & 255]), -1)
    into = np.append(first[spelled], -1)
    into[ends - 1] = -1
    order = np.argsort(into, kind="stable")[np.count_nonzero(into < 0) :]
    queue, starts = np.unique(into[order], return_index=True)
    queue = queue.tolist()
    positions = dict(zip(queue, (part.tolist() for part in np.split(order, starts[1:]))))
    after, before, merged, pair_rank = after.tolist(), before.tolist(), into.tolist(), pairs.get

    while queue:
        rank = heappop(queue)
        places = sorted(positions.pop(rank))
        for done, left in enumerate(places):
            if merged[left] != rank:
                continue
            if queue and queue[0] < rank:
                positions[rank] = places[done:]
                heappush(queue, rank)
                break
            right = after[left]
            last = after[left] = after[right]
            tokens[left], tokens[right], merged[right] = rank, -1, -1
            if last >= 0:
                before[last] = left
                new = merged[left] = pair_rank(rank << 32 | tokens[last], -1)
                if new >= 0:
                    if new in positions:
                        positions[new].append(left)
                    else:
                        positions[new] = [left]
                        heappush(queue, new)
            else:
                merged[left] = -1
            at = before[left]
            if at >= 0:
                new = merged[at] = pair_rank(tokens[at] << 32 | rank, -1)
                if new >= 0:
                    if new in positions:
                        positions[new].append(at)
                    else:
                        positions[new] = [at]
                        heappush(queue, new)

    left_over = np.array(tokens)
    stops = np.cumsum(left_over >= 0)[ends - 1].tolist()
    ids = left_over[left_over >= 0].tolist()
    return [ids[start:stop] for start, stop in zip([0, *stops], stops)]


class Encoder:
    """Encodes texts block by block and remembers the ids of recent words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = token_pairs(ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        if not PERHAPS_LATER.search(text) or not LATER_LETTERS.search(text):
            return self.pattern.findall(text)
        places = (match.span() for match in self.pattern.finditer(LATER_LETTERS.sub(UNASSIGNED, text)))
        return [text[start:end] for start, end in places]

    def block(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in a row."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        pieces = [self.split(text) for text in texts]
        new = list(set().union(*pieces).difference(self.known))
        spelled = [piece.encode() for piece in new]
        # A piece that is a token itself needs no merges, even if none would lead to it.
        whole = [self.ranks.get(word) for word in spelled]
        replayed = iter(replay_merges([w for w, rank in zip(spelled, whole) if rank is None], self.ranks, self.pairs))
        for piece, rank in zip(new, whole):
            self.known[piece] = array("i", next(replayed) if rank is None else (rank,)).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]

    def texts(self, texts: Iterator[str]) -> Iterator[bytes]:
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self.block(block)
                block, size = [], 0
        yield from self.block(block)


class BytePairs:
    """Column functions of one vocabulary, which is read once and broadcast (its size does not depend on the data)."""

    def __init__(self, spark: SparkSession, rank_file: str):
        ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(ranks.value)
            for batch in batches:
                ids = list(encoder.texts(text.as_py() for text in batch))
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            spelled = dict.fromkeys(range(max(ranks.value.values()) + 1), b"") | {rank: token for token, rank in ranks.value.items()}
            vocabulary = pa.array(spelled.values(), pa.binary())
            for batch in batches:
                # The tokens of all texts in a row: a text is what lies between the ends of its ids.
                tokens = vocabulary.take(batch.values)
                lengths = pc.binary_length(tokens).to_numpy()
                ends = np.append(0, np.cumsum(lengths, dtype=np.int64))[batch.offsets.to_numpy()]
                yield pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), tokens.buffers()[2]])

        self._encode, self._decode = encode, decode

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text as ``array<int>``; no ids for an empty or null text. Special tokens are plain text."""
        return self._encode(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))

    def decode(self, ids: str | Column) -> Column:
        """The bytes that token ids stand for; of a null list, none."""
        return self._decode(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id, token_ids and the bytes decoded from them, of every row of ``documents``.

    ``rank_file`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    pairs = BytePairs(documents.sparkSession, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = documents.select("doc_id", pairs.encode("text").alias("token_ids"))
    return encoded.withColumn("decoded", pairs.decode("token_ids"))


def token_digests(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token count and fingerprints of each document's ids and decoded bytes, to compare encoders by."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(documents, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document of the table ``documents``."""
    return token_digests(read_table(spark, folder, "documents"))
