"""Words of raw texts as 64-bit hashes, for operators that compare texts by their words.

A word is a run of bytes other than the space and the ASCII control white space
(tab to carriage return); A-Z count as a-z. Other letters and spaces are left as
they are, so that equal bytes, and only those, give equal words in any locale.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ODD = np.uint64(0x9E3779B97F4A7C15)
# A word's hash is a polynomial in this number, modulo 2^64, over one code for each byte.
BASE = 0xD1342543DE82EF95
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes hashed at once, so that the arrays in between stay small.
PIECE = 1 << 17


def text_bytes(column: str = "text") -> Column:
    """The text as bytes, null as empty: what the functions of this module read."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def combine(parts: Iterable[np.ndarray], start: int) -> np.ndarray:
    """One order-sensitive hash for each position of equally long arrays of hashes."""
    mixed: np.ndarray | np.uint64 = np.uint64(start)
    for part in parts:
        mixed = (mixed ^ part) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


CODES = np.where(SPACES, np.uint64(0), combine([np.arange(256, dtype=np.uint64)] * 3, 1))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of BASE and of its inverse."""
    up, down = (np.cumprod(np.full(1 << bits, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))
    return up, down


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the place of its first byte."""
    letters = np.frombuffer(text.lower(), np.uint8)
    inside = np.append(False, ~SPACES[letters])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    sums = np.empty(len(starts), np.uint64)
    for first, last in pairwise(np.unique([*np.searchsorted(starts, range(0, len(letters), PIECE)), len(starts)])):
        begin, end = starts[first], starts[last] if last < len(starts) else len(letters)
        up, down = _powers(int(end - begin).bit_length())
        at = starts[first:last] - begin
        sums[first:last] = np.add.reduceat(CODES[letters[begin:end]] * up[: end - begin], at) * down[at]
    return combine([sums], 1), starts


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; no words, none."""
    width = min(width, len(words))
    if not width:
        return words
    last = len(words) - width + 1
    return np.unique(combine((words[i : i + last] for i in range(width)), width))


def parity_map(values: np.ndarray, n_bits: int) -> np.ndarray:
    """A set as ``n_bits`` bits, each the parity of the members that fall on it, in 64-bit integers.

    Two such maps differ in at most as many bits as the sets differ in members.
    """
    counts = np.bincount((values & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)
