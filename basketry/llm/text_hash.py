"""Hashes of words and shingles for whole Arrow batches at a time.

The bytes of a batch stay in one array.  Prefix sums of a polynomial modulo 2^64
give the hash of any stretch of it, so words of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``2 ** bits`` of each."""
    both = []
    for base in (_BASE, _INVERSE):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


@dataclass
class Words:
    """The words of consecutive texts: for each its text's number and its bytes."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _powers(_bits(len(self.sums)))[1]
        return mix((self.sums[end] - self.sums[start]) * inverse[start])

    def shingles(self, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and hashes of all runs of ``n`` words.  A text with fewer
        words is one shingle."""
        words, text = self.hashes(self.start, self.end), self.text
        total, last = words.copy(), np.zeros(len(words), bool)
        for j in range(1, n):
            inside = np.zeros(len(words), bool)
            inside[: max(len(words) - j, 0)] = text[j:] == text[: max(len(words) - j, 0)]
            total *= np.uint64(_BASE)
            total[inside] += words[np.flatnonzero(inside) + j]
            last = inside
        first = np.ones(len(words), bool)
        first[1:] = text[1:] != text[:-1]
        keep = last | first if n > 1 else first | True
        return text[keep], mix(total[keep])


def _bits(n: int) -> int:
    return max(19, int(n).bit_length())


def chunks(texts: pa.Array, is_word: np.ndarray = NOT_BLANK) -> Iterator[tuple[int, Words]]:
    """The words of an Arrow array of texts, about a quarter megabyte at a time, each with
    the position of its first text.  NULL texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, _words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], is_word)
        at = to


def _words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    inside = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[offsets] = False
    start = np.flatnonzero(after & ~before)
    after[offsets] = False
    before[1:] = inside
    end = np.flatnonzero(before & ~after)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_bits(len(data) + 1))[0][: len(data)], out=sums[1:])
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(len(offsets) - 1, text, start, end, sums)
