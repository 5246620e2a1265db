"""Split Arrow batches of text into hashed words, a whole batch at a time.

A word is a longest run of digits, ASCII letters and non-ASCII characters;
A-Z count as a-z. Words are hashed straight from the batch's bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IS_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)
#: Each byte's lower-case form inside words, 0 between words.
WORD_BYTES = np.where(_IS_WORD, _LOWER, 0).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts: text ``d`` has words ``offsets[d]`` to ``offsets[d + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions in ``normal``
    ends: np.ndarray
    offsets: np.ndarray
    normal: np.ndarray  # lower-cased bytes, 0 between words
    text_starts: np.ndarray  # byte position of each text
    sums: np.ndarray  # running sum of the bytes' hash terms

    def prefixes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``n`` bytes of words, and which words are that long."""
        long = np.flatnonzero(self.ends - self.starts >= n)
        at = self.starts[long]
        own = (self.sums[at + n] - self.sums[at]) * _powers[1][at]
        return mix(own + np.uint64(n)), long

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every ``n`` consecutive words of one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.hashes[:count].copy()
        for j in range(1, n):
            total *= _STEP
            total += self.hashes[j : j + count]
        inside = np.ones(count, bool)
        for back in range(1, n):
            cut = self.offsets[1:-1] - back
            inside[cut[(cut >= 0) & (cut < count)]] = False
        first = np.flatnonzero(inside)
        return mix(total[first] + np.uint64(n)), first

    def phrase(self, first: int, n: int) -> bytes:
        """The normalised words from ``first`` on, separated by single spaces."""
        span = self.normal[self.starts[first] : self.ends[first + n - 1]].tobytes()
        return b" ".join(w for w in span.split(b"\0") if w)


def _split(data: np.ndarray, bounds: np.ndarray) -> Words:
    normal = WORD_BYTES[data]
    word = normal != 0
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    finishes[:-1] &= ~word[1:]
    full = bounds[:-1] < bounds[1:]
    at, to = bounds[:-1][full], bounds[1:][full] - 1
    begins[at], finishes[to] = word[at], word[to]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    powers, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(normal * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), normal, bounds[:-1], sums)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    """Yield (first text, end, words) for runs of about ``CHUNK_BYTES``; a text is never cut. Null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        bounds = offsets[row : end + 1] - offsets[row]
        yield row, end, _split(data[offsets[row] : offsets[end]], bounds)
        row = end
