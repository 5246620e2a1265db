"""Simple-8b coding of token ids: each 64-bit word holds as many ids as fit.

The top four bits of a word select how many ids it packs and how wide; the other
60 hold them, the first id lowest. Ids are coded in blocks of ``BLOCK`` with the
word offset of each block, so blocks pack and unpack side by side in numpy. An
id of more than 60 bits is an escape: its word holds nothing and the id follows
whole in a separate list.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Ids per word and bits per id, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15

_COUNTS = np.array([n for n, _ in LAYOUTS] + [0] * (ESCAPE - len(LAYOUTS)) + [1])
_SLICE = BLOCK * 256


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, the layout that packs most ids from there without leaving the block."""
    n = len(ids)
    best = np.full(n, ESCAPE, np.uint8)
    left = BLOCK - np.arange(n) % BLOCK
    left = np.minimum(left, n - np.arange(n))
    for selector in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[selector]
        wide = np.zeros(n + 1, np.int32)
        np.cumsum(ids >> np.uint64(bits) != 0, out=wide[1:])
        fits = np.flatnonzero(wide[count:] == wide[: n + 1 - count]) if count <= n else np.zeros(0, np.int64)
        best[fits[left[fits] >= count]] = selector
    return best


def _encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and words per block of at most ``_SLICE`` ids."""
    best = _selectors(ids)
    steps = _COUNTS[best]
    at = np.arange(0, len(ids), BLOCK)
    ends = np.minimum(at + BLOCK, len(ids))
    starts_word = np.zeros(len(ids), bool)
    while len(at):  # one word of every unfinished block at a time
        starts_word[at] = True
        at = at + steps[at]
        more = at < ends
        at, ends = at[more], ends[more]
    first = np.flatnonzero(starts_word)
    selectors = best[first]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= ids[first[mine] + k] << np.uint64(k * bits)
    return words, np.bincount(first // BLOCK)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the offset of each block's first word (and of the end), and escaped ids."""
    ids = np.ascontiguousarray(ids, np.uint64)
    done = [_encode(ids[i : i + _SLICE]) for i in range(0, len(ids), _SLICE)]
    words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in done)])
    offsets = np.concatenate([[0], *(n for _, n in done)]).cumsum().astype(np.uint32)
    return words, offsets, ids[ids >> np.uint64(60) != 0]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of whole blocks; give the escapes of the same blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selectors])
    starts = ends - _COUNTS[selectors]
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(mine) else 0):
            ids[starts[mine] + k] = (words[mine] >> np.uint64(k * bits)) & mask
    ids[starts[selectors == ESCAPE]] = escapes
    return ids
