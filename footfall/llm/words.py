"""Words of whole batches of text as 64-bit hashes, by array arithmetic.

Texts stay the UTF-8 bytes that Arrow hands over.  With ``P(i)`` the sum of
``(byte + 1) * base**k`` over the first ``i`` bytes, modulo 2**64, a word from
``a`` to ``b`` hashes to ``(P(b) - P(a)) / base**a``: a few passes over the
bytes, no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes of a word: anything but white space; or letters, digits and all beyond ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
WORD_LIKE = np.zeros(256, dtype=bool)
WORD_LIKE[48:58] = WORD_LIKE[97:123] = WORD_LIKE[128:] = True


@dataclass
class Words:
    """The words of the documents ``first`` up to ``last`` of a batch: document
    ``first + i`` has those from ``bounds[i]`` to ``bounds[i + 1]``.  ``starts``
    and ``ends`` are places in ``text``, the lower-cased bytes of them all;
    document ``first + i`` starts there at ``places[i]``.  ``as_written`` has
    the bytes before lower-casing."""

    first: int
    last: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    places: np.ndarray
    as_written: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, each to its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Prefixes:
    """Hashes of any stretch of a number sequence."""

    _up = _powers(BASE, BLOCK_BYTES + 1)
    _down = _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES + 1)

    def __init__(self, values: np.ndarray):
        n = len(values)
        if n >= len(Prefixes._up):
            Prefixes._up, Prefixes._down = _powers(BASE, n + 1), _powers(pow(BASE, -1, 1 << 64), n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow column of texts, and where each text starts, with
    the end; null texts are empty."""
    column = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of documents of up to BLOCK_BYTES together, or a single longer one."""
    first, n = 0, len(places) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(places, places[first] + BLOCK_BYTES, side="right")) - 1)
        yield first, last
        first = last


def words(texts: pa.Array, in_word: np.ndarray) -> Iterator[Words]:
    """The words of ``texts``, A-Z lower-cased, as maximal runs of the bytes
    that ``in_word`` marks; block by block, so memory follows the block size or
    the longest text."""
    data, places = text_bytes(texts)
    for first, last in blocks(places):
        at = places[first:last + 1] - places[first]
        as_written = data[places[first]:places[last]]
        text = _LOWER[as_written]
        inside = in_word[text]
        starting, ending = inside.copy(), inside.copy()
        starting[1:] &= ~inside[:-1]
        ending[:-1] &= ~inside[1:]
        edges = at[(at > 0) & (at < len(text))]
        starting[edges] = inside[edges]
        ending[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
        hashes = np.empty(len(starts), dtype=np.uint64)
        # A longer text is hashed in stretches that end between words.
        a = 0
        while a < len(starts):
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + BLOCK_BYTES, side="right")))
            low = starts[a]
            hashes[a:b] = Prefixes(text[low:ends[b - 1]]).hashes(starts[a:b] - low, ends[a:b] - low)
            a = b
        yield Words(first, last, np.searchsorted(starts, at), hashes, starts, ends, text, at, as_written)


def chained(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` neighbouring words, by its first."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i:len(hashes) - n + 1 + i]
    return mixed(out)
