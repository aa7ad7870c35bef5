"""Hashing the words of many texts at once, on the UTF-8 bytes of an Arrow string column.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. In UTF-8 these six are single bytes that occur in no other character, so words can
be found and hashed byte-wise with numpy, without creating one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"

# Texts are hashed in pieces of about this many bytes, which bounds the working memory.
PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class ByteHasher:
    """Hashes stretches of bytes; equal stretches have equal hashes wherever they are."""

    def __init__(self, fold_case: bool = False):
        self.codes = _byte_codes(fold_case)
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch of ``data`` from one of ``starts`` up to its end in ``ends``."""
        n = len(data)
        if len(self.powers) <= n:
            self.powers = _powers(_BASE, max(n, PIECE_BYTES) + 1)
            self.inverse = _powers(pow(_BASE, -1, 1 << 64), max(n, PIECE_BYTES) + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])


@dataclass
class HashedWords:
    """Words of a run of texts: ``hashes`` of all words, and the first word of each text in
    ``offsets`` (one more entry than texts). ``starts`` and ``ends`` are byte positions in
    ``data``."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def hashed_words(texts: pa.Array, fold_case: bool = False,
                 separators: bytes = SEPARATORS) -> Iterator[HashedWords]:
    """Hashes all words of ``texts``, a bounded piece of whole texts at a time.

    ``fold_case`` treats A-Z like a-z. ``separators`` are the ASCII characters between words. Null and empty texts have no words. Equal words have equal
    hashes in every process; different words collide with a probability of about 2^-64.
    """
    data, offsets = string_bytes(texts)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    hasher = ByteHasher(fold_case)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        piece = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        n = len(piece)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = is_word[piece]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < n)]
        begins[edges] = inside[edges + 1]
        stops[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = hasher.hashes(piece, starts, ends)
        yield HashedWords(first, hashes, np.searchsorted(starts, bounds), starts, ends, piece)
        first = last


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words starting at each position; windows running past the end are left
    out. The caller drops windows that cross from one text into the next."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weight, out = 1, np.zeros(n, np.uint64)
    for k in range(size):
        weight = weight * 0xBF58476D1CE4E5B9 & _MASK
        out += hashes[k:k + n] * np.uint64(weight)
    return mix(out)


def window_texts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all windows of ``size`` words that lie within one text, and the number of
    the text that each belongs to."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[text] + within, text
