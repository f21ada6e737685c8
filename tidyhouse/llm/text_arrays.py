"""Whole texts as flat NumPy arrays: words, word shingles and code points of many documents at once.

Every function takes the texts of one Arrow batch in slices of bounded size, so
the arrays stay small however many or long the documents are; one very long
text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    hashes: np.ndarray  # one 64-bit hash per word
    bounds: np.ndarray  # words of document i are hashes[bounds[i]:bounds[i + 1]]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, document offsets in them) for consecutive rows; a null text has no bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hash the words (runs of characters other than space and \\t-\\r) of a slice, A-Z lower-cased.

    A word's hash is the difference of two prefix sums of a polynomial over the
    bytes, shifted back to power zero, so no step loops over words.
    """

    def __init__(self) -> None:
        self._up = self._down = np.ones(0, np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        if n > len(self._up):
            self._up, self._down = _powers(_ODD, max(n, SLICE_BYTES)), _powers(_ODD_INVERSE, max(n, SLICE_BYTES))
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
        before[edges] = False
        after[edges - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self._down[:n][starts])
        return Words(hashes, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's shingles of ``width`` words.

    A document with fewer words has its whole sequence as its one shingle, one without words none.
    """
    h, bounds = words
    rolled = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        rolled = mixed(rolled * _ODD + h[k : k + len(rolled)])
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mixed(whole * _ODD + h[k])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def lower_code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, one after another, and each text's offsets in them."""
    lowered = [(t or "").lower() for t in texts]
    offsets = np.zeros(len(lowered) + 1, np.int64)
    np.cumsum([len(t) for t in lowered], out=offsets[1:])
    return np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def sliced_rows(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded total text size."""
    for first, end, _, _ in text_slices(texts, max_bytes):
        yield first, end
