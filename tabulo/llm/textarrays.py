"""Words and hashes of whole Arrow text columns, computed with NumPy on the UTF-8 bytes.

Every function works on a slice of texts laid end to end. A word is a run of bytes other
than blank, tab, line feed, vertical tab, form feed and carriage return; hashing treats
A-Z as a-z. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = BYTE_CODES[_LOWER]


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    return _powers(base, 1 << max(10, (n - 1).bit_length()))[:n]


@dataclass
class TextSlice:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``max_bytes`` (one longer text stays whole); NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Word bounds in a slice (bytes, end exclusive); text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: TextSlice, blank: np.ndarray = _BLANK) -> Words:
    """Find the words of every text in a slice; ``blank`` says for each byte whether it parts words."""
    size = len(texts.data)
    inside = ~blank[texts.data]
    fresh = np.zeros(size + 1, dtype=bool)
    fresh[texts.offsets] = True
    before = np.empty(size, dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (fresh[:-1] | ~before))
    after = np.zeros(size, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (fresh[1:] | ~after)) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: TextSlice, words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(texts, words.starts, words.ends)


def span_hashes(texts: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, whatever its place: differences of one running polynomial sum."""
    size = len(texts.data)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_LOWER_CODES[texts.data] * powers(_BASE, size) if size else total[1:], out=total[1:])
    back = powers(pow(_BASE, -1, 2**64), size + 1)
    return mix((total[ends] - total[starts]) * back[starts])


def shingle_sets(texts: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words of each text, as sorted hashes; text ``i`` has ``[bounds[i], bounds[i + 1])``.

    A text with fewer words, but not none, has its whole sequence as its one run.
    """
    words = find_words(texts)
    hashes, counts = word_hashes(texts, words), np.diff(words.bounds)
    step = powers(0xD6E8FEB86659FD93, width)
    n = max(0, len(hashes) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs += hashes[k:k + n] * step[k]
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = np.zeros(bounds[-1], dtype=np.uint64)
    long = np.repeat(counts >= width, sizes)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], sizes)
    found[long] = runs[place[long]]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for k in range(width - 1):
        has = short[counts[short] > k]
        found[bounds[has]] += hashes[words.bounds[has] + k] * step[k]
    found[bounds[short]] += counts[short].astype(np.uint64)
    found = mix(found)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        found[a:b].sort()
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
