"""Words of whole texts as 64-bit hashes, computed on Arrow's buffers.

A text column arrives as one block of UTF-8 bytes. Separators are ASCII, so
words can be found on the bytes, and a polynomial over the bytes gives every
word's hash with a few array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

# Words are runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)
    return _powers, _inverses


@dataclass
class Words:
    """The words of some consecutive texts.

    `hashes` holds all words in order, `bounds[i]:bounds[i + 1]` those of text
    `first + i`; `starts` and `ends` are byte positions in `raw`, the texts'
    bytes, and `text_bounds` are the texts' own bounds there.
    """
    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8), bounds


def hashed_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, letters: np.ndarray = LOWER) -> Iterator[Words]:
    """Hash the words of every text, some texts at a time.

    A slice holds about half a megabyte of text, or one longer text. `letters`
    lower-cases A-Z or, as `AS_WRITTEN`, tells words apart by case.
    """
    data, bounds = text_bytes(texts)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield _slice(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first],
                     first, word_bytes, letters)
        first = last


def _slice(raw: np.ndarray, rows: np.ndarray, first: int, word_bytes: np.ndarray,
           letters: np.ndarray) -> Words:
    data = letters[raw]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = rows[:-1]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(first, hashes, np.searchsorted(starts, rows), starts, ends, raw, rows)
