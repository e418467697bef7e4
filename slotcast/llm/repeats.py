"""Finds stretches of text that repeat themselves periodically, such as stuck generators and copied lines.

A run is a stretch of words in which every word equals the one a period before,
for at least four periods, and which no neighbouring word extends. For periods
from B to 2B - 1, with B a power of two, the words are cut into blocks of B. A
run holds a block that occurs again one period later, so the search compares
each block with every place in the window that follows it: the sum of squared
differences at all places comes from one convolution, done exactly by a
number-theoretic transform, and is zero where the block occurs. The distance is
then extended in both directions as far as it holds.

All texts of a slice are searched together, as words of different texts never
count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.words import AS_WRITTEN, NOT_SPACE, Words, hashed_words, mix

PERIODS = 4
SHORTEST = 6

#: 15 * 2^27 + 1 is prime and 31 a primitive root, so transforms of up to 2^27 numbers exist.
PRIME, ROOT = 15 * (1 << 27) + 1, 31
#: Numbers transformed at a time.
BATCH = 1 << 20


def _root_powers(n: int, inverse: bool) -> np.ndarray:
    """The first n / 2 powers of an n-th root of one."""
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    powers = np.ones(max(1, n // 2), dtype=np.uint64)
    step, done = pow(root, -1, PRIME) if inverse else root, 1
    while done < len(powers):
        powers[done:2 * done] = powers[:done] * np.uint64(pow(step, done, PRIME)) % PRIME
        done *= 2
    return powers


def transformed(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order; a row's length is a power of two."""
    n = x.shape[1]
    powers, half = _root_powers(n, inverse=False), n // 2
    while half:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([(a + b) % PRIME, (a + PRIME - b) * powers[::n // (2 * half)] % PRIME], axis=2)
        half //= 2
    return x.reshape(-1, n)


def restored(x: np.ndarray) -> np.ndarray:
    """Undo `transformed`."""
    n = x.shape[1]
    powers, half = _root_powers(n, inverse=True), 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * powers[::n // (2 * half)] % PRIME
        x = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], axis=2)
        half *= 2
    return x.reshape(-1, n) * np.uint64(pow(n, -1, PRIME)) % PRIME


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of `size` words occur again, `size` to 2 * `size` - 1 words later.

    Takes the blocks' starts and returns pairs of start and distance. The sum of
    squared differences is known up to a multiple of the prime. No occurrence is
    missed, and extending a distance shows whether it holds.
    """
    found = [], []
    for some in range(0, len(starts), max(1, BATCH // (2 * size))):
        at = starts[some:some + max(1, BATCH // (2 * size))]
        places = at[:, None] + np.arange(3 * size - 1)
        # Places beyond the end get a number that no word has.
        values = np.where(places < len(words), words[np.minimum(places, len(words) - 1)], PRIME - 1).astype(np.uint64)
        block, window = values[:, :size], values[:, size:]
        squares = np.cumsum(window * window % PRIME, axis=1)
        squares = np.concatenate([np.zeros_like(squares[:, :1]), squares], axis=1)
        ours = (block * block % PRIME).sum(axis=1, keepdims=True)
        theirs = squares[:, size:] - squares[:, :-size]
        gap = np.zeros((len(at), 2 * size), dtype=np.uint64)
        mirrored, follows = gap.copy(), gap
        mirrored[:, :size], follows[:, :-1] = block[:, ::-1], window
        products = restored(transformed(mirrored) * transformed(follows) % PRIME)[:, size - 1:2 * size - 1]
        row, distance = np.nonzero((ours + theirs) % PRIME == 2 * products % PRIME)
        found[0].append(at[row])
        found[1].append(distance + size)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found[0]]), np.concatenate([none, *found[1]])


def _extent(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around `at` in which words `distance` apart are equal."""
    step, end = 64, at
    while end + distance < len(words):
        same = words[end:min(end + step, len(words) - distance)]
        differ = np.flatnonzero(same != words[end + distance:end + distance + len(same)])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(same), 2 * step
    step, start = 64, at
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + distance:start + distance])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + distance


def runs(words: np.ndarray) -> np.ndarray:
    """`start, length, period` of every run in a sequence of numbers, by start, then period."""
    n = len(words)
    if n < SHORTEST:
        return np.zeros((0, 3), dtype=np.int64)
    words = np.unique(words, return_inverse=True)[1]
    # How far on each word occurs next; a block can't occur again before all its words have.
    order = np.argsort(words, kind="stable")
    next_at = np.full(n, 2 * n)
    same = words[order[:-1]] == words[order[1:]]
    next_at[order[:-1][same]] = np.diff(order)[same]

    found: dict[tuple[int, int], int] = {}
    inside = np.zeros(n, dtype=np.int64)  # the furthest end of a known run that holds each place
    size = 1
    while PERIODS * size <= n:
        starts = np.arange(n // size) * size
        recurs = next_at[:len(starts) * size].reshape(-1, size).max(axis=1)
        # In a known run, a block and its window show only multiples of that run's period.
        starts = starts[(recurs < 2 * size) & (inside[starts] < starts + 3 * size - 1)]
        done: dict[int, int] = {}
        new = set()
        for at, distance in zip(*(x.tolist() for x in occurrences(words, starts, size))):
            if at >= done.get(distance, 0):
                start, end = _extent(words, at, distance)
                done[distance] = end - distance
                if end - start >= max(SHORTEST, PERIODS * distance):
                    new.add((start, end))
                    found[start, end] = min(distance, found.get((start, end), distance))
        for start, end in new:
            np.maximum(inside[start:end], end, out=inside[start:end])
        size *= 2
    return np.array(sorted((start, end - start, period) for (start, end), period in found.items()),
                    dtype=np.int64).reshape(-1, 3)


def _slice_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a slice, with starts counted over all its words, and the words that they make redundant."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    found = runs(mix(words.hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return found, np.cumsum(edges[:-1]) > 0


def periodic_runs(rows: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id, runs, collapsed` for every text.

    `runs` lists start, length and smallest period, in words, of every stretch of
    at least six words and four periods, by start, then period. `collapsed` is
    the text with only the first period of each run left, its words joined by
    single spaces. Words are separated by ASCII white space and compared as
    written.

    Null and empty texts have no runs and collapse to an empty text. Rows with
    repeated or null ids are searched one by one.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), NOT_SPACE, AS_WRITTEN):
                found, redundant = _slice_runs(words)
                raw, bounds = words.raw.tobytes(), words.bounds.tolist()
                first = np.searchsorted(found[:, 0], words.bounds).tolist()
                starts, ends = words.starts.tolist(), words.ends.tolist()
                kept = np.flatnonzero(~redundant)
                kept_bounds = np.searchsorted(kept, words.bounds).tolist()
                kept = kept.tolist()
                lists, texts = [], []
                for i, at in enumerate(bounds[:-1]):
                    lists.append([{"start": s - at, "length": n, "period": p}
                                  for s, n, p in found[first[i]:first[i + 1]].tolist()])
                    texts.append(b" ".join([raw[starts[k]:ends[k]] for k in kept[kept_bounds[i]:kept_bounds[i + 1]]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.first, len(texts)), pa.array(lists, run_type),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    return rows.mapInArrow(searched, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, "
                                     "collapsed string")
