"""Finds benchmark passages in training documents with a positional inverted index.

The index is a table of segments. A segment lists, for every word of some
consecutive documents, the positions where it stands. A search takes a phrase's
rarest word in the segment, shifts its positions to where the phrase would
begin, and intersects them with the shifted positions of the next rarest word,
and so on. Most phrases end at once because one of their words is missing.

Segments are built and searched where they lie, so nothing is shuffled, and the
index can be searched again for other test sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.staging import staged
from slotcast.llm.words import ALPHANUMERIC, hashed_words

PHRASE_WORDS = 13
#: Phrases that are sent to the executors at once, about 100 bytes each.
PHRASES_AT_ONCE = 100_000
#: Candidate positions that are held at once.
CANDIDATES = 1 << 20

INDEX = ("segment long, ids array<long>, bounds binary, terms binary, ends binary, positions binary")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids = batch.column("id")
        for words in hashed_words(batch.column("text"), ALPHANUMERIC):
            positions = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, ends = words.hashes[positions], np.zeros(0, dtype=np.int64)
            if len(terms):
                ends = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) + 1
                terms = terms[ends - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment]),
                 pa.array([ids.slice(words.first, len(words.counts)).to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (
                     words.bounds.astype(np.int64), terms, ends.astype(np.int64), positions))],
                ["segment", "ids", "bounds", "terms", "ends", "positions"])
            segment += 1


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the postings of every word of the lower-cased texts; null texts have none."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return staged(docs.mapInArrow(_segments, INDEX), "word_index")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("item")
        for words in hashed_words(batch.column("text"), ALPHANUMERIC):
            for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                n = min(PHRASE_WORDS, end - start)
                runs = [words.hashes[at:at + n].tobytes() for at in range(start, end - n + 1)] if n else []
                yield pa.RecordBatch.from_arrays(
                    [items.take(pa.array([words.first + i] * len(runs), pa.int64())), pa.array(runs, pa.binary())],
                    ["item", "words"])


class Postings:
    """One segment, opened for a search over some phrases' distinct words."""

    def __init__(self, bounds: bytes, terms: bytes, ends: bytes, positions: bytes, wanted: np.ndarray):
        self.bounds = np.frombuffer(bounds, dtype=np.int64)
        self.positions = np.frombuffer(positions, dtype=np.int32).astype(np.int64)
        terms, ends = np.frombuffer(terms, dtype=np.uint64), np.frombuffer(ends, dtype=np.int64)
        begins = np.append(0, ends)
        self.rank = np.searchsorted(terms, wanted)
        found = np.append(terms, 0)[self.rank] == wanted
        found &= self.rank < len(terms)
        self.rank[~found] = 0
        self.begin = begins[self.rank]
        self.count = np.where(found, np.append(ends, 0)[self.rank] - self.begin, 0)
        self._terms, self._sizes, self._keys = len(terms), np.diff(begins), None

    @property
    def keys(self) -> np.ndarray:
        """All postings as word rank and position, in order."""
        if self._keys is None:
            self._keys = np.append((np.repeat(np.arange(self._terms), self._sizes) << 32) | self.positions,
                                   np.int64(2**63 - 1))
        return self._keys

    def search(self, phrases: np.ndarray, distance: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences as phrase number, first and last position.

        `phrases` has a row of word numbers for each phrase, filled up with -1.
        Without `distance` the words must follow one another. With it, they may
        stand in any order within so many words of the phrase's rarest word.
        """
        counts = np.where(phrases < 0, np.int64(2**62), self.count[phrases])
        able = np.flatnonzero(counts.min(axis=1, initial=2**62) > 0)
        order = np.argsort(counts[able], axis=1, kind="stable")
        sizes = counts[able, order[:, 0]] if len(able) else np.zeros(0, dtype=np.int64)
        out = [(np.zeros(0, dtype=np.int64),) * 3]
        for part in np.split(np.arange(len(able)), np.flatnonzero(np.diff(np.cumsum(sizes) // CANDIDATES)) + 1):
            if len(part):
                out.append(self._intersect(phrases, able[part], order[part], sizes[part], distance))
        return tuple(np.concatenate(x) for x in zip(*out))

    def _intersect(self, phrases, able, order, sizes, distance):
        row = np.repeat(np.arange(len(able)), sizes)
        # How many earlier places of the phrase hold the same word: each needs a position of its own.
        same = phrases[able][:, :, None] == phrases[able][:, None, :]
        copy = np.tril(same, -1).sum(axis=2)
        rarest = phrases[able, order[:, 0]]
        nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = self.positions[self.begin[rarest][row] + nth]
        text = np.searchsorted(self.bounds, at, side="right")
        low, high = self.bounds[text - 1], self.bounds[text] - 1
        if distance is None:
            first = at - order[row, 0]
            last = first + (phrases[able] >= 0).sum(axis=1)[row] - 1
            keep = (first >= low) & (last <= high)
        else:
            low, high = np.maximum(low, at - distance), np.minimum(high, at + distance)
            first, last, keep = at, at, np.ones(len(at), dtype=bool)
        for step in range(1, phrases.shape[1]):
            row, at, first, last, low, high = (x[keep] for x in (row, at, first, last, low, high))
            place = order[row, step]
            word = phrases[able[row], place]
            there = word >= 0
            rank = self.rank[word] << 32
            if distance is None:
                key = rank | (first + place)
                keep = ~there | (self.keys[np.searchsorted(self.keys, key)] == key)
            else:
                place_there = np.searchsorted(self.keys, rank | low) + copy[row, place]
                near = self.keys[np.minimum(place_there, len(self.keys) - 1)]
                keep = ~there | (near <= (rank | high))
                near = np.where(there & keep, near & 0xFFFFFFFF, at)
                first, last = np.minimum(first, near), np.maximum(last, near)
        return able[row[keep]], first[keep], last[keep]


def find_passages(index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                  distance: int | None = None) -> DataFrame:
    """`id, n_words, passages` for every indexed document.

    `passages` lists `first` and `last` word and the `item` whose phrase stands
    there; phrases of an item that overlap or touch form one passage. A phrase is
    13 consecutive words of an item, or all words of a shorter one; items without
    words have none. `distance` asks for the words in any order near one another.

    Phrases are sent out in blocks of a fixed size, each with its own pass over
    the index, so any number of items can be searched for.
    """
    spark = index.sparkSession
    items = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    phrases = staged(items.distinct().mapInArrow(_phrases, "item string, words binary").distinct(), "phrases")
    blocks = max(1, -(-phrases.count() // PHRASES_AT_ONCE))
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    found = [_passages(index, phrases.filter(block == b).toPandas(), distance) for b in range(blocks)]
    if blocks == 1:
        return found[0].drop("segment", "place")
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return (together.groupBy("segment", "place").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("passages")).alias("passages")).drop("segment", "place"))


def _passages(index: DataFrame, phrases, distance: int | None) -> DataFrame:
    """One pass over the index for one block of phrases."""
    words = [np.frombuffer(w, dtype=np.uint64) for w in phrases["words"]]
    terms = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *words]))
    rows = np.full((len(words), PHRASE_WORDS), -1, dtype=np.int64)
    for row, phrase in zip(rows, words):
        row[:len(phrase)] = np.searchsorted(terms, phrase)
    names, item = np.unique(phrases["item"].fillna("").to_numpy(dtype=object).astype(str), return_inverse=True)
    sent = index.sparkSession.sparkContext.broadcast((terms, rows, names.tolist(), item))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, rows, names, item = sent.value
        for batch in batches:
            for segment in batch.to_pylist():
                ids = segment["ids"]
                postings = Postings(*(segment[k] for k in ("bounds", "terms", "ends", "positions")), terms)
                passages: list[list] = [[] for _ in ids]
                if len(terms):
                    phrase, first, last = postings.search(rows, distance)
                    text = np.searchsorted(postings.bounds, first, side="right") - 1
                    by_place = np.lexsort((first, item[phrase], text))
                    first, last = first - postings.bounds[text], last - postings.bounds[text]
                    for i in by_place.tolist():
                        name, known = names[item[phrase[i]]], passages[text[i]]
                        if known and known[-1]["item"] == name and first[i] <= known[-1]["last"] + 1:
                            known[-1]["last"] = max(known[-1]["last"], int(last[i]))
                        else:
                            known.append({"first": int(first[i]), "last": int(last[i]), "item": name})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment["segment"]] * len(ids), pa.int64()), pa.array(range(len(ids)), pa.int64()),
                     pa.array(ids, pa.int64()), pa.array(np.diff(postings.bounds)),
                     pa.array(passages, pa.list_(pa.struct(
                         [("first", pa.int64()), ("last", pa.int64()), ("item", pa.string())])))],
                    ["segment", "place", "id", "n_words", "passages"])

    return index.mapInArrow(search, "segment long, place long, id long, n_words long, "
                                    "passages array<struct<first: long, last: long, item: string>>")


def words_covered(passages: Column) -> Column:
    """Words that stand in any of the passages, each counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).cast("long").alias("last"))
    return F.aggregate(F.array_sort(passages), zero, lambda seen, p: F.struct(
        (seen["words"] + F.greatest(F.lit(0), p["last"] - F.greatest(p["first"] - 1, seen["last"]))).alias("words"),
        F.greatest(seen["last"], p["last"]).alias("last")), lambda seen: seen["words"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`doc_id, n_words, n_hit, n_items, items_sha256, contaminated` for every document.

    A document is contaminated if benchmark phrases cover a twentieth of its
    words or more. Items are named in the digest as strings, sorted and joined
    by commas; repeated items count once.
    """
    found = find_passages(build_index(docs), items)
    names = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item"])))
    return (found.select(F.col("id").alias("doc_id"), "n_words", words_covered(F.col("passages")).alias("n_hit"),
                         F.size(names).cast("long").alias("n_items"),
                         F.sha2(F.array_join(names, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
