"""Ranked lexical search for many queries at once, by reversed roles.

The queries' terms form the inverted index, which is small and goes to every
task. Documents stream through it: each one's term counts meet the queries that
hold those terms, and every query keeps a bounded heap of its best documents.
The tasks' heaps are merged in the end. More queries than one index may hold
are answered in several passes.

Terms are runs of digits, letters and characters beyond ASCII, and only A-Z are
lower-cased. Scores are whole numbers, so results don't depend on the order in
which anything is added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.staging import staged
from slotcast.llm.words import ALPHANUMERIC, Words, hashed_words

BEST = 20
#: Bytes of query text that one index is built from, at most.
INDEX_BYTES = 16 << 20
#: Scores that a task works out at a time: documents times queries.
SCORES = 1 << 21


class QueryIndex:
    """For each term, the queries that hold it and how often."""

    def __init__(self, queries: pa.Table):
        self.names, query = np.unique(queries["id"].to_numpy(), return_inverse=True)
        found = [(words.hashes, np.repeat(query[words.first:words.first + len(words.counts)], words.counts))
                 for words in hashed_words(queries["text"], ALPHANUMERIC)]
        terms = np.concatenate([np.zeros(0, dtype=np.uint64), *(h for h, _ in found)])
        holder = np.concatenate([np.zeros(0, dtype=np.int64), *(q for _, q in found)])
        self.terms, term = np.unique(terms, return_inverse=True)
        postings, self.repeats = np.unique(np.stack([term, holder]), axis=1, return_counts=True)
        self.queries = postings[1]
        self.bounds = np.searchsorted(postings[0], np.arange(len(self.terms) + 1))

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair of a text and an indexed term in it: text, term, occurrences."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.terms) or not len(words.hashes):
            return none, none, none
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[term] == words.hashes
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        pairs, times = np.unique(text[known] * len(self.terms) + term[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), times


class Best:
    """Bounded heaps with each query's best documents: highest score, then lowest id."""

    def __init__(self, queries: int, size: int):
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        self.size = size
        self.least = np.zeros(queries, dtype=np.int64)
        self.last = np.full(queries, np.iinfo(np.int64).min)

    def update(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents by a matrix of scores, one row a document; 0 is no match."""
        better = (scores > self.least) | ((scores == self.least) & (ids[:, None] < self.last))
        for query in np.flatnonzero(better.any(axis=0)).tolist():
            heap, rows = self.heaps[query], np.flatnonzero(better[:, query])
            order = np.lexsort((ids[rows], -scores[rows, query]))[:self.size]
            for score, name in zip(scores[rows[order], query].tolist(), ids[rows[order]].tolist()):
                if len(heap) < self.size:
                    heappush(heap, (score, -name))
                elif heappushpop(heap, (score, -name)) == (score, -name):
                    break
            if len(heap) == self.size:
                self.least[query], self.last[query] = heap[0][0], -heap[0][1]


def _scores(index: QueryIndex, weights: np.ndarray, norm: np.ndarray, text: np.ndarray, term: np.ndarray,
            times: np.ndarray) -> np.ndarray:
    """The score of each text (a row) for each query, from the texts' term counts."""
    value = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[text]))
    holders = index.bounds[term + 1] - index.bounds[term]
    posting = np.repeat(index.bounds[term] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
    out = np.zeros((len(norm), len(index.names)), dtype=np.int64)
    np.add.at(out, (np.repeat(text, holders), index.queries[posting]),
              np.repeat(value, holders) * index.repeats[posting])
    return out


def _answered(docs: DataFrame, queries: pa.Table, best: int) -> DataFrame:
    """Every task's best documents for some queries: `query, id, score`."""
    context = docs.sparkSession.sparkContext
    index = context.broadcast(QueryIndex(queries))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(index.value.terms), dtype=np.int64)
        texts = terms = 0
        for batch in batches:
            for words in hashed_words(batch.column("text"), ALPHANUMERIC):
                holders += np.bincount(index.value.counts(words)[1], minlength=len(holders))
                texts += int(np.count_nonzero(words.counts))
                terms += len(words.hashes)
        # The last two rows count the texts that have terms at all, and all their terms.
        counts = np.append(holders, [texts, terms])
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "n"])

    sums = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(index.value.terms) + 2, dtype=np.int64)
    totals[sums["term"].to_numpy()] = sums["n"].to_numpy()
    n_texts, n_terms = totals[-2:].tolist()
    weights = context.broadcast(np.floor(1000 * np.log((2 * n_texts + 2) / (2 * totals[:-2] + 1))).astype(np.int64))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, heaps = index.value, Best(len(index.value.names), best)
        step = max(1, SCORES // max(1, len(known.names)))
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for words in hashed_words(batch.column("text"), ALPHANUMERIC):
                text, term, times = known.counts(words)
                # 100 - 25 + 25 times the length in average lengths; Python's numbers can't overflow.
                norm = np.array([75 + 25 * n * n_texts // max(1, n_terms) for n in words.counts.tolist()], dtype=np.int64)
                for a in range(0, len(norm), step):
                    some = slice(*np.searchsorted(text, [a, a + step]))
                    heaps.update(ids[words.first + a:words.first + min(a + step, len(norm))],
                                 _scores(known, weights.value, norm[a:a + step], text[some] - a, term[some], times[some]))
        rows = [(name, -doc, score) for name, heap in zip(known.names.tolist(), heaps.heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows
                                         else [pa.array([], pa.int64())] * 3, ["query", "id", "score"])

    return docs.filter("id is not null").mapInArrow(searched, "query long, id long, score long")


def best_matches(docs: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id",
                 text_column: str = "text", query_id: str = "item_id", query_text: str = "text",
                 index_bytes: int = INDEX_BYTES) -> DataFrame:
    """`query, rank, id, score`: the `best` highest-scoring documents of every query.

    A document scores by how often it holds the query's terms, less if it is
    long, more for terms that few documents hold; terms repeated in the query
    count each time. Ranks count from 1, and equal scores rank by id. Documents
    that share no term with the query aren't listed.

    Ids are whole numbers. Repeated document rows rank one by one; a document
    without an id counts in the statistics and isn't listed. A query's equal rows
    count once, and its different ones together make one query; queries without
    an id or a term have no answer. Either table may be empty.

    The work grows with documents times the queries whose terms they hold, in
    one pair of passes for every `index_bytes` of query text.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    queries = (queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text"))
               .filter("id is not null and text is not null").distinct())
    size = queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    # Twice as many blocks as would do if they came out even.
    blocks = 1 if size <= index_bytes else 2 * -(-size // index_bytes)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        some = _answered(docs, queries.filter(F.col("block") == block).select("id", "text").toArrow(), best)
        if blocks > 1:
            some = staged(some, f"matches_{block}")
        found = some if found is None else found.union(some)
    by_score = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= best)
            .select("query", "rank", "id", "score"))
