"""Ranked search against every document scored for every query, one after another."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from slotcast.llm.queries import benchmark_search
from slotcast.llm.search import best_matches

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(docs, queries, best):
    """`docs` are (id, text); `queries` maps ids to texts."""
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for q, text in queries.items():
        scores = []
        for i, c in counted:
            if i is not None and c:
                m = 100 - 25 + 25 * c.total() * n_docs // length
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
                if score > 0:
                    scores.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_ranks_equal_those_of_a_plain_search(spark, docs, index_bytes):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "a_b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return " ".join(draw.choices(vocabulary, weights, k=n))

    texts = [None, "", "...", *(text(draw.randint(1, 90)) for _ in range(150)), *["w1 W1 w7"] * 30, "w3 " * 60_000]
    queries = {i: text(12) for i in range(20)} | {30: "w7 w7 w7", 31: "unknown words", 32: "", 33: None}
    rows = [*queries.items(), (30, "w7 w7 w7"), (None, "w1")]
    found = best_matches(docs(texts).repartition(5), spark.createDataFrame(rows, "item_id long, text string"),
                         best=7, index_bytes=index_bytes)
    assert sorted(map(tuple, found.collect())) == _ranked(enumerate(texts), queries, 7)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, score string"
    rows = [(None, "a b"), (4, "a c"), (4, "a c"), (2, "b")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], schema)
    queries = spark.createDataFrame([(1, "a"), (1, "b")], "item_id long, text string")
    assert sorted(map(tuple, best_matches(docs, queries).collect())) == _ranked(rows, {1: "a b"}, 20)
    assert best_matches(docs.limit(0), queries).count() == 0
    assert best_matches(docs, queries.limit(0)).count() == 0


def test_search_of_whole_tables(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = dict(map(tuple, spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()))
    assert sorted(map(tuple, benchmark_search(spark, sf0001).collect())) == _ranked(docs, items, 20)
