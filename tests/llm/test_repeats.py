"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from slotcast.llm.queries import periodic_run_digests
from slotcast.llm.repeats import occurrences, periodic_runs, restored, runs, transformed


def _plain_runs(words):
    """`(start, length, period)` of all runs, by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_transform_and_its_inverse():
    draw = np.random.default_rng(0)
    for n in (2, 8, 1024):
        x = draw.integers(0, 2**30, (3, n)).astype(np.uint64)
        assert (restored(transformed(x)) == x).all()


def test_every_occurrence_of_a_block_is_found():
    words = np.random.default_rng(1).integers(0, 2, 400)
    for size in (1, 2, 4, 8):
        starts = np.arange(0, 400 - size + 1, size)
        got = set(zip(*(x.tolist() for x in occurrences(words, starts, size))))
        assert got == {(s, d) for s in starts.tolist() for d in range(size, 2 * size)
                       if s + d + size <= 400 and (words[s:s + size] == words[s + d:s + d + size]).all()}


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_a_plain_search(seed):
    draw = random.Random(seed)
    words: list[int] = []
    while len(words) < 400:  # nested and adjoining repeats of few different words
        part = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.randint(1, 25))]
        if words and draw.random() < 0.4:
            part = words[-draw.randint(1, 40):]
        whole = part * draw.choice([1, 1, 3, 4, 5, 9])
        words += whole[:len(whole) - draw.randint(0, len(part) - 1)]
    assert runs(np.array(words)).tolist() == [list(r) for r in _plain_runs(words)]


def test_odd_texts(spark, docs, prose):
    once = prose("a", 70)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a A a A a A a", f"{once} " * 4, f"x {once} {once} y",
             "the  the\tthe\nthe the the end", "           ", "b c " * 60_000, "a a a a a a"]
    rows = {r.id: r for r in periodic_runs(docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 10_000:
            expected = [(0, len(words), 2)]
        else:
            expected = _plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == expected
        gone = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_missing_ids_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string, runs string"
    rows = [(None, "a a a a a a b", "own"), (3, "c", "own"), (3, "c", "own")]
    found = periodic_runs(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.id or 0, len(r.runs), r.collapsed) for r in found) == [(0, 1, "a b"), (3, 0, "c"), (3, 0, "c")]
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0


def test_digests_of_a_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()} | {-1: "x y x y x y x y z z z z z z"}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(-1, texts[-1])], "doc_id long, text string"))
    for r in periodic_run_digests(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        found = _plain_runs(words)
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        longest = min(found, key=lambda x: (-x[1], x[0], x[2])) if found else (None, None, None)
        assert (r.n_runs, r.start, r.length, r.period) == (len(found), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if found else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in found)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
