"""Near-duplicate texts and vectors, and connected components, against all pairs compared."""

from __future__ import annotations

import math
import random

import numpy as np

from slotcast.llm import vectors
from slotcast.llm.components import components
from slotcast.llm.near_duplicates import near_duplicates
from slotcast.llm.vectors import near_vectors


def _groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (205, 200), (200, 205)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 205: 200}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark, docs, prose):
    draw = random.Random(4)
    texts = [None, "", "  ", "two words", "TWO  words", "two wordz"]
    passage = prose("p", 40)
    for g in range(4):
        base = prose(g, 80).split()
        texts += [" ".join(base)] * 3
        for _ in range(8):  # edits around the threshold: chains whose ends differ too much
            at = draw.randrange(len(base))
            base = [*base[:at], f"new{draw.random()}", *base[at + 1:]]
            texts.append(" ".join(base))
    texts += [f"{passage} {prose(f'u{i}', 20)}" for i in range(12)]  # share a passage, not similar enough
    rows = {r.id: r for r in near_duplicates(docs(texts)).collect()}
    sets = {i: _shingles(t) for i, t in enumerate(texts)}

    def linked(a, b):
        shared = len(sets[a] & sets[b])
        return shared > 0 and 100 * shared >= 75 * len(sets[a] | sets[b])

    expected = _groups(list(sets), linked)
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert all(r.n_shingles == len(sets[i]) and r.kept == (expected[i] == i) for i, r in rows.items())


def test_rows_without_an_id_and_repeated_rows(spark, prose):
    rows = [(1, prose("a")), (1, prose("a")), (None, prose("a")), (None, prose("b")), (5, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (5, 5, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(260):
        if i % 3:
            v = rows[draw.integers(len(rows))][1]
            v = None if v is None else [x + 0.04 * float(e) for x, e in zip(v, draw.normal(size=len(v)))]
        else:
            v = draw.normal(size=8).tolist()
        rows.append((i, v, int(draw.integers(3))))
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [1.0, 0.0]]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(400, rows[0][1], None), (401, rows[0][1], rows[0][2]), (402, [2 * x for x in rows[0][1]], rows[0][2])]
    got = {r.id: r for r in near_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()}

    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    labels = {i: label for i, _, label in rows}

    def linked(a, b):
        return (a != b and a in usable and b in usable and labels[a] == labels[b]
                and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98)

    expected = _groups(list(labels), linked)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_links for i, r in got.items()} == {a: sum(linked(a, b) for b in labels) for a in labels}
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_repeated_vector_ids_and_cells_that_split(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 8)
    schema = "vec_id long, embedding array<double>, label int, least string"
    rows = [(1, [1.0, 0.0], 1, "own"), (1, [2.0, 0.0], 1, "own"), (1, [0.0, 1.0], 1, "own"), (4, [0.01, 1.0], 1, "own"),
            (None, [1.0, 0.0], 1, "own"), (6, None, 1, "own"), (6, None, 1, "own"), (0, [1.0, 0.0, 0.0], 1, "own")]
    turns = np.linspace(0, 3, 120)
    rows += [(100 + i, [5 * math.cos(a), 5 * math.sin(a)], 2, "own") for i, a in enumerate(turns)]
    got = sorted(map(tuple, near_vectors(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert [r for r in got if (r[0] or 0) < 100] == sorted([
        (1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (4, 1, 1, False), (None, 0, None, True),
        (6, 0, 6, True), (6, 0, 6, True), (0, 0, 0, True)], key=repr)
    near = [sum(math.cos(a - b) >= 0.98 for b in turns) - 1 for a in turns]
    assert [r[1] for r in got if (r[0] or 0) >= 100] == near
