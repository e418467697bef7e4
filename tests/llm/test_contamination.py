"""Benchmark passages: exact phrases, words near one another, and the share that counts."""

from __future__ import annotations

import hashlib

from slotcast.llm import contamination as C


def test_hits_items_and_the_threshold(spark, docs, prose):
    item, short = prose("i", 20), "tiny question"
    texts = [f"{prose('a', 30)} {item.upper()}! {prose('b', 30)}", " ".join(item.split()[:12]), prose("c", 500) + " Tiny, question?",
             "tiny", None, "", " ".join(item.split()[3:16]) + " " + " ".join(item.split()[3:16])]
    items = spark.createDataFrame([(2, item), (10, short), (10, short), (3, None), (4, "...")], "item_id int, text string")
    got = {r.doc_id: r for r in C.contamination(docs(texts), items).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) for i in range(len(texts))] == [
        (80, 20, 1, True), (12, 0, 0, False), (502, 2, 1, False), (1, 0, 0, False), (0, 0, 0, False), (0, 0, 0, False),
        (26, 26, 1, True)]
    assert got[0].items_sha256 == hashlib.sha256(b"2").hexdigest()
    assert got[1].items_sha256 == hashlib.sha256(b"").hexdigest()


def test_phrases_never_run_over_the_end_of_a_text(spark, docs, prose):
    words = prose("z", 13).split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = C.contamination(docs([" ".join(words[:6]), " ".join(words[6:])]), items)
    assert got.filter("n_hit > 0").count() == 0


def test_blocks_of_phrases_give_the_same_passages(spark, docs, prose, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 15)) for i in range(6)], "item_id long, text string")
    index = C.build_index(docs([" ".join(prose(i, 15) for i in range(6)), prose(2, 15), "none"]))
    whole = C.find_passages(index, items).select("id", "n_words", C.words_covered(C.F.col("passages"))).collect()
    monkeypatch.setattr(C, "PHRASES_AT_ONCE", 4)
    parts = C.find_passages(index, items).select("id", "n_words", C.words_covered(C.F.col("passages"))).collect()
    assert sorted(whole) == sorted(parts) == [(0, 90, 90), (1, 15, 15), (2, 1, 0)]


def test_words_in_any_order_near_one_another(spark, docs):
    items = spark.createDataFrame([("q", "red green blue")], "item_id string, text string")
    index = C.build_index(docs(["blue a red b green", "red green " + "x " * 9 + "blue", "red green", "green"]))
    found = {r.id: [(p.first, p.last, p.item) for p in r.passages]
             for r in C.find_passages(index, items, distance=5).collect()}
    assert found[0] == [(0, 4, "q")] and found[1] == found[2] == found[3] == []


def test_repeated_words_need_places_of_their_own(spark, docs):
    items = spark.createDataFrame([("q", "the cat the dog")], "item_id string, text string")
    index = C.build_index(docs(["cat the dog", "the the cat dog", "dog the cat x the", "the cat dog", "cat dog the the the"]))
    found = {r.id for r in C.find_passages(index, items, distance=6).collect() if r.passages}
    assert found == {1, 2, 4}


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert C.contamination(docs(["some text"]), none).first().n_hit == 0
    assert C.contamination(docs(["some text"]).limit(0), none).count() == 0
