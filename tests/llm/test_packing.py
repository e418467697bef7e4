"""Packing: every token in one piece, sequences without gaps, and the tokens of the library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotcast.llm.packing import OpenWindows, Piece, best_fit_decreasing, packed_texts, tokens_in
from slotcast.llm.queries import document_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check_packing(pieces, tokens, window):
    """`pieces` are (text, start, ids, text_tokens, sequence, offset); `tokens` the expected ids of each text."""
    found, sequences = {}, {}
    for text, start, ids, n, sequence, offset in pieces:
        assert n == len(tokens[text])
        found.setdefault(text, []).append((start, ids))
        sequences.setdefault(sequence, []).append((offset, len(ids)))
    assert {t: [i for _, ids in sorted(p) for i in ids] for t, p in found.items()} == tokens
    for text, parts in found.items():
        at = 0
        for start, ids in sorted(parts):
            assert start == at and len(ids)
            at += len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == window or (at < window and at & (at - 1) == 0)


def test_tightest_window_is_found():
    windows, rooms, draw = OpenWindows(100), [], random.Random(1)
    for _ in range(2000):
        length = draw.randint(1, 100)
        if draw.random() < 0.5:
            windows.add(length, [length])
            rooms.append(length)
        else:
            fitting = [r for r in rooms if r >= length]
            found = windows.take_tightest(length)
            assert found == ((min(fitting), [min(fitting)]) if fitting else None)
            if fitting:
                rooms.remove(min(fitting))


def test_best_fit_decreasing_matches_a_plain_search():
    draw = random.Random(2)
    lengths = [draw.randint(1, 60) for _ in range(300)]
    plain = []
    for n in sorted(lengths, reverse=True):
        fitting = [w for w in plain if sum(w) + n <= 100]
        if fitting:
            max(fitting, key=sum).append(n)
        else:
            plain.append([n])
    windows = best_fit_decreasing([Piece(None, 0, n) for n in lengths], 100)
    assert sorted(map(tokens_in, windows)) == sorted(map(sum, plain))
    assert sorted(p.length for w in windows for p in w) == sorted(lengths)


def test_odd_texts_keep_the_library_s_tokens(spark, docs, prose):
    texts = [None, "", " \n\t ", "Hello, WORLD! it's 42", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b",
             "ΟΔΟΣ Σ é ́x y z", "x" * 5000, prose("a", 3000), prose("a", 3000), "one\x1ctwo\x85three",
             "the " * 70_000]
    library = Tokenizer.from_file(VOCABULARY)
    tokens = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    pieces = [(r.id, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.text_tokens, r.sequence_id, r.offset)
              for r in packed_texts(docs(texts), VOCABULARY, window=256).collect()]
    _check_packing(pieces, tokens, 256)


def test_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string, start long"
    rows = packed_texts(spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (None, "c", 7)], schema), VOCABULARY).collect()
    assert sorted((r.id or 0, len(r.ids) // 4) for r in rows if r.start == 0)[0][0] == 0
    assert sum(len(r.ids) // 4 for r in rows) == 8
    assert packed_texts(spark.createDataFrame([], schema), VOCABULARY).count() == 0
    with pytest.raises(ValueError):
        packed_texts(spark.createDataFrame([], schema), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_of_a_whole_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    library = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    sequences, seen = {}, dict.fromkeys(texts, 0)
    for r in document_packing(spark, sf0001).orderBy("doc_id", "start").collect():
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 4096 or bin(ends[-1]).count("1") == 1
