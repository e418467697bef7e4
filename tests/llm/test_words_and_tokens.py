"""Words, token counts and the merging of pairs."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slotcast.llm import tokens
from slotcast.llm.words import ALPHANUMERIC, NOT_SPACE, hashed_words

ODD_TEXTS = ["One two  two\tONE", None, "", " \n ", "é È x", "a-b_c 12", "x" * 700_000, "last one"]


def test_equal_words_and_only_those_have_equal_hashes():
    for inside, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        hashes, expected, counts = [], [], []
        for part in hashed_words(pa.array(ODD_TEXTS), inside):
            hashes += part.hashes.tolist()
            counts += part.counts.tolist()
        for text in ODD_TEXTS:
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            expected.append(re.findall(pattern, lowered))
        flat = [w for words in expected for w in words]
        assert counts == [len(words) for words in expected]
        assert len(dict(zip(flat, hashes))) == len(set(hashes)) == len(set(zip(flat, hashes)))


def test_a_slice_of_a_column_is_read_in_place():
    part = next(hashed_words(pa.array(["a b", "c", "d e f"]).slice(1)))
    assert part.counts.tolist() == [1, 3]
    assert not list(hashed_words(pa.array([], pa.string())))


def test_counts_match_the_reference_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t for t in ODD_TEXTS if t != "x" * 700_000] + [
        "It's the DOG'S 3rd 1234!! <|endoftext|>ab<|startoftext|>", "ΑΣ ΣΑΣ İstanbul ǅ ﬁ é", "日本語 テキスト 🙂🙂   x",
        "supercalifragilisticexpialidocious" * 30, "a\x1cb\x85c", "''re 're ve've", "<|endoftext|"]
    got = {r.doc_id: r.n for r in docs(texts).select(
        "doc_id", tokens.token_count(spark, F.col("text"), path).alias("n")).collect()}
    reference = Tokenizer.from_file(path)
    assert [got[i] for i in range(len(texts))] == [
        len(reference.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_a_long_run_of_letters_is_merged_in_near_linear_time():
    merger = tokens.PairMerger([["a", "a"], ["aa", "aa"], ["aa", "a</w>"]], "</w>")
    assert merger["a" * 5] == 3 - 1  # aaaa + a</w>
    assert merger["aaa"] == 1  # aa + a</w>, then joined
    assert merger["a" * 100_001] == 25_001
    assert merger["b"] == 1 and np.isscalar(merger["ab"])
