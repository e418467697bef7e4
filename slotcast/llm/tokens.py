"""Token counts of whole texts under a byte-pair vocabulary, without building the tokens.

A word starts as its bytes. A heap yields the adjacent pair of lowest rank, a
linked list joins it, and the count is the number of symbols less the number of
merges. The cost of a word of n bytes is n log n, so a text that is one long
run of letters is no problem.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CACHED_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerger(dict):
    """Tokens per word: a dictionary that works out missing words by merging pairs.

    It empties itself when it holds `CACHED_WORDS` words, so its size is bounded.
    """

    def __init__(self, merges: list, word_end: str):
        super().__init__()
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank
                      for rank, pair in enumerate(merges)}
        self.word_end = word_end
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self.merged(word)
        if len(word) <= 64:
            self[word] = n
        return n

    def merged(self, word: str) -> int:
        ranks = self.ranks
        parts: list[str | None] = [self.symbols[b] for b in word.encode()]
        n = left_over = len(parts)
        parts[-1] += self.word_end
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1)
                if (rank := ranks.get((parts[i], parts[i + 1]))) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been merged since
            parts[i] += parts[j]
            parts[j] = None
            k = after[i] = after[j]
            left_over -= 1
            if k < n:
                before[k] = i
                if (rank := ranks.get((parts[i], parts[k]))) is not None:
                    heappush(heap, (rank, i))
            k = before[i]
            if k >= 0 and (rank := ranks.get((parts[k], parts[i]))) is not None:
                heappush(heap, (rank, k))
        return left_over


class TokenCounter:
    """Counts tokens as the vocabulary file describes: special strings, clean-up, words, merges."""

    def __init__(self, model: dict):
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        words = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.words = regex.compile(words.replace(r"\s", r"\p{White_Space}"))
        self.sizes = PairMerger(model["model"]["merges"], model["model"]["end_of_word_suffix"])

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        pieces = self.special.split(text) if "<" in text else [text]
        n = len(pieces) - 1
        for piece in pieces:
            # Each capital sigma is lower-cased alone, never as the end of a word.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            n += sum(map(self.sizes.__getitem__, self.words.findall(piece)))
        return n


def read_vocabulary(path: str) -> dict:
    """A JSON vocabulary with lower-casing, a split pattern and byte-pair merges."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    kinds = [n["type"] for n in (model["normalizer"] or {}).get("normalizers", [])]
    if model["model"]["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"]:
        raise ValueError(f"{path}: not a lower-casing byte-pair vocabulary")
    return {k: model[k] for k in ("added_tokens", "pre_tokenizer")} | {
        "model": {k: model["model"][k] for k in ("merges", "end_of_word_suffix")}}


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of each whole text as BIGINT; null and empty texts have none.

    `vocabulary` is a path that the session's own process can read. The file
    has a fixed size (some megabytes) and is broadcast. Strings of the
    vocabulary's special tokens count as one token each; none is added.
    """
    model = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model.value)
        for texts in batches:
            yield pa.array((counter(t.as_py()) for t in texts), pa.int64())

    return count(text)
