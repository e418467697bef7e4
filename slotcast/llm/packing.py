"""Packs tokenised texts into windows of a fixed size for training, without padding.

Texts longer than a window are first cut into full windows. What is left over is
packed best-fit decreasing: the longest piece first, each into the open window
with the least room that still takes it. Few gaps remain, and pieces cut from
the emptiest windows fill them. The last window of a task is divided into
sequences whose lengths are powers of two.

Each task packs its own texts while it reads them, some millions of tokens at a
time, so nothing is shuffled and memory doesn't grow with the data.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotcast.llm.tokens import TokenCounter, byte_symbols, read_vocabulary
from slotcast.llm.words import AS_WRITTEN, NOT_SPACE, Words, hashed_words

WINDOW = 4096
#: Tokens that a task packs together.
POOL_TOKENS = 1 << 22
#: Distinct words whose tokens a task remembers.
CACHED_WORDS = 400_000


class Piece(NamedTuple):
    """Tokens `start` to `start + length` of a text."""
    text: object
    start: int
    length: int


class OpenWindows:
    """Windows with room left, in a segment tree over the amount of room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, room: int, window: list) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, list] | None:
        """Remove and return the window with the least room of at least `length`."""
        node = length + self.leaves
        if not self.below[node]:
            while node & 1 or not self.below[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.below[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(pieces: Iterable[Piece], size: int) -> list[list[Piece]]:
    """Windows of at most `size` tokens that hold all pieces whole."""
    open_windows, windows = OpenWindows(size), []
    for piece in sorted(pieces, key=lambda p: -p.length):
        found = open_windows.take_tightest(piece.length)
        if found is None:
            found = size, []
            windows.append(found[1])
        room, window = found
        window.append(piece)
        if room > piece.length:
            open_windows.add(room - piece.length, window)
    return windows


def tokens_in(window: list[Piece]) -> int:
    return sum(p.length for p in window)


def filled_up(windows: list[list[Piece]], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill gaps with tokens from the emptiest windows.

    Returns full windows, and the pieces of the only one that isn't full.
    """
    full, left = [], deque(sorted(windows, key=tokens_in, reverse=True))
    while left:
        window = left.popleft()
        gap = size - tokens_in(window)
        while gap and left:
            text, start, length = left[-1].pop()
            taken = min(gap, length)
            window.append(Piece(text, start, taken))
            gap -= taken
            if taken < length:
                left[-1].append(Piece(text, start + taken, length - taken))
            if not left[-1]:
                left.pop()
        if gap:
            return full, window
        full.append(window)
    return full, []


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Divide pieces into sequences whose lengths are different powers of two, longest first."""
    left, n = pieces[::-1], tokens_in(pieces)
    for size in (1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1):
        sequence = []
        while size:
            text, start, length = left.pop()
            taken = min(size, length)
            sequence.append(Piece(text, start, taken))
            size -= taken
            if taken < length:
                left.append(Piece(text, start + taken, length - taken))
        yield sequence


class WordTokens:
    """Token ids of whole texts, from a table of the tokens of each distinct word.

    The vocabulary's tokens never reach across white space, so a text's tokens
    are those of its words one after another.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task keeps to its own core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.parts, self.symbols = TokenCounter(json.loads(vocabulary)).words, byte_symbols()
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.known: dict[str, list[int]] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _tokens(self, word: str) -> list[int]:
        """Tokens of a word without special strings."""
        if not word.isascii():
            # Each capital sigma is lower-cased alone, never as the end of a word.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        ids = []
        for part in self.parts.findall(word.lower()):
            found = self.known.get(part)
            if found is None:
                symbols = part if part.isascii() and part.isprintable() else "".join(
                    map(self.symbols.__getitem__, part.encode()))
                found = self.known[part] = [t.id for t in self.merges.tokenize(symbols)]
            ids += found
        return ids

    def _learn(self, words: Words, hashes: list[int], places: np.ndarray) -> None:
        raw = words.raw.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist())]
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids if "<|" in t else self._tokens(t) for t in texts]
        self.rows.update(zip(hashes, range(len(self.rows), len(self.rows) + len(ids))))
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(ids)), dtype=np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids])])

    def __call__(self, words: Words) -> Iterator[np.ndarray]:
        """The token ids of each text of a slice."""
        if len(self.rows) > CACHED_WORDS:
            self._clear()
        hashes, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        row = np.fromiter((self.rows.get(h, -1) for h in hashes), dtype=np.int64, count=len(hashes))
        missing = np.flatnonzero(row < 0)
        if len(missing):
            row[missing] = np.arange(len(missing)) + len(self.rows)
            self._learn(words, [hashes[i] for i in missing.tolist()], first[missing])
        row = row[word]
        begin, sizes = self.ends[row], self.ends[row + 1] - self.ends[row]
        until = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin - until[:-1], sizes) + np.arange(until[-1])]
        bounds = until[words.bounds]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[a:b]


def packed_texts(rows: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 window: int = WINDOW, end_token: int = 2) -> DataFrame:
    """`id, start, ids, text_tokens, sequence_id, offset` for every piece of a text.

    A text's tokens are those of `vocabulary`, a JSON file with lower-casing and
    white space left out, and then `end_token`; null and empty texts have only
    that one. A piece holds the tokens from `start` on, as little-endian 32-bit
    numbers in `ids`, and stands at `offset` in its sequence. Every token lies in
    one piece. A sequence has `window` tokens or a power of two below it.

    Rows with repeated or null ids are packed one by one. An empty table gives no
    rows. Which texts share a sequence depends on how the input is partitioned.
    """
    read_vocabulary(vocabulary)  # refuses files of other kinds
    with open(vocabulary, encoding="utf-8") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(model.value)
        number = TaskContext.get().partitionId() << 33
        pool, waiting = [], 0

        def written(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for some in range(0, len(sequences), 512):
                out = []
                for sequence in sequences[some:some + 512]:
                    offset = 0
                    for (text_id, ids), start, length in sequence:
                        out.append((text_id, start, ids[start:start + length].tobytes(), len(ids), number, offset))
                        offset += length
                    number += 1
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], id_arrow), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[3:])],
                    ["id", "start", "ids", "text_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_arrow, names = batch.schema.field("id").type, batch.column("id")
            for words in hashed_words(batch.column("text"), NOT_SPACE, AS_WRITTEN):
                whole = []
                for i, ids in enumerate(tokens(words), words.first):
                    text = names[i].as_py(), np.append(ids, np.uint32(end_token)).astype("<u4")
                    n = len(text[1])
                    cut = n - n % window
                    whole += [[Piece(text, start, window)] for start in range(0, cut, window)]
                    if cut < n:
                        pool.append(Piece(text, cut, n - cut))
                        waiting += n - cut
                yield from written(whole)
                if waiting >= POOL_TOKENS:
                    full, pool = filled_up(best_fit_decreasing(pool, window), window)
                    waiting = tokens_in(pool)
                    yield from written(full)
        full, rest = filled_up(best_fit_decreasing(pool, window), window)
        yield from written(full + list(powers_of_two(rest)))

    return rows.mapInArrow(pack, f"id {id_type}, start long, ids binary, text_tokens long, "
                                 "sequence_id long, offset long")
