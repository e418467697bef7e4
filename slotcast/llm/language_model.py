"""Scores texts with a bigram model by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word
before it, how often it occurs at all, and an equal share for every known word
and one unknown one. Words before it that were seen often deserve more trust, so
the weights depend on how frequent that word is. They are learnt by expectation
maximisation on parts of the training text whose own counts are deleted first.

Counts are exact and cover all training text, whatever their number:

1. Texts are dealt to chunks of some megabytes. A chunk asks for each of its
   distinct words and pairs once, with the count it adds itself.
2. Keys meet by range. Each range adds up what the chunks say and answers every
   chunk in the order of its questions.
3. Chunks and answers meet again to score the texts.

A very frequent word is one question per chunk, so no task gets all its uses.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.staging import staged
from slotcast.llm.words import hashed_words, mix

#: Text that one task holds at a time, if no single text is longer.
CHUNK_BYTES = 8 << 20
LEAST_CHUNKS = 64
#: Every so many chunks, one serves to learn the weights.
HELD_OUT_EVERY = 8
#: Words and pairs are told apart by so many bits of hash.
KEY_BITS = 56
ROUNDS = 40
MODELS = 3

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as planes of bytes, which compress well where the high ones are empty."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token and of the pair it ends, and the texts' bounds; every text closes with an end."""
    words, pairs, sizes = [], [], []
    for part in hashed_words(texts):
        text = np.repeat(np.arange(len(part.counts)), part.counts)
        tokens = np.full(len(text) + len(part.counts), _END)
        tokens[np.arange(len(text)) + text] = part.hashes
        before = np.concatenate([[_END], tokens[:-1]])
        low, one = np.uint64(64 - KEY_BITS + 1), np.uint64(1)
        words.append((mix(tokens) >> low) << one)
        pairs.append((mix(mix(before) * _PAIR + tokens) >> low) << one | one)
        sizes.append(part.counts + 1)
    return (np.concatenate([np.zeros(0, np.uint64), *words]), np.concatenate([np.zeros(0, np.uint64), *pairs]),
            np.cumsum(np.concatenate([[0], *sizes])).astype(np.int64))


def _distinct(words: np.ndarray, pairs: np.ndarray, bounds: np.ndarray, learnt: np.ndarray) -> tuple:
    """A chunk's distinct keys in order, and how often its training texts have each."""
    known = np.repeat(learnt.astype(np.uint64), np.diff(bounds))
    both = np.concatenate([words << np.uint64(1) | known, pairs << np.uint64(1) | known])
    both.sort()
    keys = both >> np.uint64(1)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    own = np.add.reduceat(both & np.uint64(1), starts) if len(keys) else keys
    return keys[starts], own.astype(np.int64)


def _flags(chunk: pa.Table) -> np.ndarray:
    return np.array(chunk["learnt"].to_pylist(), dtype=bool)


def _ask(ranges: int):
    shift = np.uint64(KEY_BITS - (ranges.bit_length() - 1))

    def ask(chunk: pa.Table) -> pa.Table:
        keys, own = _distinct(*_keys(chunk["text"]), _flags(chunk))
        cuts = np.searchsorted(keys >> shift, np.arange(ranges + 1))
        rows = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
        return pa.table({
            "range": pa.array(rows, pa.int64()), "chunk": pa.array([chunk["chunk"][0].as_py()] * len(rows), pa.int64()),
            "keys": pa.array([_pack(np.diff(keys[cuts[r]:cuts[r + 1]], prepend=np.uint64(0))) for r in rows], pa.binary()),
            "own": pa.array([_pack(own[cuts[r]:cuts[r + 1]]) for r in rows], pa.binary())})
    return ask


def _answer(questions: pa.Table) -> pa.Table:
    asked = [np.cumsum(_unpack(k.as_py()), dtype=np.uint64) for k in questions["keys"]]
    own = np.concatenate([_unpack(o.as_py()) for o in questions["own"]]).astype(np.float64)
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, weights=own).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(a) for a in asked])[:-1])
    seen = totals[(keys & np.uint64(1) == 0) & (totals > 0)]
    first = np.arange(len(answers)) == 0
    return pa.table({"range": questions["range"], "chunk": questions["chunk"],
                     "totals": pa.array(map(_pack, answers), pa.binary()),
                     "n_words": pa.array(first * len(seen)), "n_tokens": pa.array(first * seen.sum())})


class Counts:
    """A chunk's tokens with the training counts of each, its pair and the token before it."""

    def __init__(self, chunk: pa.Table, answers: pa.Table):
        words, pairs, self.bounds = _keys(chunk["text"])
        keys, self.own = _distinct(words, pairs, self.bounds, _flags(chunk))
        answers = answers.sort_by("range")
        self.totals = np.concatenate([_unpack(t.as_py()) for t in answers["totals"]]).astype(np.int64)
        self.word, self.pair = np.searchsorted(keys, words), np.searchsorted(keys, pairs)
        self.before = np.roll(self.word, 1)  # the first text follows an end as well
        self.learnt = np.repeat(_flags(chunk), np.diff(self.bounds))


def _estimates(counts: Counts, totals: np.ndarray, n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability in the three models, and the frequency class of the token before it."""
    before = totals[counts.before]
    return (np.stack([totals[counts.pair] / np.maximum(before, 1), totals[counts.word] / max(n_tokens, 1),
                      np.full(len(before), 1 / (n_words + 1))]),
            np.frexp(before.astype(np.float64))[1])


def _tally(n_tokens: int, n_words: int):
    """Counts tokens of held-out chunks by frequency class and by their estimates in steps of a quarter bit."""
    def tally(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        counts = Counts(chunk, answers)
        rest = n_tokens - int(counts.learnt.sum())
        p, level = _estimates(counts, counts.totals - counts.own, rest, n_words)
        with np.errstate(divide="ignore"):
            steps = np.maximum(np.round(4 * np.log2(p[:2])), -1000).astype(np.int64)
        rows = np.stack([level, *steps])[:, counts.learnt]
        (level, pair, word), n = np.unique(rows, axis=1, return_counts=True)
        return pa.table({"level": pa.array(level.astype(np.int64)), "pair": pair, "word": word, "n": n.astype(np.int64)})
    return tally


def learn_weights(level: np.ndarray, p: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the models for every frequency class, by expectation maximisation.

    `p` has a row for each model. Classes start from the weights that suit all
    held-out tokens together, and these count as ten more tokens in each.
    """
    def rounds(start: np.ndarray, p: np.ndarray, n: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(ROUNDS):
            parts = weights[:, None] * p
            weights = (parts / parts.sum(axis=0) * n).sum(axis=1) + prior
            weights = weights / weights.sum()
        return weights

    even = np.full(MODELS, 1 / MODELS)
    overall = rounds(even, p, n, even)
    weights = np.tile(overall, (64, 1))
    for k in np.unique(level):
        here = level == k
        weights[k] = rounds(overall, p[:, here], n[here], 10 * overall)
    return weights


def _score(n_tokens: int, n_words: int, weights: np.ndarray):
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        counts = Counts(chunk, answers)
        p, level = _estimates(counts, counts.totals, n_tokens, n_words)
        seen = counts.totals[counts.word]
        base = np.log10((seen + 1) / (n_tokens + n_words + 1))
        starts = counts.bounds[:-1]
        return pa.table({
            "id": chunk["id"], "n_tokens": np.diff(counts.bounds),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), n_tokens), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10((weights[level].T * p).sum(axis=0)), starts)})
    return score


def score_texts(docs: DataFrame, learnt: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id, n_tokens, n_known, train_tokens, base_score, score` for every text.

    The model learns from the texts for which `learnt` is true. Tokens are the
    lower-cased words and one end per text; null counts as an empty text.
    `score` is the text's log10 probability, `base_score` that by single words
    with one added to every count. Repeated rows are scored each.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    ranges = 1 << (chunks - 1).bit_length()
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(learnt, F.lit(False)).alias("learnt"))
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))

    questions = docs.groupBy("chunk").applyInArrow(_ask(ranges), "range long, chunk long, keys binary, own binary")
    answers = staged(questions.groupBy("range").applyInArrow(
        _answer, "range long, chunk long, totals binary, n_words long, n_tokens long"), "answers")
    n_words, n_tokens = (int(x or 0) for x in answers.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    answers = answers.select("range", "chunk", "totals")

    held_out = F.col("chunk") % HELD_OUT_EVERY == 0
    tallied = (docs.filter(held_out).groupBy("chunk").cogroup(answers.filter(held_out).groupBy("chunk"))
               .applyInArrow(_tally(n_tokens, n_words), "level long, pair long, word long, n long")
               .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toArrow())
    level, pair, word, n = (tallied[c].to_numpy() for c in ("level", "pair", "word", "n"))
    p = np.stack([np.where(pair > -1000, 2.0 ** (pair / 4), 0), np.where(word > -1000, 2.0 ** (word / 4), 0),
                  np.full(len(n), 1 / (n_words + 1))])
    weights = learn_weights(level, p, n)
    return (docs.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(_score(n_tokens, n_words, weights), "id long, n_tokens long, n_known long, "
                          "train_tokens long, base_score double, score double"))
