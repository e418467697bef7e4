"""A text-quality classifier learnt from trusted good texts and unlabelled web text.

Positive-unlabelled learning: with an estimated share of good texts, the risk on
bad ones follows from the unlabelled texts less the good ones among them. That
part can't be negative for any real classifier, so where a sample makes it so,
the fit steps back instead of following it.

A text is described by how it is written, not by what it says: shares of
character classes, repeated words and phrases, word and line lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.words import Words, hashed_words, mix

#: Largest number of good and of unlabelled texts that a fit looks at.
SAMPLE = 20_000
#: Texts that score at least this much count as good.
GOOD = 0.3
STEPS = 400
RATE = 0.05
#: Repeated words are counted within so many words, so that long texts don't look repetitive.
STRETCH = 128

# Byte classes: lower case, upper case, digits, spaces, line ends, sentence marks, quotes and
# brackets, exclamation and question marks, bars, other symbols, control bytes, beyond ASCII.
_GROUPS = [range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\r\n", b".,;:-", b"'\"()[]{}<>",
           b"!?", b"|", b"#$%&*+/=@\\^_`~", [*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F],
           range(0x80, 0x100)]
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _i


def _share_repeated(values: np.ndarray, text: np.ndarray, place: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the share of values that stood before in the same stretch of `STRETCH` words."""
    stretch = mix((text << 32 | place // STRETCH).astype(np.uint64))
    new = np.unique(stretch ^ values, return_index=True)[1]
    total = np.bincount(text, minlength=n_texts)
    return 1 - np.bincount(text[new], minlength=n_texts) / np.maximum(total, 1)


def _features(words: Words) -> np.ndarray:
    n = len(words.counts)
    sizes = np.diff(words.text_bounds)
    kinds = np.bincount(np.repeat(np.arange(n) * len(_GROUPS), sizes) + _CLASS[words.raw],
                        minlength=n * len(_GROUPS)).reshape(n, -1)
    text = np.repeat(np.arange(n), words.counts)
    place = np.arange(len(text)) - words.bounds[text]
    within = np.flatnonzero(text[:-1] == text[1:])
    pairs = words.hashes[within] * np.uint64(3) + words.hashes[within + 1]
    same = within[words.hashes[within] == words.hashes[within + 1]]
    per_word = np.maximum(words.counts, 1)
    length = np.bincount(text, weights=words.ends - words.starts, minlength=n) / per_word
    return np.column_stack([
        np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.log1p(length), words.counts == 0,
        _share_repeated(words.hashes, text, place, n), _share_repeated(pairs, text[within], place[within], n),
        np.sqrt(np.bincount(text[same], minlength=n) / per_word)])


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of features for some texts at a time; null counts as empty."""
    for words in hashed_words(texts):
        yield _features(words)


class Classifier:
    """A network of one small hidden layer over standardised features."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 12, seed: int = 0):
        both = np.concatenate([good, unlabelled])
        self.middle, self.spread = both.mean(axis=0), both.std(axis=0) + 1e-3
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.3, (both.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, 0.3, hidden), np.zeros(1)]
        self._fit(self._scaled(good), self._scaled(unlabelled), prior)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.middle) / self.spread, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        inner = np.tanh(x @ a + b)
        return inner, 1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30)))

    def _gradients(self, x: np.ndarray, inner: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * self.weights[2] * (1 - inner**2)
        return [x.T @ back, back.sum(axis=0), inner.T @ slope, slope.sum(keepdims=True)]

    def _fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            (g_in, g), (u_in, u) = self._forward(good), self._forward(unlabelled)
            # The loss is the probability given to the wrong answer. What calling texts bad costs on
            # bad ones is the cost on unlabelled texts less that on the good ones among them.
            bad_risk = u.mean() - prior * g.mean()
            as_bad = [a - b for a, b in zip(self._gradients(unlabelled, u_in, u * (1 - u) / len(u)),
                                            self._gradients(good, g_in, prior * g * (1 - g) / len(g)))]
            if bad_risk >= 0:
                as_good = self._gradients(good, g_in, -prior * g * (1 - g) / len(g))
                slopes = [a + b for a, b in zip(as_good, as_bad)]
            else:
                slopes = [-x for x in as_bad]
            for w, m, v, s in zip(self.weights, first, second, slopes):
                s = s + 1e-4 * w
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._forward(self._scaled(x))[1]


def share_of_good(good: np.ndarray, web: np.ndarray, seed: int = 0) -> float:
    """Estimate how many of the `web` texts are good, from features of trusted good ones alone.

    A first classifier learns to tell half of the good texts from the web. Above
    any threshold, web texts are at least as frequent as the good ones among them,
    so the share of web texts there over that of the other good texts bounds the
    answer. The threshold with the tightest bound, sampling error included, gives it.
    """
    order = np.random.default_rng(seed).permutation(len(good))
    fitted, kept = good[order[len(good) // 2:]], good[order[:len(good) // 2]]
    if not len(kept):
        return 0.5
    first = Classifier(fitted, web, 0.5, seed=seed)
    ours, theirs = np.sort(first(kept)), np.sort(first(web))
    thresholds = np.unique(ours)
    above = 1 - np.searchsorted(ours, thresholds) / len(ours)
    web_above = 1 - np.searchsorted(theirs, thresholds) / len(theirs)
    error = np.sqrt(1 / len(ours)) + np.sqrt(1 / len(theirs))
    best = np.argmin((web_above + error) / above)
    return float(np.clip(web_above[best] / above[best], 0.01, 1))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> Classifier:
    """Learn from `docs` (`doc_id, text`) and `labels` (`doc_id, quality`).

    Texts labelled 1 are the trusted good ones. All of `docs`, labelled or not,
    are the web text, and the share of good ones in it is estimated; other labels
    aren't used. At most `sample` texts of either kind, drawn by a hash of the id,
    are read; nothing else in this module depends on the size of the data.
    """
    drawn = F.xxhash64("doc_id", F.lit(seed))
    good = (labels.filter("quality = 1").select("doc_id").distinct()
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(drawn).limit(sample))
    web = docs.filter("doc_id is not null").select("doc_id").distinct().orderBy(drawn).limit(sample)
    chosen = good.withColumn("good", F.lit(True)).union(web.withColumn("good", F.lit(False)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in features(batch.column("text")) for row in part.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("good"), pa.array(rows, pa.list_(pa.float64()))],
                ["doc_id", "good", "x"])

    # The chosen ids are no more than twice `sample`, so they can go to every task.
    seen = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), "good", "text")
            .mapInArrow(described, "doc_id long, good boolean, x array<double>").toArrow().sort_by("doc_id"))
    x = np.array(seen["x"].to_pylist(), dtype=float).reshape(len(seen), -1)
    is_good = np.array(seen["good"].to_pylist(), dtype=bool)
    if not is_good.any():
        raise ValueError("no text is labelled as good")
    return Classifier(x[is_good], x[~is_good], share_of_good(x[is_good], x[~is_good], seed))


def quality_score(classifier: Classifier, text: Column) -> Column:
    """Probability-like score from 0 (poor) to 1 (good) of each whole text; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(classifier(x) for x in features(texts))]))

    return score(text)
