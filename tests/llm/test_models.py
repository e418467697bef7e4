"""Language model, quality classifier, page extraction and pseudonyms."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import extraction, language_model, pseudonyms, quality
from slotcast.llm.pages import PageMaker


def test_scores_are_log_probabilities_of_a_bigram_model(spark, docs):
    texts = ["a b a b a b c", "b a", None, "", "unseen words here", "A B\na c"] * 12
    got = {r.id: r for r in language_model.score_texts(docs(texts), F.col("doc_id") % 6 != 4).collect()}
    words = [(t or "").lower().split() + [None] for t in texts]
    seen = Counter(w for i, ws in enumerate(words) if i % 6 != 4 for w in ws)
    total = sum(seen.values())
    for i, ws in enumerate(words):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws))
        assert r.score < 0
    assert got[0].score > got[0].base_score
    assert language_model.score_texts(docs([]), F.lit(True)).count() == 0


def test_scores_mix_the_three_estimates(spark, docs, monkeypatch):
    # Fixed weights for every power of two of the count of the word before, in place of learnt ones.
    weights = np.random.default_rng(2).dirichlet(np.ones(3), size=64)
    monkeypatch.setattr(language_model, "learn_weights", lambda level, p, n: weights)
    texts = ["a b a b a b c", "b a", None, "", "unseen words here", "A B\na c", "a b " * 40_000 + "c"] * 5
    got = {r.id: r for r in language_model.score_texts(docs(texts), F.col("doc_id") % 7 != 4).collect()}
    words = [[None, *(t or "").lower().split(), None] for t in texts]  # a text starts after an end and closes with one
    learnt = [ws for i, ws in enumerate(words) if i % 7 != 4]
    single = Counter(w for ws in learnt for w in ws[1:])
    pairs = Counter(pair for ws in learnt for pair in zip(ws, ws[1:]))
    total = sum(single.values())
    for i, ws in enumerate(words):
        score = 0.0
        for before, word in zip(ws, ws[1:]):
            a, b, c = weights[single[before].bit_length()]
            score += math.log10(a * pairs[before, word] / max(single[before], 1) + b * single[word] / total
                                + c / (len(single) + 1))
        assert got[i].score == pytest.approx(score)


def test_weights_find_the_model_that_made_the_tokens():
    draw = np.random.default_rng(0)
    p = draw.dirichlet(np.ones(50), size=3)  # three models over fifty words
    n = draw.multinomial(200_000, 0.7 * p[0] + 0.2 * p[1] + 0.1 * p[2])
    weights = language_model.learn_weights(np.full(50, 4), p, n)
    assert weights[4] == pytest.approx([0.7, 0.2, 0.1], abs=0.05) and weights.sum(axis=1) == pytest.approx(1)


def test_quality_is_learnt_without_bad_labels(spark, docs, prose):
    good = [f"{prose(i, 30 + i % 50).capitalize()}." for i in range(240)]
    bad = ["BUY!! NOW!! " * (5 + i % 30) for i in range(60)]
    rows = docs(good + bad)
    labels = spark.createDataFrame([(i, int(i < 240)) for i in range(0, 300, 3)] + [(4, None), (3, 1)],
                                   "doc_id long, quality int")
    score = quality.quality_score(quality.fit(rows, labels), F.col("text"))
    got = {r.doc_id: r.s for r in rows.select("doc_id", score.alias("s")).collect()}
    assert all(got[i] >= quality.GOOD for i in range(240)) and all(got[i] < quality.GOOD for i in range(240, 300))
    assert all(0 <= r.s <= 1 for r in docs([None, "", " ", "x"]).select(score.alias("s")).collect())
    with pytest.raises(ValueError):
        quality.fit(rows, labels.filter("quality = 0"))
    every = spark.createDataFrame([(i, int(i < 240)) for i in range(300)], "doc_id long, quality int")
    for known in (labels.filter("quality = 1"), every):
        score = quality.quality_score(quality.fit(rows, known), F.col("text"))
        assert rows.filter((score >= quality.GOOD) != (F.col("doc_id") < 240)).isEmpty()


@pytest.mark.parametrize("share", [0.2, 0.5, 0.8])
def test_the_share_of_good_texts_is_estimated_from_good_ones(share):
    draw = np.random.default_rng(5)

    def texts(n, good):
        return draw.normal(np.where(np.arange(n) < good, 1.5, -1.5)[:, None], 1, (n, 4))

    assert quality.share_of_good(texts(2000, 2000), texts(5000, int(5000 * share))) == pytest.approx(share, abs=0.1)


def test_extraction_of_pages_it_was_not_fitted_on():
    maker, extract = PageMaker(12345), extraction.Extractor(examples=400)
    pages = [extraction.Page(maker.page()) for _ in range(150)]
    right = wrong = missed = 0
    for page, text in zip(pages, extract(pages)):
        main = Counter()
        for node, block in page.blocks:
            while node >= 0 and not page.main[node]:
                node = page.parent[node]
            main[block] += node >= 0
        got = Counter(text.split("\n") if text else [])
        right += (got & main).total()
        wrong += (got - main).total()
        missed += (main - got).total()
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.97


def test_odd_markup(spark):
    # Made-up pages with broken markup.
    long = "A sentence that is long enough, with a comma, to be read as prose. " * 4
    pages = [
        f"<body><nav><a href=/>Home</a></nav><article><p>{long}&amp; caf&eacute;<br>x <p>Second{long}</article><script>if (a < b) '</p>'",
        None, "", "<", "<p", "<div><div", "<!-- never closed", "<a title='unclosed>" * 50]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "id int, html string")
    got = {r.id: r.t for r in rows.select("id", extraction.main_text(spark, F.col("html")).alias("t")).collect()}
    assert got[0] == f"{long}& café x\nSecond{long.strip()}"
    assert got[1] == got[2] == got[6] == ""


def test_hidden_and_inline_elements_keep_sentences_whole():
    # Made-up pages.
    def blocks(source):
        return [text for _, text in extraction.Page(source).blocks]

    assert blocks('<p>One <svg class="i"/> two <svg><path d="M0"/><text>no</text></svg>three<script>no()</script>.</p><p>Next</p>') == [
        "One two three.", "Next"]
    assert blocks("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>, then<style>p {}</style> so.</p>") == [
        "If x=2, then so."]
    assert blocks("<head><title>no</title></head><p>a<iframe src=x>no</iframe>b</p></svg>c<math/>d") == ["ab", "cd"]


def test_pseudonyms_keep_format_validity_and_links(spark):
    # Made-up numbers, dates and addresses; the last ones fail their checks.
    values = ["4111111111111111", "5500-0000-0000-0004", "+1 (212) 555-0100", "192.168.0.1", "2024-02-29", "31.12.1999",
              "123-45-6789", "jane.doe9@example.com", "4111111111111112", "300.1.1.1", "2023-02-29", "000-12-3456"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    done = pseudonyms.pseudonymised(F.concat(F.lit("see "), F.col("v"), F.lit(", and "), F.col("v"), F.lit("!")), F.lit("k"))
    got = {r.v: r.d for r in rows.select("v", done.alias("d")).collect()}
    for value in values[:8]:
        text = got[value].text
        new = text[4:text.index(", and ")]
        assert got[value].old == [value, value] and text == f"see {new}, and {new}!" and new != value
        if "@" not in value and value != "192.168.0.1":
            assert [c.isdigit() for c in new] == [c.isdigit() for c in value]
    assert all(got[v].old == [] and got[v].text == f"see {v}, and {v}!" for v in values[8:])
    assert spark.sql("select string(null) as t").select(pseudonyms.pseudonymised(F.col("t"), F.lit("k"))["text"]).first()[0] is None


def test_pseudonyms_of_all_values_differ(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("v"))
    assert numbers.select(pseudonyms._digits_permuted(F.col("v"), F.lit("k"), "x").alias("p")).distinct().count() == 10_000
