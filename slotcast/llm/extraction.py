"""The main text of web pages, by boosted trees over the page's elements.

A page becomes a tree of block elements. Each is described by its tag and
attribute words, its depth, how much text its subtree holds for its size, how
much of that is links, and how it compares with its siblings. Trees learnt on
made-up pages rate every element. The decision is then taken for the whole tree
at once: an element is main text, or surroundings, with all it contains, or it is
mixed and its children are decided one by one, so no element contradicts the ones
around it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.boosting import BoostedTrees
from slotcast.llm.pages import PageMaker

#: Made-up pages that the trees are fitted on.
EXAMPLES = 700
#: What a mixed element has to gain in log probability over a uniform one.
MIXED = 1.5
#: Elements whose features are computed together.
BATCH_NODES = 20_000

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br input button select "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt "
                   "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page. They may stand within a sentence, except for the first two.
HIDDEN = frozenset("head title script style textarea noscript template iframe svg object select annotation "
                   "annotation-xml".split())
CLOSED_BY = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
             "th": ("tr", "table"), "option": ("select",), "tbody": ("table",), "thead": ("table",)}
SIBLINGS = {"dt": "dd", "dd": "dt", "td": "th", "th": "td", "tbody": "thead"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""",
                  re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=20_000)
def _attribute_words(attributes: str) -> tuple[str, ...]:
    return tuple(sorted({w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)}))


class Page:
    """A page's block elements in order, and its runs of text with the element that holds each."""

    def __init__(self, source: str):
        self.parent, self.tag, self.words, self.main = [-1], ["html"], [()], [False]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        self.controls = [0]
        self._read(source)

    def _read(self, source: str) -> None:
        stack, run, linked, in_link, at = [0], [], 0, False, 0
        hidden = {}

        def flush() -> None:
            nonlocal linked
            if run:
                text = " ".join(html.unescape("".join(run)).split())
                if text:
                    self.blocks.append((stack[-1], text))
                    self.linked[stack[-1]] += min(linked, len(text))
                run.clear()
            linked = 0

        while match := _TAG.search(source, at):
            if match.start() > at:
                run.append(source[at:match.start()])
                linked += in_link * (match.start() - at)
            at = match.end()
            if match[2] is None:
                continue
            closing, tag = match[1], match[2].lower()
            if tag in HIDDEN:
                if closing or (tag == "svg" and match[3].endswith("/")):
                    continue
                if tag in ("head", "title"):
                    flush()
                if tag not in hidden:
                    hidden[tag] = re.compile(rf"</{tag}\b[^>]*>", re.I)
                end = hidden[tag].search(source, at)
                at = end.end() if end else at if tag == "head" else len(source)
            elif tag in INLINE:
                if tag == "a":
                    in_link = not closing
                elif tag == "br":
                    run.append(" ")
                elif tag in ("input", "button") and not closing:
                    self.controls[stack[-1]] += 1
                    run.append(" ")
            elif closing:
                flush()
                for i in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[i]] == tag:
                        del stack[i:]
                        break
            elif tag in ("html", "body"):
                flush()
            else:
                flush()
                self._close_implied(stack, tag)
                if tag not in VOID:
                    self.parent.append(stack[-1])
                    self.tag.append(tag)
                    self.words.append(_attribute_words(match[3]) if "=" in match[3] else ())
                    self.main.append("data-main" in match[3])
                    self.linked.append(0)
                    self.controls.append(0)
                    stack.append(len(self.parent) - 1)
        run.append(source[at:])
        flush()

    def _close_implied(self, stack: list[int], tag: str) -> None:
        """A new block ends an open paragraph, and a list item or cell the one before it."""
        if self.tag[stack[-1]] == "p":
            stack.pop()
        elif tag in CLOSED_BY:
            for i in range(len(stack) - 1, 0, -1):
                if self.tag[stack[i]] in CLOSED_BY[tag]:
                    break
                if self.tag[stack[i]] in (tag, SIBLINGS.get(tag)):
                    del stack[i:]
                    break


class Forest:
    """The elements of several pages as arrays, parents before children."""

    def __init__(self, pages: list[Page]):
        sizes = [len(p.parent) for p in pages]
        self.first = np.cumsum([0, *sizes])
        shift = np.repeat(self.first[:-1], sizes)
        parent = np.concatenate([p.parent for p in pages])
        self.root, self.parent = parent < 0, np.where(parent < 0, 0, parent) + shift
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.depth = np.zeros(len(parent), dtype=np.int64)
        level, self.levels = np.flatnonzero(self.root), []
        order = np.argsort(np.where(self.root, -1, self.parent), kind="stable")
        sorted_parent = np.where(self.root, -1, self.parent)[order]
        while len(level):
            self.depth[level] = len(self.levels)
            self.levels.append(level)
            low, high = (np.searchsorted(sorted_parent, level, side=s) for s in ("left", "right"))
            n = high - low
            level = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Each element's value with all below it."""
        total = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(total, self.parent[level], total[level])
        return total


def _features(pages: list[Page], odds: dict[str, float]) -> tuple[Forest, np.ndarray]:
    forest, n = Forest(pages), sum(len(p.parent) for p in pages)
    text, runs, marks = np.zeros(n), np.zeros(n), np.zeros(n)
    for page, first in zip(pages, forest.first):
        for node, block in page.blocks:
            text[first + node] += len(block)
            runs[first + node] += 1
            marks[first + node] += block.count(". ") + block.count(", ") + block.endswith((".", "!", "?"))
    own = np.array([[odds.get("<" + t, 0.0), min([0.0, *(odds.get(w, 0.0) for w in ws)]), max([0.0, *(odds.get(w, 0.0) for w in ws)])]
                    for p in pages for t, ws in zip(p.tag, p.words)])
    path_low, path_high = own.min(axis=1), own.max(axis=1)
    for level in forest.levels[1:]:
        path_low[level] = np.minimum(path_low[level], path_low[forest.parent[level]])
        path_high[level] = np.maximum(path_high[level], path_high[forest.parent[level]])
    size, chars = forest.summed(np.ones(n)), forest.summed(text)
    blocks, links = forest.summed(runs), forest.summed(np.concatenate([p.linked for p in pages]))
    marks, controls = forest.summed(marks), forest.summed(np.concatenate([p.controls for p in pages]))
    parent, whole = forest.parent, chars[forest.first[forest.page]]
    children = np.bincount(parent[~forest.root], minlength=n)
    nth = np.arange(n) - parent
    density, share = chars / size, links / np.maximum(chars, 1)
    return forest, np.column_stack([
        own, path_low, path_high, np.log1p(chars), np.log1p(density), share, np.log1p(blocks),
        marks / np.maximum(blocks, 1), chars / np.maximum(blocks, 1), controls, forest.depth, children[parent], children,
        nth / size[parent], chars / np.maximum(chars[parent], 1), chars / np.maximum(whole, 1),
        density - density[parent], share - share[parent]])


class Extractor:
    """Rates elements and picks the main text; fitted on made-up pages, the same for every session."""

    def __init__(self, examples: int = EXAMPLES, seed: int = 0):
        maker = PageMaker(seed)
        pages = [Page(maker.page()) for _ in range(examples)]
        forest = Forest(pages)
        marked = np.concatenate([np.array(p.main) for p in pages])
        for level in forest.levels[1:]:
            marked[level] |= marked[forest.parent[level]]
        texts = np.zeros(len(marked))
        for page, first in zip(pages, forest.first):
            for node, _ in page.blocks:
                texts[first + node] += 1
        main, every = forest.summed(texts * marked), forest.summed(texts)
        pure = (every > 0) & ((main == 0) | (main == every))
        self.odds = self._word_odds(pages, main / np.maximum(every, 1), every > 0)
        _, x = _features(pages, self.odds)
        self.trees = BoostedTrees(x[pure], (main > 0)[pure].astype(float))

    @staticmethod
    def _word_odds(pages: list[Page], share: np.ndarray, has_text: np.ndarray) -> dict[str, float]:
        """How strongly each tag and attribute word speaks for main text."""
        seen: dict[str, list[float]] = {}
        nodes = ((t, ws) for p in pages for t, ws in zip(p.tag, p.words))
        for (tag, words), main, counts in zip(nodes, share.tolist(), has_text.tolist()):
            for word in ("<" + tag, *words) if counts else ():
                total = seen.setdefault(word, [1.0, 1.0])
                total[0] += main
                total[1] += 1 - main
        return {word: float(np.log(a / b)) for word, (a, b) in seen.items() if a + b >= 6}

    def __call__(self, pages: list[Page]) -> list[str]:
        forest, x = _features(pages, self.odds)
        rating = self.trees(x)
        has_text = x[:, 5] > 0
        main = forest.summed(np.where(has_text, -np.logaddexp(0, -rating), 0))
        rest = forest.summed(np.where(has_text, -np.logaddexp(0, rating), 0))
        mixed = np.full(len(rating), -MIXED)
        best = np.maximum(main, rest)
        for level in reversed(forest.levels):
            best[level] = np.maximum(np.maximum(main[level], rest[level]), mixed[level])
            inner = level[~forest.root[level]]
            np.add.at(mixed, forest.parent[inner], best[inner])
        # 1 main text, -1 surroundings, 0 mixed; what an element decides holds for all it contains.
        state = np.where(best == mixed, 0, np.where(main >= rest, 1, -1))
        for level in forest.levels[1:]:
            state[level] = np.where(state[forest.parent[level]] != 0, state[forest.parent[level]], state[level])
        # Text that stands directly in a mixed element goes by the element's own rating.
        state = np.where(state == 0, np.sign(rating), state)
        return ["\n".join(text for node, text in page.blocks if state[first + node] > 0)
                for page, first in zip(pages, forest.first)]


def main_text(spark: SparkSession, source: Column, extractor: Extractor | None = None) -> Column:
    """The main text of each whole page: one line per block, in page order, white space as one space.

    Character references are decoded. Null, empty and textless pages give an
    empty string; broken markup is read as browsers do in the common cases.
    """
    sent = spark.sparkContext.broadcast(extractor or Extractor())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sources in batches:
            out, pages, nodes = [], [], 0
            for text in sources:
                pages.append(Page(text.as_py() or ""))
                nodes += len(pages[-1].parent)
                if nodes >= BATCH_NODES:
                    out += sent.value(pages)
                    pages, nodes = [], 0
            yield pa.array(out + (sent.value(pages) if pages else []), pa.string())

    return extract(source)
