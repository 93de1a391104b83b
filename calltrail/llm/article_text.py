"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page.

A block is the text between two tags that start or end a block, with its white
space turned into single spaces.  The field gives every block a label, article or
not, from the tags and class names around it, from its text, and from the labels of
its neighbours.  It is trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.llm.page_layouts import ARTICLE, example_pages
from calltrail.session import ship_package

#: Tags inside running text; all others start and end blocks.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike"
                    " strong sub sup time tt u var wbr".split())

#: Elements whose content a browser never shows as text.
_HIDDEN = frozenset("head script style noscript template svg iframe object canvas textarea".split())

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that a new one of the same kind ends.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())

_NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page; unclosed and stray tags are taken as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Tag, names and innermost block of each open element, and how often each name is open.
        self._open: list[tuple[str, tuple[str, ...], str]] = []
        self._names: Counter[str] = Counter()
        self._hidden = 0
        self._text: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inner = self._open[-1][2] if self._open else "none"
            self.blocks.append(Block(text, (*sorted(self._names), f"in {inner}", *_of_text(text, self._linked))))
        self._text.clear()
        self._linked = 0

    def _close(self, place: int) -> int:
        """Close the elements from a place on; how many of them hid their text."""
        gone = self._open[place:]
        del self._open[place:]
        for name in (name for _, names, _ in gone for name in names):
            self._names[name] -= 1
            if not self._names[name]:
                del self._names[name]
        return sum(tag in _HIDDEN for tag, _, _ in gone)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._hidden = 0
        if tag not in _INLINE:
            self._end_block()
            if tag in _ENDS_ITSELF and f"<{tag}>" in self._names:
                for place in range(len(self._open) - 1, -1, -1):
                    if self._open[place][0] == tag:
                        self._close(place)
                        break
                    if self._open[place][0] not in _INLINE and self._open[place][0] not in _ENDS_ITSELF:
                        break
        elif tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        named = (word for name, value in attrs if name in ("class", "id", "role") and value for word in _NAME.findall(value.lower()))
        inner = tag if tag not in _INLINE else self._open[-1][2] if self._open else "none"
        self._open.append((tag, (f"<{tag}>", *(f".{word}" for word in named)), inner))
        self._names.update(self._open[-1][1])
        self._hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        if f"<{tag}>" in self._names:
            place = next(place for place in range(len(self._open) - 1, -1, -1) if self._open[place][0] == tag)
            self._hidden = max(0, self._hidden - self._close(place))

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._open and any(tag == "a" for tag, _, _ in self._open[-3:]):
                self._linked += len(data)


def _of_text(text: str, linked: int) -> tuple[str, ...]:
    length, words = len(text), text.count(" ") + 1
    return (f"words {min(7, words.bit_length())}", f"links {4 * min(linked, length) // length}",
            "sentence" if text[-1] in ".!?…\"”»" else "no sentence", *(("copyright",) if "©" in text else ()), "any")


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


class BlockField:
    """Two labels (0: around the article, 1: article), a weight for each feature and label pair."""

    def __init__(self, weights: dict[str, np.ndarray], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def scores(self, blocks: list[Block]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in block.features), none) for block in blocks])

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most probable labels together (Viterbi)."""
        if not blocks:
            return []
        scores, steps = self.scores(blocks).tolist(), self.steps.tolist()
        best, came = scores[0], []
        for own in scores[1:]:
            origin = [int(best[1] + steps[1][to] > best[0] + steps[0][to]) for to in (0, 1)]
            best = [best[origin[to]] + steps[origin[to]][to] + own[to] for to in (0, 1)]
            came.append(origin)
        labels = [int(best[1] > best[0])]
        for origin in reversed(came):
            labels.append(origin[labels[-1]])
        return labels[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each block, and expected counts of neighbouring labels (forward and backward sums)."""
    n = len(scores)
    ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for i in range(1, n):
        ahead[i] = scores[i] + np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
    for i in range(n - 2, -1, -1):
        after = scores[i + 1] + back[i + 1]
        back[i] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
    total = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + steps + (scores[1:] + back[1:])[:, None, :] - total).sum(axis=0)
    return np.exp(ahead + back - total), pairs


def train_block_field(pages: list[tuple[list[Block], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> BlockField:
    """Maximise the likelihood of labelled pages by gradient steps scaled for each weight."""
    weights: dict[str, np.ndarray] = {}
    squares: dict[str, np.ndarray] = {}
    field, step_squares = BlockField(weights, np.zeros((2, 2))), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        for blocks, labels in pages:
            if not blocks:
                continue
            sure = np.eye(2)[labels]
            likely, pairs = _expected(field.scores(blocks), field.steps)
            slope: dict[str, np.ndarray] = {}
            for block, missing in zip(blocks, sure - likely):
                for name in block.features:
                    slope[name] = slope.get(name, 0) + missing
            for name, by in slope.items():
                weight = weights.setdefault(name, np.zeros(2))
                by = by - decay * weight
                total = squares.setdefault(name, np.full(2, 1e-6))
                total += by * by
                weight += rate * by / np.sqrt(total)
            by = sum((np.outer(a, b) for a, b in zip(sure, sure[1:])), np.zeros((2, 2))) - pairs
            step_squares += by * by
            field.steps += rate * by / np.sqrt(step_squares)
    return field


def labelled_blocks(html: str) -> tuple[list[Block], list[int]]:
    """Blocks and labels of a page whose article texts begin with the mark ``ARTICLE``."""
    marked = page_blocks(html)
    labels = [int(ARTICLE in block.text) for block in marked]
    return page_blocks(html.replace(ARTICLE, "")), labels


@lru_cache(1)
def default_field() -> BlockField:
    """The field trained on the example pages."""
    return train_block_field([labelled_blocks(page) for page in example_pages(300)])


def article_text(html: str, field: BlockField) -> str:
    """The article's blocks, two line ends between them; empty if there are none."""
    blocks = page_blocks(html)
    return "\n\n".join(block.text for block, label in zip(blocks, field.labels(blocks)) if label)


def extract_articles(pages: DataFrame, html: str = "html", text: str = "text", field: BlockField | None = None) -> DataFrame:
    """Add the main text of each page; NULL and empty pages have an empty one.  A column with the new name is replaced."""
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(field or default_field())
    pages = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c != text or c == html))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_text(value.as_py() or "", shared.value) for value in batch.column(html)]
            yield batch.append_column(text, pa.array(found, pa.string()))

    return pages.mapInArrow(work, pages.withColumn(text, F.lit("")).schema)
