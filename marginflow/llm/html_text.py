"""The main text of web pages, chosen block by block by a recurrent labeller.

A page is read into its sequence of text blocks.  A bidirectional LSTM sees
each block's tag path and words as hashed vectors and, through both directions,
the whole page around it, and decides which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marginflow.llm.page_grammar import PageWriter

PATH_SIZE, WORD_SIZE, HIDDEN = 512, 128, 32
PATH_WORDS = 48  # nearest words of a block's tag path that are looked at
STEPS_TOGETHER = 1 << 15  # blocks of pages that are labelled side by side
# A quote only opens a value after "="; elsewhere it is an ordinary character, as browsers read it.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>)""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main|data-side)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
RAW = set("script style textarea title".split())  # their content is not markup
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = set("head script style template noscript title svg iframe object select textarea button".split())
IN_HEAD = set("style script template noscript title noframes".split())  # besides void elements
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split()) - {"ins"}
CLOSED_BY = {"p": INLINE | {"p"}, "li": INLINE | {"li", "p"}, "dd": INLINE | {"dd", "dt", "p"},
             "dt": INLINE | {"dd", "dt", "p"}, "td": INLINE | {"td", "th", "p"}, "th": INLINE | {"td", "th", "p"},
             "tr": INLINE | {"td", "th", "tr", "p"}}


WORDS = np.append(np.arange(PATH_SIZE + WORD_SIZE) >= PATH_SIZE, [False] * 3)  # columns of a block's vector


@dataclass
class Block:
    path: tuple[str, ...]  # tags, class words and id words from the page's root down
    text: str
    linked: int = 0  # characters inside links
    main: bool = False  # only known for made-up pages


@dataclass
class Element:
    tag: str
    words: tuple[str, ...]
    hidden: bool
    main: bool
    block: int  # place of the innermost open element that is not inline, itself included; -1 if none


class PageReader:
    """Collects the text blocks of one page in order; markup errors never stop it.

    The time grows with the page's length, however many elements stay open.
    """

    def __init__(self):
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def read(self, html: str) -> list[Block]:
        at, last = 0, html.rfind(">") + 1
        while tag := TAG.search(html, at, last):
            if tag.start() > at:
                self.data(html[at: tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if tag[1]:
                self.end(name)
            elif name:
                self.start(name, tag[3])
                if name in RAW:
                    close = re.compile(f"</{name}", re.I).search(html, at)
                    at = close.start() if close else len(html)
        self.data(html[at:])
        self.end_block()
        return self.blocks

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path: tuple[str, ...] = ()
            for element in reversed(self.open[-4 * PATH_WORDS:]):
                path = element.words + path
                if len(path) >= PATH_WORDS:
                    break
            self.blocks.append(Block(path[-PATH_WORDS:], text, self.linked, bool(self.open) and self.open[-1].main))
        self.parts, self.linked = [], 0

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1].tag == "head"

    def close(self, first: int) -> None:
        """Closes the open elements from the given one on."""
        self.tags.subtract(e.tag for e in self.open[first:])
        del self.open[first:]

    def end_head(self) -> None:
        """Closes a head that is still open, as its end tag may be left out."""
        if self.tags["head"]:
            self.close(next(k for k, e in enumerate(self.open) if e.tag == "head"))

    def close_before(self, tag: str) -> None:
        """Closes what the start of ``tag`` ends, such as the paragraph before a paragraph."""
        first = len(self.open)
        at = self.open[-1].block if self.open else -1
        while at >= 0 and self.open[at].tag in CLOSED_BY[tag]:
            first, at = at, self.open[at - 1].block if at else -1
        if first < len(self.open):
            while first and self.open[first - 1].tag in INLINE:
                first -= 1
            self.close(first)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "hr":
            self.end_block()
        if tag in VOID:
            return
        if tag == "body" or self.in_head() and tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            if tag in CLOSED_BY:
                self.close_before(tag)
        above = self.open[-1] if self.open else None
        hidden, main = tag in HIDDEN_TAGS or bool(above and above.hidden), bool(above and above.main)
        self.tags[tag] += 1
        if tag in INLINE:
            self.open.append(Element(tag, (), hidden, main, above.block if above else -1))
            return
        named = {k.lower(): v for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = re.findall("[a-z]+", " ".join(v for k, v in named.items() if k in ("class", "id", "role")).lower())
        self.open.append(Element(tag, (f"<{tag}>", *names), hidden, "data-main" in named or main and "data-side" not in named,
                                 len(self.open)))

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.tags[tag]:
            return
        lowest = self.open[-1].block if tag in INLINE else -1  # an inline end tag does not reach beyond its block
        for k in range(len(self.open) - 1, lowest, -1):
            if self.open[k].tag == tag:
                self.close(k)
                break

    def data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.end_head()
        if not (self.open and self.open[-1].hidden):
            data = unescape(data) if "&" in data else data
            self.parts.append(data)
            self.linked += len(data) * any(e.tag == "a" for e in self.open[-3:])


def page_blocks(html: str | None) -> list[Block]:
    return PageReader().read(html or "")


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, and its length and share of links."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 3), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    words = [block.text.lower().encode().split() for block in blocks]
    for row, block in zip(out, blocks):
        if block.path not in paths:
            near = np.where(np.arange(len(block.path)) < 6, 1, 0.5)
            places = [crc32(word.encode()) % PATH_SIZE for word in reversed(block.path)]
            paths[block.path] = np.bincount(places, near, PATH_SIZE) if places else np.zeros(PATH_SIZE)
        row[:PATH_SIZE] = paths[block.path]
    n = np.fromiter(map(len, words), np.int64, len(words))
    places = np.fromiter(map(crc32, chain.from_iterable(words)), np.int64, n.sum()) % WORD_SIZE
    count = np.bincount(np.repeat(np.arange(len(blocks)), n) * WORD_SIZE + places,
                        minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:-3] = count / np.maximum(np.linalg.norm(count, axis=1, keepdims=True), 1)
    out[:, -3] = np.minimum(1, np.log1p(n) / 4)
    out[:, -2] = [block.linked / len(block.text) for block in blocks]
    out[:, -1] = 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of (steps, pages, features) inputs, and what ``lstm_gradient`` needs of each step."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    inputs, states, memory = x @ w[: x.shape[2]], [], []
    for step in inputs:
        gates = step + h @ w[x.shape[2]:]
        i, f, o = (sigmoid(gates[:, k * HIDDEN: (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        memory.append((i, f, o, g, c, h))
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
    return np.stack(states), memory


def lstm_gradient(x: np.ndarray, w: np.ndarray, memory: list, from_above: np.ndarray) -> np.ndarray:
    """The gradient of the weights, through all steps."""
    grad, dh, dc = np.zeros_like(w), np.zeros_like(from_above[0]), np.zeros_like(from_above[0])
    gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, h = memory[t]
        t_c = np.tanh(f * c + i * g)
        dh = dh + from_above[t]
        dc = dc + dh * o * (1 - t_c**2)
        gates[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * t_c * o * (1 - o),
                                   dc * i * (1 - g**2)], axis=1)
        grad[x.shape[2]:] += h.T @ gates[t]
        dh, dc = gates[t] @ w[x.shape[2]:].T, dc * f
    grad[: x.shape[2]] = np.einsum("tbi,tbj->ij", x, gates, optimize=True)
    return grad


@dataclass
class BlockLabeller:
    """The weights of both directions and of the output."""
    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray = field(default_factory=lambda: np.zeros(2 * HIDDEN + 1, np.float32))

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side, and for each step and page the step that mirrors it within the page."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for k, p in enumerate(pages):
            x[: len(p), k] = p
        step = np.arange(len(x))[:, None]
        return x, np.where(step < lengths, lengths - 1 - step, step)

    def chances(self, pages: list[np.ndarray]) -> tuple[np.ndarray, tuple]:
        x, mirror = self.padded(pages)
        column = np.arange(len(pages))
        ahead, memory_a = run_lstm(x, self.forward)
        behind, memory_b = run_lstm(x[mirror, column], self.backward)
        states = np.concatenate([ahead, behind[mirror, column], np.ones((*mirror.shape, 1), np.float32)], axis=2)
        return sigmoid(states @ self.output), (x, mirror, column, memory_a, memory_b, states)

    def label(self, pages: list[list[Block]], together: int = 64) -> list[np.ndarray]:
        """For each page, which of its blocks are main text; pages of like length are labelled together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, min(together, STEPS_TOGETHER // longest)):]
            del order[-len(some):]
            chance, _ = self.chances([block_vectors(pages[k]) for k in some])
            for column, k in enumerate(some):
                out[k] = chance[: len(pages[k]), column] >= 0.5
        return out


def train_labeller(pages: int = 4000, passes: int = 5, seed: int = 4, rate: float = 0.01,
                   together: int = 32) -> BlockLabeller:
    """Trains on made-up pages with the Adam method; the same settings give the same labeller."""
    rng, writer = np.random.default_rng(seed), PageWriter(seed)
    read = sorted((page_blocks(writer.page()) for _ in range(pages)), key=len)
    data = [(block_vectors(p), np.array([b.main for b in p], np.float32)) for p in read if p]
    width = data[0][0].shape[1]
    model = BlockLabeller(*(rng.normal(0, 0.08, (width + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)))
    weights = [model.forward, model.backward, model.output]
    mean, square, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(passes):
        for at in rng.permutation(np.arange(0, len(data), together)):
            some = data[at: at + together]
            if epoch % 2:  # every other time without words, so that tags alone suffice where words are strange
                some = [(np.where(WORDS, 0, p), y) for p, y in some]
            chance, (x, mirror, column, memory_a, memory_b, states) = model.chances([p for p, _ in some])
            error = np.zeros_like(chance)
            for k, (p, y) in enumerate(some):
                error[: len(p), k] = (chance[: len(p), k] - y) / len(some) / 8
            above = error[:, :, None] * model.output[:-1]
            grads = [lstm_gradient(x, model.forward, memory_a, above[:, :, :HIDDEN]),
                     lstm_gradient(x[mirror, column], model.backward, memory_b, above[mirror, column, HIDDEN:]),
                     np.einsum("tb,tbi->i", error, states)]
            steps += 1
            for w, g, m, s in zip(weights, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (1 - epoch / passes) * m / (1 - 0.9**steps) / (np.sqrt(s / (1 - 0.99**steps)) + 1e-6)
    return model


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The article of each whole page: its blocks in order, joined by a space; empty for null or no article."""
    @arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(column), 512):
            pages = [page_blocks(h.as_py()) for h in column[at: at + 512]]
            out += [" ".join(b.text for b, main in zip(p, mains) if main) for p, mains in zip(pages, labeller.label(pages))]
        return pa.array(out, pa.string())

    return extract(html)
