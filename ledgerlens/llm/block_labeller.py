"""Main text of web pages by a recurrent labeller of their blocks.

A page is a sequence of text blocks. Each is described by hashed vectors of its tag path and of its
words. A bidirectional LSTM reads the whole sequence, so that a block is judged in the context of the
page, and says for each block whether it belongs to the article.

The network is trained here, on pages laid out anew from the texts of a bounded sample of pages: as
the layout is drawn, it is known which blocks are the article's.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.page_blocks import PageBlock, page_blocks

#: Pages whose texts the training layouts use, and layouts drawn from them.
SAMPLE_PAGES, LAYOUTS = 300, 2400
PATH_SLOTS, WORD_SLOTS, EMBEDDING, HIDDEN = 1 << 12, 1 << 10, 16, 24
EPOCHS, BATCH, RATE = 4, 32, 0.01
NUMBERS = 6
PAGES_AT_ONCE = 256

# Names that page authors give to what is not the article, by the element that often holds it.
CLUTTER = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs topnav links toc pagination"),
    "header": ("header div", "header masthead banner top topbar branding logo site"),
    "footer": ("footer div", "footer foot bottom colophon copyright legal"),
    "sidebar": ("aside div section", "sidebar side aside rail widget related recommended popular trending"),
    "notice": ("div section p", "notice cookie cookies consent gdpr alert banner popup modal overlay paywall"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsored sponsor promo promotion"),
    "form": ("form div", "form newsletter subscribe signup login search contact"),
    "comments": ("section div ol ul", "comments comment respond discussion replies reply disqus thread"),
    "share": ("div ul", "share social sharing follow tags meta byline buttons"),
}
ARTICLE = ("article main div section", "article main content post entry story body text page prose")
NEUTRAL = "row col container wrap wrapper inner outer block box grid left right center clearfix"
_BEFORE = ("header", "menu", "notice", "advert", "form", "share")
_AFTER = ("share", "form", "comments", "sidebar", "advert", "menu", "footer", "notice")
_SAYINGS = {
    "menu": "Home|About us|Contact|News|Sports|Archive|Products|Next page|Previous",
    "header": "Daily News|Welcome|My account|Sign in",
    "footer": "© 2024 Example Ltd. All rights reserved.|Privacy policy|Terms of use|Imprint",
    "sidebar": "Related articles|Most read|Popular posts|You may also like",
    "notice": "We use cookies to improve your experience.|Accept all|This site uses cookies.|Got it",
    "advert": "Advertisement|Sponsored|Buy now and save 50%|Special offer",
    "form": "Subscribe to our newsletter|Your e-mail address|Search|Send|Log in",
    "comments": "3 comments|Reply|Great article, thanks!|Leave a comment|Anonymous says:",
    "share": "Share this|Tweet|By the editors|Tags:",
}


class Layouts:
    """Draws training pages: the article's blocks of real pages between invented clutter."""

    def __init__(self, texts: list[str], seed: int = 11):
        self.texts, self.draw = texts or ["text"], random.Random(seed)

    def _names(self, names: str) -> tuple[str, ...]:
        own = [self.draw.choice(names.split())] if self.draw.random() < 0.85 else []
        return tuple(own + [w for w in NEUTRAL.split() if self.draw.random() < 0.04])

    def _text(self, short: bool) -> str:
        text = self.draw.choice(self.texts)
        words = text.split()
        return " ".join(words[:self.draw.randint(1, 12)]) if short else text

    def _inside(self, tags: str, names: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
        tag, own = self.draw.choice(tags.split()), self._names(names)
        if tag in ("div", "section", "p", "ul", "ol") and not own:
            own = (self.draw.choice(names.split()),)
        return (tag,), own

    def _clutter(self, kind: str, around: tuple, names: tuple) -> list[tuple[PageBlock, int]]:
        tags, own_names = self._inside(*CLUTTER[kind])
        out = []
        linked = kind in ("menu", "sidebar", "share", "footer") and self.draw.random() < 0.8
        for _ in range(self.draw.randint(1, 7 if kind in ("menu", "comments", "sidebar") else 3)):
            long = kind in ("comments", "advert", "notice", "sidebar") and self.draw.random() < 0.4
            text = (self.draw.choice(_SAYINGS[kind].split("|")) if self.draw.random() < 0.3
                    else self._text(not long))
            leaf = self.draw.choice([("ul", "li"), ("li",)] if kind == "menu" else
                                    [(), ("p",), ("div",), ("ul", "li"), ("h3",)])
            out.append((PageBlock(text, around + tags + leaf, names + own_names,
                                  len(text) if linked else 0), 0))
        return out

    def page(self) -> list[tuple[PageBlock, int]]:
        """Blocks of one page, each with 1 if it is the article's."""
        draw, body = self.draw, ("html", "body")
        around = body + (("div",) if draw.random() < 0.4 else ())
        blocks = []
        for kind in _BEFORE:
            if draw.random() < 0.4:
                blocks += self._clutter(kind, around, ())
        tags, names = self._inside(*ARTICLE)
        if draw.random() < 0.3:
            more = self._inside(*ARTICLE)
            tags, names = tags + more[0], names + more[1]
        inner = around + tags
        if draw.random() < 0.9:
            leaf = ("header", "h1") if draw.random() < 0.15 else ("h1",)
            blocks.append((PageBlock(self._text(draw.random() < 0.7), inner + leaf, names, 0), 1))
        for _ in range(draw.randint(1, 14)):
            leaf = draw.choices([("p",), ("h2",), ("ul", "li"), ("blockquote", "p"), ("pre",), (),
                                 ("table", "tr", "td"), ("figure", "figcaption"), ("div",)],
                                [14, 2, 2, 1, .5, 1, .7, .5, .7])[0]
            text = self._text(leaf[-1:] in (("h2",), ("li",), ("td",)) or draw.random() < 0.25)
            linked = draw.randint(0, len(text) // 2) if draw.random() < 0.1 else 0
            blocks.append((PageBlock(text, inner + leaf, names, linked), 1))
            if draw.random() < 0.05:
                blocks += self._clutter(draw.choice(("advert", "share", "form", "sidebar")), inner, names)
        for kind in _AFTER:
            if draw.random() < 0.4:
                within = draw.random() < 0.1
                blocks += self._clutter(kind, inner if within else around, names if within else ())
        return blocks


@lru_cache(maxsize=1 << 16)
def _slot(word: str, slots: int) -> int:
    return crc32(word.encode("utf-8", "replace")) % slots


@lru_cache(maxsize=1 << 16)
def _path_slots(path: tuple[str, ...], names: tuple[str, ...]) -> np.ndarray:
    marks = [*path, *(f".{n}" for n in names), ">".join(path[-2:])]
    return np.array([_slot(m, PATH_SLOTS) for m in marks], np.int64)


def block_inputs(blocks: list[PageBlock]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Slots of the tag path, slots of the words, and plain numbers for each block of a page."""
    paths, words, numbers = [], [], np.zeros((len(blocks), NUMBERS), np.float32)
    for i, b in enumerate(blocks):
        paths.append(_path_slots(b.path, b.names))
        words.append(np.array([_slot(w, WORD_SLOTS) for w in b.text.lower().split()] or [0], np.int64))
        size = len(b.text)
        numbers[i] = (np.log1p(size) / 6, b.link_chars / max(size, 1), b.text[-1] in ".!?:。",
                      i / len(blocks), i == 0, len(b.path) / 10)
    return paths, words, numbers


def _mean_rows(table: np.ndarray, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, slots), np.int64, len(slots))
    flat = np.concatenate(slots)
    first = np.cumsum(sizes) - sizes
    return np.add.reduceat(table[flat], first, axis=0) / sizes[:, None], flat, sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """Bidirectional LSTM over the blocks of pages, in numpy."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        inputs = 2 * EMBEDDING + NUMBERS

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "path": normal(PATH_SLOTS, EMBEDDING, scale=0.3),
            "word": normal(WORD_SLOTS, EMBEDDING, scale=0.1),
            "out": normal(2 * HIDDEN, scale=0.2), "out_bias": np.zeros(1, np.float32),
        }
        for way in ("forward", "backward"):
            self.weights[way] = normal(inputs + HIDDEN, 4 * HIDDEN, scale=(inputs + HIDDEN) ** -0.5)
            self.weights[f"{way}_bias"] = np.repeat(
                np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def _read(self, way: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every step of ``x`` (steps, pages, inputs); pages may end early."""
        weight, bias = self.weights[way], self.weights[f"{way}_bias"]
        hidden = np.zeros((x.shape[1], HIDDEN), np.float32)
        cell = hidden.copy()
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            joined = np.concatenate([x[t], hidden], 1)
            gates = joined @ weight + bias
            gate = _sigmoid(gates[:, :3 * HIDDEN])
            i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, on = cell, there[t][:, None]
            cell = np.where(on, f * cell + i * g, 0)
            shown = np.tanh(cell)
            hidden = o * shown
            states[t] = hidden
            kept.append((t, joined, i, f, o, g, before, shown, on))
        return states, kept

    def _inputs(self, pages: list[tuple]) -> tuple[np.ndarray, np.ndarray, tuple, tuple, tuple]:
        lengths = [len(p[2]) for p in pages]
        path = _mean_rows(self.weights["path"], [s for p in pages for s in p[0]])
        word = _mean_rows(self.weights["word"], [s for p in pages for s in p[1]])
        rows = np.concatenate([path[0], word[0], np.concatenate([p[2] for p in pages])], 1)
        page = np.repeat(np.arange(len(pages)), lengths)
        step = np.concatenate([np.arange(n) for n in lengths])
        x = np.zeros((max(lengths), len(pages), rows.shape[1]), np.float32)
        there = np.zeros(x.shape[:2], bool)
        x[step, page], there[step, page] = rows, True
        return x, there, (step, page), path, word

    def chances(self, pages: list[tuple]) -> np.ndarray:
        """Chance of each block of the pages, end to end, to belong to the article."""
        x, there, at, _, _ = self._inputs(pages)
        states = np.concatenate([self._read(w, x, there)[0][at] for w in ("forward", "backward")], 1)
        return _sigmoid(states @ self.weights["out"] + self.weights["out_bias"])

    def gradients(self, pages: list[tuple], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by backpropagation through the sequences."""
        x, there, at, path, word = self._inputs(pages)
        read = {w: self._read(w, x, there) for w in ("forward", "backward")}
        states = np.concatenate([read[w][0][at] for w in read], 1)
        error = (_sigmoid(states @ self.weights["out"] + self.weights["out_bias"]) - labels) / len(labels)
        out = {"out": states.T @ error, "out_bias": error.sum(keepdims=True)}
        to_inputs = np.zeros_like(x)
        for k, (way, (_, kept)) in enumerate(read.items()):
            to_states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
            to_states[at] = error[:, None] * self.weights["out"][k * HIDDEN:(k + 1) * HIDDEN]
            weight = self.weights[way]
            d_weight, d_bias = np.zeros_like(weight), np.zeros(4 * HIDDEN, np.float32)
            d_hidden = np.zeros((x.shape[1], HIDDEN), np.float32)
            d_cell = d_hidden.copy()
            for t, joined, i, f, o, g, before, shown, on in reversed(kept):
                d_hidden = d_hidden + to_states[t]
                d_cell = np.where(on, d_cell + d_hidden * o * (1 - shown ** 2), 0)
                d_gates = np.concatenate([
                    d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                    d_hidden * shown * o * (1 - o) * on, d_cell * i * (1 - g ** 2)], 1)
                d_weight += joined.T @ d_gates
                d_bias += d_gates.sum(0)
                d_joined = d_gates @ weight.T
                to_inputs[t] += d_joined[:, :x.shape[2]]
                d_hidden, d_cell = d_joined[:, x.shape[2]:], d_cell * f
            out[way], out[f"{way}_bias"] = d_weight, d_bias
        rows = to_inputs[at]
        for k, (name, (_, flat, sizes)) in enumerate((("path", path), ("word", word))):
            own = rows[:, k * EMBEDDING:(k + 1) * EMBEDDING] / sizes[:, None]
            out[name] = np.zeros_like(self.weights[name])
            np.add.at(out[name], flat, np.repeat(own, sizes, axis=0))
        return out

    def fit(self, pages: list[tuple], labels: list[np.ndarray], seed: int = 3) -> None:
        """Train by Adam on small batches of pages of similar length."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = np.argsort([len(x) for x in labels], kind="stable")
        batches = [order[i:i + BATCH] for i in range(0, len(order), BATCH)]
        step = 0
        for _ in range(EPOCHS):
            for b in rng.permutation(len(batches)):
                step += 1
                found = self.gradients([pages[i] for i in batches[b]],
                                       np.concatenate([labels[i] for i in batches[b]]))
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= (RATE * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


def fit_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES,
                 layouts: int = LAYOUTS) -> BlockLabeller:
    """Train on layouts of texts from about ``sample_pages`` pages, drawn by a hash."""
    draw = F.pmod(F.xxhash64(F.lit("pages"), "page_id", "url"), F.lit(1 << 30)) / float(1 << 30)
    share = sample_pages / max(1, pages.count())
    rows = pages.filter(draw < share).select("html").orderBy("html").collect()
    drawn = Layouts([b.text for r in rows for b in page_blocks(r["html"])])
    made = [drawn.page() for _ in range(layouts)]
    labeller = BlockLabeller()
    labeller.fit([block_inputs([b for b, _ in page]) for page in made],
                 [np.array([y for _, y in page], np.float32) for page in made])
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The article's blocks of every page, joined by line ends; empty if there are none."""
    texts = [""] * len(pages)
    blocks = [page_blocks(p) for p in pages]
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    for at in range(0, len(order), PAGES_AT_ONCE):
        own = order[at:at + PAGES_AT_ONCE]
        chance = labeller.chances([block_inputs(blocks[i]) for i in own])
        first = 0
        for i in own:
            last = first + len(blocks[i])
            texts[i] = "\n".join(b.text for b, c in zip(blocks[i], chance[first:last]) if c >= 0.5)
            first = last
    return texts


def extract_articles(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``: its main text as labelled.

    A null or empty page, and one without an article, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * PAGES_AT_ONCE):
                part = batch.slice(at, 4 * PAGES_AT_ONCE)
                texts = main_texts(part.column("html").to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                    names=["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
