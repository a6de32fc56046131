"""Main text of web pages: a recurrent network labels every block of a page with the whole page in view.

Markup is cut into blocks of text, each with the path of tags, classes and ids above it.  A
bidirectional LSTM reads the blocks of a page in order, as hashed path and word vectors,
and says for each whether it belongs to the article.  It is trained on pages that are put
together here from common layouts, so no labelled pages are needed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.tables import first_by_hash
from ladderlake.llm.words import FOLDED, slices, words_of

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 24
TRAINING_PAGES, EPOCHS, BATCH = 600, 12, 24
#: Pages whose words the training pages are made of, and the blocks that are labelled at once, filling included.
WORD_PAGES, STEPS = 200, 32_768

# A quote opens a value only behind an equals sign.  Nothing is tried in a second way, so a match takes one pass.
_ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
# A self-closed svg has no content; on the other skipped elements, which are HTML's own, the slash means nothing.
# A tag that the page's end cuts off is no text either.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<svg\b{_ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr output "
                    "q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    """path: a bit for each hashed tag, class and id around the text; inner: the innermost one; linked: share inside links."""

    text: str
    path: int
    inner: str
    linked: float


class _Open(NamedTuple):
    """An open element: its names that no outer element has, and the path and innermost name of text inside."""

    tag: str
    new: list[str]
    path: int
    inner: str


@lru_cache(maxsize=100_000)
def _column(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_SIZE


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, entities decoded and white space made single spaces.

    The time grows with the length of the page only, however deep its elements are nested.
    """
    out, text, at, links, linked = [], [], 0, 0, 0
    stack, names, tags = [_Open("", [], 0, "")], set(), Counter()  # tags: how many of each are open

    def end() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined and not tags["title"]:
            out.append(Block(joined, stack[-1].path, stack[-1].inner, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) * (links > 0)

    def close() -> str:
        last = stack.pop()
        names.difference_update(last.new)
        tags[last.tag] -= 1
        return last.tag

    for m in _TOKEN.finditer(html):
        add(html[at:m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            links = max(0, links + (1 if not m[2] else -1)) if name == "a" else links
            if name == "br":
                text.append(" ")
            continue
        end()
        links = 0
        if m[2]:
            while tags[name] and close() != name:
                pass
        elif name not in _VOID:
            if name in _SIBLINGS and stack[-1].tag == name:
                close()
            own = _PART.findall(" ".join(next(filter(None, x), "") for x in _NAMES.findall(m[4])).lower()) if m[4] else []
            new = [x for x in dict.fromkeys([name, *("." + x for x in own)]) if x not in names]
            names.update(new)
            tags[name] += 1
            path = stack[-1].path
            for x in new:
                path |= 1 << _column(x)
            stack.append(_Open(name, new, path, new[-1] if new else stack[-1].inner))
    add(html[at:])
    end()
    return out


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: hashed path, hashed words, and a few measures of its text."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 5), np.float32)
    paths = np.frombuffer(b"".join(b.path.to_bytes(PATH_SIZE // 8, "little") for b in page), np.uint8)
    out[:, :PATH_SIZE] = np.unpackbits(paths.reshape(len(page), -1), axis=1, bitorder="little")
    # the innermost element says most, so it counts apart, too
    out[np.arange(len(page)), [_column("in " + b.inner) for b in page]] = 1
    words = words_of(pa.array([b.text for b in page]), FOLDED)
    n = np.diff(words.first)
    place = words.rows() * WORD_SIZE + (words.hash % np.uint64(WORD_SIZE)).astype(np.int64)
    counts = np.bincount(place, minlength=len(page) * WORD_SIZE).reshape(len(page), WORD_SIZE)
    out[:, PATH_SIZE:-5] = counts / np.maximum(n, 1)[:, None]
    out[:, -5] = np.log1p(n) / 5
    out[:, -4] = [b.linked for b in page]
    out[:, -3] = [b.text[-1] in ".!?:" for b in page]
    out[:, -2] = np.arange(len(page)) / max(1, len(page) - 1)
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Labeller:
    """Bidirectional LSTM with one output for each block; ``weights`` is all that is learned."""

    def __init__(self, weights: list[np.ndarray] | None = None) -> None:
        rng, size = np.random.default_rng(1), PATH_SIZE + WORD_SIZE + 5
        part = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        # for each direction: input and state to gates; last: both states to the output
        self.weights = weights or [part(size, 4 * HIDDEN), part(HIDDEN, 4 * HIDDEN), part(size, 4 * HIDDEN),
                                   part(HIDDEN, 4 * HIDDEN), part(2 * HIDDEN + 1, 1)]

    def _run(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step of x (steps, pages, columns); pages that are over keep their state."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        given, out = x @ w, np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = given[t] + h @ u
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep is not None:
                keep.append((i, f, o, g, c, squashed, h, m))
            h, c = np.where(m, o * squashed, h), np.where(m, new, c)
            out[t] = h
        return out

    def _both(self, x: np.ndarray, mask: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        w = self.weights
        ahead = self._run(x, mask, w[0], w[1], keep and keep[0])
        back = self._run(x[::-1], mask[::-1], w[2], w[3], keep and keep[1])[::-1]
        return np.concatenate([ahead, back, np.ones((*x.shape[:2], 1), np.float32)], 2)

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each block of each page, the chance that it is part of the article."""
        out: list = [np.zeros(0, np.float32)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:
            # as many pages as fit, the longest first: all are filled up to its length
            some = order[-max(1, min(256, STEPS // len(pages[order[-1]]))):]
            del order[-len(some):]
            x, mask = _padded([pages[i] for i in some])
            y = _sigmoid(self._both(x, mask) @ self.weights[4])[..., 0]
            for j, i in enumerate(some):
                out[i] = y[:len(pages[i]), j]
        return out

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the cross entropy over all blocks, by backpropagation through time."""
        kept: tuple = ([], [])
        states = self._both(x, mask, kept)
        error = (_sigmoid(states @ self.weights[4])[..., 0] - y) * mask / mask.sum()
        out = [np.zeros_like(w) for w in self.weights]
        out[4] = np.einsum("tbh,tb->h", states, error)[:, None]
        for k, (steps, flip) in enumerate(zip(kept, (slice(None), slice(None, None, -1)))):
            w, u = self.weights[2 * k:2 * k + 2]
            down = (error[..., None] * self.weights[4][k * HIDDEN:(k + 1) * HIDDEN, 0])[flip]
            own = x[flip]
            dh = dc = np.zeros_like(down[0])
            for t in range(len(own) - 1, -1, -1):
                i, f, o, g, before, squashed, h, m = steps[t]
                dh = dh + down[t]
                new = np.where(m, dc + dh * o * (1 - squashed ** 2), 0)
                gates = np.concatenate([new * g * i * (1 - i), new * before * f * (1 - f),
                                        np.where(m, dh * squashed, 0) * o * (1 - o), new * i * (1 - g ** 2)], 1)
                out[2 * k] += own[t].T @ gates
                out[2 * k + 1] += h.T @ gates
                dh, dc = np.where(m, gates @ u.T, dh), np.where(m, new * f, dc)
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages)), bool)
    for j, p in enumerate(pages):
        x[:len(p), j], mask[:len(p), j] = p, True
    return x, mask


# Layouts for training pages: opening tags of parts around the article, and typical words in them.
_AROUND = (
    ("<nav>", "home about news contact products login search"), ("<div class=menu>", "home blog shop help"),
    ("<header>", "sign in register language welcome"), ("<div id=header>", "home site map"),
    ("<div class='top-bar'>", "follow us call today"), ("<aside>", "related popular latest most read"),
    ("<div class=sidebar>", "archive categories tags recent posts"), ("<div id=sidebar-right>", "popular links"),
    ("<footer>", "copyright all rights reserved privacy terms imprint"), ("<div class=footer>", "terms privacy contact"),
    ("<div class='cookie-notice'>", "we use cookies accept decline settings"), ("<div class=notice>", "please note update your browser"),
    ("<div id=consent-banner>", "cookies privacy accept all"), ("<div class=alert>", "subscribe to go on reading"),
    ("<div class=ad>", "buy now offer"), ("<div class=advert>", "sponsored sale"), ("<div class='ads banner'>", "advertisement"),
    ("<div class='promo sponsored'>", "save today only"), ("<form>", "name email send submit"), ("<form class=newsletter>", "subscribe your email"),
    ("<div class=comments>", "reply said wrote great post thanks"), ("<section id=comments>", "comments reply"),
    ("<div class=comment>", "i think you are right"), ("<ul class=breadcrumb>", "home category"), ("<div class=related>", "read more see also"),
    ("<div class='share social'>", "share tweet like"), ("<ul class=pagination>", "next previous page"), ("<dialog>", "close ok"),
)
_ARTICLES = ("<article>", "<main>", "<main><article>", "<div class=content>", "<div id=content>", "<div class='post-body'>",
             "<div class='article-text'>", "<section class=story>", "<div id=main>", "<div class='entry-content'>", "<div>", "")
_INSIDE = ("<p>", "<p>", "<p>", "<p>", "<h2>", "<h3>", "<blockquote>", "<li>", "<pre>", "<td>", "<div>", "<p class=lead>", "<dd>", "<figcaption>")


def training_pages(vocabulary: list[str], n: int, seed: int = 1) -> Iterator[tuple[str, list[str]]]:
    """Made-up pages and the blocks of their articles.  Any part may hold any words, typical ones included."""
    rng, vocabulary = np.random.default_rng(seed), np.array(vocabulary, object)
    pick = lambda options: options[int(rng.integers(len(options)))]

    def close(tags: str) -> str:
        return "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", tags)))

    def text(low: int, high: int, typical: str = "") -> str:
        words = list(rng.choice(vocabulary, int(rng.integers(low, high))))
        if typical and rng.random() < 0.6:
            words = list(rng.choice(typical.split(), 3)) + words[3:]
        return " ".join(words).capitalize() + ("." if rng.random() < 0.7 else "")

    def around() -> str:
        tag, typical = pick(_AROUND)
        inner = "".join(pick(("<li><a href=x>{}</a></li>", "<p>{}</p>", "<div>{}</div>", "{} ", "<a href=x>{}</a> ", "<h3>{}</h3>"))
                        .format(text(1, pick((4, 12, 40)), typical)) for _ in range(int(rng.integers(1, 7))))
        return tag + inner + close(tag)

    for _ in range(n):
        article, parts, main = pick(_ARTICLES), [], []
        parts += [around() for _ in range(int(rng.integers(0, 5)))] + [article]
        for k in range(int(rng.integers(1, 14))):
            tag = "<h1>" if k == 0 and rng.random() < 0.8 else pick(_INSIDE)
            main.append(text(1, 12) if tag.startswith("<h") else text(1, pick((6, 40, 120))))
            if k and article and rng.random() < 0.06:
                parts.append(around())
            parts.append(tag + pick(("{}", "{}", "<b>{}</b>", "<b>{}<br>", "<span>{}</span>")).format(main[-1])
                         + (close(tag) if rng.random() < 0.9 or not article else ""))
        parts += [close(article)] + [around() for _ in range(int(rng.integers(0, 5)))]
        yield f"<html><head><title>{text(2, 9)}</title></head><body>{''.join(parts)}</body></html>", main


def train(vocabulary: list[str], pages: int = TRAINING_PAGES, epochs: int = EPOCHS) -> Labeller:
    """Fit a labeller to made-up pages, with Adam."""
    xs, ys = [], []
    for html, main in training_pages(vocabulary, pages):
        found, left = blocks(html), list(main)
        y = np.zeros(len(found), np.float32)
        for i, b in enumerate(found):
            if left and b.text == left[0]:
                y[i] = 1
                left.pop(0)
        xs.append(features(found))
        ys.append(y)
    model, rng = Labeller(), np.random.default_rng(2)
    first, second, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(xs))
        for k in range(0, len(order), BATCH):
            some, step = order[k:k + BATCH], step + 1
            x, mask = _padded([xs[i] for i in some])
            y = _padded([ys[i][:, None] for i in some])[0][..., 0]
            rate = 0.01 * (1 - epoch / epochs)
            for w, g, m, v in zip(model.weights, model.gradients(x, mask, y), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def _extracted(weights: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Labeller(weights)
        for b in slices(batches, 1, 1 << 20):
            pages = [blocks(x or "") for x in b.column(1).to_pylist()]
            sizes = np.cumsum([0, *map(len, pages)])
            rows = features([x for page in pages for x in page]) if sizes[-1] else np.zeros((0, 1), np.float32)
            own = [rows[i:j] for i, j in zip(sizes[:-1], sizes[1:])]
            for x in own:  # places are within the page
                x[:, -2:-1] = np.linspace(0, 1, len(x))[:, None] if len(x) > 1 else 0
            texts = ["\n\n".join(x.text for x, p in zip(page, chance) if p > 0.5)
                     for page, chance in zip(pages, model.chances(own))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], ["id", "text"])
    return run


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = {w for page in b.column(0).to_pylist() for x in blocks(page) for w in x.text.split()}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", vocabulary: list[str] | None = None) -> DataFrame:
    """The id and ``text`` of every page: its article's blocks in order, joined by empty lines.

    vocabulary: words for the training pages; without it, those of up to 200 pages are taken, picked by a
    hash of their ids.  Null and empty pages, and pages without an article, have an empty text.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    if vocabulary is None:
        some = first_by_hash(given.where("html is not null"), "id", WORD_PAGES)
        vocabulary = sorted({r[0] for r in some.select("html").mapInArrow(_words, "word string").distinct().collect()}) or ["word"]
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(_extracted(train(vocabulary).weights), f"id {kind}, text string").withColumnRenamed("id", id_col)
