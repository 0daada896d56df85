"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks, each with the path of tags that leads
to it and its words. A bidirectional LSTM reads the sequence in both directions, so
every block is judged by the whole page, and keeps or drops it. The network is small
and is fitted at first use on pages that this module composes itself from common
ways of marking up articles and what surrounds them.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlake.llm.near_duplicates import word_hashes

PATH_SIZE, WORD_SIZE, EXTRA = 64, 32, 3
HIDDEN = 16

# Elements without visible text of their own, read up to their closing tag.
_RAW = "script|style|noscript|template|title|textarea|svg|iframe|object|select"
_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:[\"'][^>]*)?)>|<[!?/][^>]*>|[^<]+|<", re.I | re.S)
_LABEL = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn del em font i ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())


@lru_cache(maxsize=50_000)
def _cell(word: str) -> int:
    return zlib.crc32(word.encode()) % PATH_SIZE


@lru_cache(maxsize=50_000)
def _cells(name: str, attributes: str) -> tuple[int, ...]:
    """Hashed tag name and the words of its class, id and role."""
    labels = " ".join("".join(x) for x in _LABEL.findall(attributes)).lower() if "=" in attributes else ""
    return (_cell(name), *(_cell("." + w) for w in _WORD.findall(labels)))


def blocks(page: str) -> list[tuple[str, tuple[int, ...], float]]:
    """(text, path cells, share of linked characters) of each text block in page order.

    Inline tags do not end a block. White space inside a block becomes one space. A quote
    left open ends with its tag, and a tag left open at the end of the page is text. The
    time taken grows with the page's length, however it is malformed.
    """
    found, stack = [], []
    # How often each cell lies on the path, and where the open elements of a name stand on it.
    cells_open, places = Counter(), defaultdict(list)
    text, linked, in_link = [], 0, 0
    last_end = page.rfind(">")

    def close():
        nonlocal linked
        if text:
            clean = " ".join(html.unescape("".join(text)).split())
            if clean:
                found.append((clean, tuple(cells_open), min(linked / len(clean), 1.0)))
            text.clear()
        linked = 0

    def leave():
        name, cells = stack.pop()
        places[name].pop()
        for cell in cells:
            cells_open[cell] -= 1
            if not cells_open[cell]:
                del cells_open[cell]

    for piece in _PIECE.finditer(page):
        if piece.start() > last_end:
            # No tag ends from here on, so only a comment can hide the rest.
            part = page[piece.start() :].partition("<!--")[0]
            text.append(part)
            linked += len(part) if in_link else 0
            break
        name = piece[3]
        if not name:
            part = piece[0]
            if part[0] != "<" or part == "<":
                text.append(part)
                linked += len(part) if in_link else 0
            elif piece[1]:
                close()
            continue
        name = name.lower()
        if name in _INLINE:
            if name == "a":
                in_link = 0 if piece[2] else 1
            continue
        close()
        if name in _VOID:
            continue
        if piece[2]:
            if places[name]:
                for _ in range(len(stack) - places[name][-1]):
                    leave()
        else:
            if name in ("p", "li", "td", "tr", "dd", "dt", "option") and stack and stack[-1][0] == name:
                leave()
            places[name].append(len(stack))
            stack.append((name, _cells(name, piece[4])))
            cells_open.update(stack[-1][1])
    close()
    return found


def block_vectors(found: list[tuple[str, tuple[int, ...], float]]) -> np.ndarray:
    """One row per block: path cells, shares of hashed words, length, links, full stops."""
    x = np.zeros((len(found), PATH_SIZE + WORD_SIZE + EXTRA), np.float32)
    if not found:
        return x
    data = [t.encode() for t, _, _ in found]
    offsets = np.cumsum([0] + [len(d) for d in data])
    words, first = word_hashes(np.frombuffer(b"".join(data), np.uint8), offsets)
    counts = np.diff(first)
    cells = np.repeat(np.arange(len(found)), counts) * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64)
    shares = np.bincount(cells, minlength=len(found) * WORD_SIZE).reshape(len(found), WORD_SIZE)
    x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = shares / np.maximum(counts, 1)[:, None]
    for row, (text, path, links) in zip(x, found):
        row[list(path)] = 1
        row[-3:] = np.log1p(len(text)) / 8, links, text.count(". ") > 0
    return x


class Labeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, seed: int = 5):
        rng, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + EXTRA
        scale = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {}
        for side in "fb":
            self.weights |= {f"x{side}": scale(size, 4 * HIDDEN), f"h{side}": scale(HIDDEN, 4 * HIDDEN),
                             f"c{side}": np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)}
        self.weights |= {"out": scale(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _side(self, x, mask, side, keep):
        """States (pages, places, hidden) of one direction; places without a block are passed over."""
        w = self.weights
        gates = x @ w[f"x{side}"] + w[f"c{side}"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1])[:: 1 if side == "f" else -1]:
            z = gates[:, t] + h @ w[f"h{side}"]
            i, f, o = (1 / (1 + np.exp(-np.clip(z[:, k * HIDDEN : (k + 1) * HIDDEN], -30, 30))) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[:, t, None]
            new = m * (f * c + i * g) + (1 - m) * c
            squashed = np.tanh(new)
            if keep:
                steps.append((t, h, c, i, f, o, g, squashed, m))
            h, c = m * o * squashed + (1 - m) * h, new
            out[:, t] = h
        return out, steps

    def scores(self, x, mask, keep=False):
        """Log-odds that each block is main text; with ``keep`` also what fitting needs."""
        sides = [self._side(x, mask, side, keep) for side in "fb"]
        states = np.concatenate([s[0] for s in sides], axis=2)
        found = states @ self.weights["out"] + self.weights["bias"]
        return (found, states, [s[1] for s in sides]) if keep else found

    def gradients(self, x, mask, y):
        """Gradients of the mean logistic loss over the blocks."""
        w, (found, states, steps) = self.weights, self.scores(x, mask, True)
        error = (1 / (1 + np.exp(-found)) - y) * mask / mask.sum()
        grads = {"out": np.einsum("pt,pth->h", error, states), "bias": error.sum(keepdims=True)[0]}
        for k, side in enumerate("fb"):
            above = error[:, :, None] * w["out"][k * HIDDEN : (k + 1) * HIDDEN]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            before = np.zeros_like(dz_all[:, :, :HIDDEN])
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed, m in reversed(steps[k]):
                dh = dh + above[:, t]
                d = dc * m + dh * m * o * (1 - squashed**2)
                dz = np.concatenate([d * g * i * (1 - i), d * c * f * (1 - f),
                                     dh * m * squashed * o * (1 - o), d * i * (1 - g**2)], axis=1)
                dz_all[:, t], before[:, t] = dz, h
                dh, dc = dz @ w[f"h{side}"].T + dh * (1 - m), d * f + dc * (1 - m)
            flat = dz_all.reshape(-1, 4 * HIDDEN)
            grads |= {f"x{side}": x.reshape(len(flat), -1).T @ flat, f"h{side}": before.reshape(len(flat), -1).T @ flat,
                      f"c{side}": flat.sum(axis=0)}
        return grads


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array, and 1 where it has a block."""
    x = np.zeros((len(pages), max(map(len, pages)), PATH_SIZE + WORD_SIZE + EXTRA), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for row, m, page in zip(x, mask, pages):
        row[: len(page)], m[: len(page)] = page, 1
    return x, mask


# Usual ways to mark up what a page has, for composing pages to learn from.
_MAIN = ["article", "main", "main article", "div.content", "div.article-body", "div.post-content", "div.entry-content",
         "section.story", "div#main", "div.text", "div.post", "div.story", "div.body", "td", ""]
_AROUND = ["nav", "header", "footer", "aside", "div.ad", "div.ads", "div.advert", "div.sidebar", "div.menu", "ul.menu", "div.nav",
           "div#footer", "div#header", "div.banner", "div.cookie-notice", "div.notice", "div.consent", "form", "form.newsletter",
           "div.comments", "section.comments", "div#comments", "ol.comment-list", "div.comment", "div.related", "div.share",
           "div.social", "div.promo", "div.sponsored", "div.breadcrumbs", "div.login", "div.popup", "div.advertisement",
           "section#comments", "div.widget", "div.subscribe"]
_SAID = ["Home", "About us", "Contact", "Log in", "Subscribe", "Sign up for our newsletter", "All rights reserved.", "Advertisement",
         "We use cookies to improve this site.", "Accept all", "Read more", "Share this", "Reply", "Leave a comment", "Search",
         "Privacy policy", "Terms of use", "Next", "Related articles", "Buy now"]


def _element(spec: str, inner: str) -> str:
    for part in reversed(spec.split()):
        name, mark, label = re.match(r"(\w+)([.#]?)(.*)", part).groups()
        inner = f"<{name}{f' {dict([('.', 'class'), ('#', 'id')])[mark]}="{label}"' if mark else ''}>{inner}</{name}>"
    return inner


def composed_page(rng: random.Random) -> str:
    """A made-up page, with words of random letters, and a letter in each block's first
    word that tells its kind: x for main text, q for the rest."""
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwéßñ", k=rng.randint(2, 9)))
    prose = lambda low, high: " ".join(word() + "." * (rng.random() < 0.1) for _ in range(rng.randint(low, high)))

    def around(spec: str) -> str:
        lines = [rng.choice(_SAID) if rng.random() < 0.4 else prose(1, 6 if rng.random() < 0.5 else 50)
                 for _ in range(rng.randint(1, 7))]
        inner = rng.choice([
            lambda: "<ul>" + "".join(f'<li><a href="#">q {x}</a></li>' for x in lines) + "</ul>",
            lambda: "".join(f"<p>q {x}</p>" for x in lines), lambda: "q " + lines[0],
            lambda: "".join(f"<div>q {x}</div>" for x in lines)])()
        return _element(spec, inner)

    some = lambda most: "".join(around(rng.choice(_AROUND)) for _ in range(rng.randint(0, most)))
    body = f"<{rng.choice(['h1', 'h2'])}>x {prose(2, 12)}</h1>" if rng.random() < 0.8 else ""
    for _ in range(rng.choice([1, 2, 4, 8, 20])):
        tag = rng.choice(["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td", "div"])
        body += f"<{tag}>x {prose(1, rng.choice([2, 10, 60, 120]))}</{tag}>"
        if rng.random() < 0.12:
            body += around(rng.choice(_AROUND))
    wrapper = rng.choice(_MAIN) if rng.random() < 0.8 else f"div.{word()}"
    return some(4) + _element(wrapper, body) + some(4)


@lru_cache(maxsize=1)
def fitted_labeller(pages: int = 1500, passes: int = 8) -> Labeller:
    """The network after fitting; the same every time."""
    rng, model, examples = random.Random(3), Labeller(), []
    for _ in range(pages):
        found = blocks(f"<html><body>{composed_page(rng)}</body></html>")
        answers = np.array([t.startswith("x") for t, _, _ in found], np.float32)
        examples.append((block_vectors([(t[2:] or "-", p, a) for t, p, a in found]), answers))
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    spread, step = {k: np.zeros_like(v) for k, v in model.weights.items()}, 0
    for _ in range(passes):
        rng.shuffle(examples)
        for k in range(0, pages, 50):
            x, mask = padded([e[0] for e in examples[k : k + 50]])
            y = np.zeros_like(mask)
            for row, (_, answers) in zip(y, examples[k : k + 50]):
                row[: len(answers)] = answers
            step += 1
            for name, g in model.gradients(x, mask, y).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g * g
                size = 0.01 * mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] = (model.weights[name] - size).astype(np.float32)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """Main text of each page: its kept blocks in order, joined by spaces."""
    found = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
    while order:
        # Pages of similar length go together, at most about 20,000 places at once.
        size = max(1, min(len(order), 20_000 // len(found[order[-1]])))
        some, order = order[-size:], order[:-size]
        scores = model.scores(*padded([block_vectors(found[i]) for i in some]))
        for i, row in zip(some, scores):
            out[i] = " ".join(t for (t, _, _), s in zip(found[i], row) if s > 0)
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, read whole.

    A null or blank html has an empty text.
    """
    model = fitted_labeller()

    def extract(batches):
        for batch in batches:
            texts = []
            for k in range(0, len(batch), 200):
                texts += main_texts([h or "" for h in batch.column("html").slice(k, 200).to_pylist()], model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", "url", "html")
    fields = pages.schema.fields[:2] + [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return pages.mapInArrow(extract, T.StructType(fields))
