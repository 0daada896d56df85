"""Language identification with error-correcting output codes.

Every language gets a codeword of several bits. One linear classifier per bit
reads a text's byte trigrams and predicts that bit; the language whose codeword
loses least against the predictions, each bit weighted by how well its
classifier does, is the answer. A wrong bit or two leaves the nearest codeword
unchanged, and two codewords at nearly the same loss mark an ambiguous text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import LOWER, row_spans, text_bytes

UNKNOWN = "und"
BUCKETS = 4096
# Texts counted at once, as each takes a row of all buckets.
ROWS = 500
# At most about this many labelled texts of each language are used for fitting.
TEXTS_PER_LANGUAGE = 1500

# Letters, and bytes of letters beyond ASCII, stay; everything else becomes a blank.
_LETTERS = np.where(np.char.isalpha(np.array([chr(b) for b in range(128)])), LOWER[:128], 32)
_LETTERS = np.concatenate([_LETTERS, np.arange(128, 256)]).astype(np.uint32)
_ANY_LETTER = regex.compile(r"\p{L}")


def trigram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed byte trigrams.

    Texts are read whole; runs of blanks count once.
    """
    n = len(offsets) - 1
    letters = _LETTERS[data]
    owner = np.repeat(np.arange(n), np.diff(offsets))
    blank = letters == 32
    keep = np.ones(len(letters), bool)
    keep[1:] = ~(blank[1:] & blank[:-1] & (owner[1:] == owner[:-1]))
    letters, owner = letters[keep], owner[keep]
    if len(letters) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B)
    code = (code + letters[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    same = owner[:-2] == owner[2:]
    cells = owner[:-2][same] * BUCKETS + code[same]
    counts = np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / total).astype(np.float32)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """An n x bits matrix of -1 and 1 with well separated rows.

    Up to five languages get every way of splitting them in two; more get the
    best of many random codes of about ten bits per doubling.
    """
    if n == 1:
        return np.ones((1, 1), np.float32)
    if n <= 5:
        splits = np.arange(1, 2 ** (n - 1))
        rows = [(splits >> i) & 1 for i in range(n - 1)] + [np.zeros_like(splits)]
        return np.array(rows, np.float32) * 2 - 1
    bits, rng, best = int(np.ceil(10 * np.log2(n))), np.random.default_rng(seed), None
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, bits)).astype(np.float32)
        if (np.abs(code.sum(axis=0)) == n).any():
            continue
        gap = bits - (code @ code.T - 2 * bits * np.eye(n)).max()
        if best is None or gap > best[0]:
            best = gap, code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted bit classifiers: ``weights`` (buckets + 1, bits), last row the offsets."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    ambiguous_below: float = 0.2

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, its score from 0 to 1, and whether a second
        codeword comes close."""
        margins = shares @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        likely /= likely.sum(axis=1, keepdims=True)
        order = np.sort(likely, axis=1)
        second = order[:, -2] if likely.shape[1] > 1 else np.zeros(len(likely))
        return likely.argmax(axis=1), order[:, -1], order[:, -1] - second < self.ambiguous_below


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from rows (text, lang); rows without either are left out.

    The fitting sample is bounded: about ``texts_per_language`` whole texts of
    each language, drawn at random, reduced to trigram counts by the tasks. None
    if no row has a label.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    drawn = rows.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in sizes.items()}, 11)

    def features(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_spans(offsets, rows=ROWS):
                shares = trigram_shares(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                cells = [np.flatnonzero(x).astype(np.uint16) for x in shares]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(a, b - a), pa.array([c.tobytes() for c in cells]),
                     pa.array([x[c].tobytes() for x, c in zip(shares, cells)])],
                    ["lang", "cells", "shares"])

    sample = drawn.mapInArrow(features, "lang string, cells binary, shares binary").toArrow()
    languages = tuple(sorted(sizes))
    x = np.zeros((len(sample), BUCKETS), np.float32)
    for row, c, s in zip(x, sample["cells"], sample["shares"]):
        row[np.frombuffer(c.as_py(), np.uint16)] = np.frombuffer(s.as_py(), np.float32)
    y = np.array([languages.index(v) for v in sample["lang"].to_pylist()], int)
    return fit_codes(x, y, languages)


def fit_codes(x: np.ndarray, y: np.ndarray, languages: tuple[str, ...]) -> LanguageModel:
    """Logistic regression of every codeword bit, all bits at once."""
    code = codewords(len(languages))
    target = code[y]
    share = np.bincount(y, minlength=len(languages)).astype(np.float32)
    weight = (1 / np.maximum(share, 1))[y][:, None] / len(languages)
    w, speed = np.zeros((BUCKETS + 1, code.shape[1]), np.float32), 0.0
    for _ in range(150):
        pull = target / (1 + np.exp(np.clip(target * (x @ w[:-1] + w[-1]), -30, 30))) * weight
        step = np.vstack([x.T @ pull, pull.sum(axis=0)]) - 1e-5 * w
        speed = 0.9 * speed + step
        w = (w + 8 * speed).astype(np.float32)
    right = (np.sign(x @ w[:-1] + w[-1]) == target).mean(axis=0) if len(x) else np.ones(code.shape[1])
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, w, (trust / trust.mean()).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to every row, from its text alone.

    Texts that are null or have no letter get ``und`` with score 0, and so do all
    texts when nothing was learned. Columns of those names are replaced.
    """
    added = ["lang_pred", "score", "ambiguous"]
    kept = documents.drop(*added)
    schema = T.StructType(
        kept.schema.fields
        + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
           T.StructField("ambiguous", T.BooleanType())])

    def label(batches):
        for batch in batches:
            column = batch.column("text")
            data, offsets = text_bytes(column)
            found, scores, close = [], [], []
            for a, b in row_spans(offsets, rows=ROWS):
                part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                letters = [bool(_ANY_LETTER.search(t or "")) for t in column.slice(a, b - a).to_pylist()]
                if model is None:
                    letters = [False] * len(letters)
                    best, score, near = np.zeros(b - a, int), np.zeros(b - a), np.ones(b - a, bool)
                else:
                    best, score, near = model.decode(trigram_shares(part, ends))
                names = model.languages if model else (UNKNOWN,)
                found += [names[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
                scores += [float(s) if ok else 0.0 for s, ok in zip(score, letters)]
                close += [bool(c) or not ok for c, ok in zip(near, letters)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(close, pa.bool_())], [*batch.schema.names, *added])

    return kept.mapInArrow(label, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the rows not held out."""
    model = fit(documents.where(~held_out()))
    ids = documents.select("doc_id", "text", held_out().alias("held_out"))
    return identify(ids, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
