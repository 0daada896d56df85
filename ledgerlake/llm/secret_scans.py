"""Secrets in texts: known forms by pattern, others by how random their characters are.

Two character Markov models, one of random strings and one of ordinary text, give
every step from one character to the next a log-likelihood ratio. A string whose steps
add up to more than a threshold is taken for a key, password or token.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import row_spans, text_bytes

# On bytes, so that "in either case" holds for A-Z alone.
PATTERNS = {
    "assign": re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-f]{32,}"),
}
SHORTEST_VALUE, SHORTEST_ACCESS = 8, 16
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# Characters of keys in the usual encodings.
_IN_KEY = np.zeros(256, bool)
_IN_KEY[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=")] = True
SHORTEST_RANDOM = 16
# A string of few different characters is a rule or a filler, not a key.
FEWEST_CHARACTERS = 8
# In nats: an ordinary string exceeds it with a chance of at most exp(-30).
THRESHOLD = 30.0

SPANS = "array<struct<kind: string, start: long, end: long>>"


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Strings to learn from: (text, random).

    Ordinary ones are the texts themselves, in which secrets are few; random ones are
    digests of the texts in hexadecimal digits, in base 64 and in its form for addresses.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 512)
    coded = F.base64(F.unhex(digest))
    digests = F.concat_ws(" ", digest, F.upper(digest), coded, F.translate(coded, "+/", "-_"))
    return documents.select("text", F.lit(False).alias("random")).union(
        documents.select(digests, F.lit(True)))


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every step between two characters (128 x 128).

    ``samples`` has text and random (boolean). Tasks count steps in a table of fixed
    size, so all samples count, whatever their number.
    """

    def count(batches):
        steps = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            random = np.asarray(batch.column("random").to_numpy(zero_copy_only=False), np.int64)
            for start, end in row_spans(offsets):
                part = data[offsets[start] : offsets[end]]
                inside = _IN_KEY[part]
                inside = inside[:-1] & inside[1:]
                # A step from the last character of one row to the first of the next is none.
                last = offsets[start + 1 : end] - offsets[start] - 1
                inside[last[(last >= 0) & (last < len(inside))]] = False
                row = np.repeat(random[start:end], np.diff(offsets[start : end + 1]))[:-1][inside]
                code = part[:-1][inside].astype(np.int64) * 128 + part[1:][inside]
                steps += np.bincount(row * 16384 + code, minlength=32768).reshape(2, -1)
        label, code = np.nonzero(steps)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label == 1), pa.array(code, pa.int32()), pa.array(steps[label, code])], ["random", "step", "n"])

    found = samples.select("text", "random").mapInArrow(count, "random boolean, step int, n long").groupBy(
        "random", "step").agg(F.sum("n").alias("n")).toArrow()
    steps = np.zeros((2, 128 * 128))
    steps[found["random"].to_numpy().astype(int), found["step"].to_numpy()] = found["n"].to_numpy()
    steps = steps.reshape(2, 128, 128) + _IN_KEY[:128]
    ordinary, random = np.log(steps / np.maximum(steps.sum(2, keepdims=True), 1), where=steps > 0, out=np.zeros_like(steps))
    return (random - ordinary).astype(np.float32)


def _pattern_spans(text: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches that are long enough, in bytes."""
    found = [(*m.span(), "assign") for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(*m.span(), "access") for m in PATTERNS["access"].finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    return found + [(*m.span(), "hex") for m in PATTERNS["hex"].finditer(text)]


def _random_spans(data: np.ndarray, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Strings of ``data`` that are random rather than ordinary, as (start, end)."""
    edges = np.flatnonzero(np.diff(_IN_KEY[data], prepend=False, append=False)).reshape(-1, 2)
    return [(a, b) for a, b in edges[edges[:, 1] - edges[:, 0] >= SHORTEST_RANDOM].tolist()
            if ratio[data[a : b - 1], data[a + 1 : b]].sum() > THRESHOLD and len(np.unique(data[a:b])) >= FEWEST_CHARACTERS]


def find_secrets(documents: DataFrame, ratio: np.ndarray) -> DataFrame:
    """(doc_id, spans) of every row, from its whole text; a null or empty text has none.

    Spans count characters (code points), the end being exclusive, and are sorted by
    start, then kind: assignments, access keys, hexadecimal strings, then random
    strings, which are added where no pattern matches. Repeated ids are rows of their
    own; other columns are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = data[a:b]
                spans = _pattern_spans(own.tobytes())
                taken = sorted((start, end) for start, end, _ in spans)
                for start, end in _random_spans(own, ratio):
                    while taken and taken[0][1] <= start:
                        taken.pop(0)
                    if not taken or taken[0][0] >= end:
                        spans.append((start, end, RANDOM))
                if spans:
                    # Bytes that go on with a character do not count.
                    place = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
                    spans = [(int(place[s]), int(place[e]), kind) for s, e, kind in spans]
                    spans.sort(key=lambda x: (x[0], KINDS.index(x[2])))
                found.append([{"kind": kind, "start": s, "end": e} for s, e, kind in spans])
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kinds)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, spans {SPANS}")
