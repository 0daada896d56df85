"""Texts rearranged for fill-in-the-middle training, cut at line ends.

A rolling hash cuts every text into chunks where its content says so, so texts that
share passages share chunks. Each chunk's line ends are counted once and kept by the
chunk's content; adding up the counts of a text's chunks leads to the chunk that holds
a cut, and its kept line ends to the place.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import MIX_A, mix, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Chunk sizes in bytes: the least is more than the 32 that a hash covers.
LEAST, USUAL, MOST = 64, 1024, 8192
CACHED_BYTES = 32 << 20
_HASHED_AT_ONCE = 1 << 21
_BYTE_HASH = (mix(np.arange(1, 257, dtype=np.uint64) * MIX_A) >> np.uint64(32)).astype(np.uint32)


def _possible_cuts(data: np.ndarray) -> np.ndarray:
    """Places after which the hash of the last 32 bytes allows a cut, ascending."""
    found = []
    for start in range(0, len(data), _HASHED_AT_ONCE):
        before = max(start - 31, 0)
        h = _BYTE_HASH[data[before : start + _HASHED_AT_ONCE]]
        for step in (1, 2, 4, 8, 16):
            h[step:] += h[:-step] << np.uint32(step)
        found.append(np.flatnonzero(h[start - before :] >> np.uint32(22) == 0) + start + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunks(data: np.ndarray) -> list[int]:
    """Ends of the chunks of a text, which depend on the nearby bytes alone."""
    ends, at, cuts = [], 0, _possible_cuts(data)
    while at < len(data):
        k = bisect_left(cuts, at + LEAST)
        at = min(int(cuts[k]) if k < len(cuts) else len(data), at + MOST, len(data))
        ends.append(at)
    return ends


class LineEnds(dict):
    """By a chunk's content: its characters, and the places after its line ends in bytes and characters."""

    size = 0

    def __missing__(self, chunk: bytes) -> tuple[int, list[int], list[int]]:
        data = np.frombuffer(chunk, np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        place = np.cumsum((data & 0xC0) != 0x80)
        found = int(place[-1]), ends.tolist(), place[ends - 1].tolist()
        self.size += len(chunk) + 64 * len(ends) + 300
        if self.size > CACHED_BYTES:
            self.clear()
            self.size = len(chunk) + 64 * len(ends) + 300
        self[chunk] = found
        return found


_KNOWN = LineEnds()


class Lines:
    """A text's lines, found through its chunks."""

    def __init__(self, text: bytes):
        ends = chunks(np.frombuffer(text, np.uint8))
        self.starts = [0, *ends]
        self.parts = [_KNOWN[text[a:b]] for a, b in zip(self.starts, ends)]
        self.before = [0, *accumulate(len(p[1]) for p in self.parts)]
        self.characters = [0, *accumulate(p[0] for p in self.parts)]
        self.count = self.before[-1] + (not text.endswith(b"\n") and len(text) > 0)

    def end(self, n: int) -> tuple[int, int]:
        """Where the first ``n`` lines end, in bytes and characters."""
        if n == 0:
            return 0, 0
        if n > self.before[-1]:
            return self.starts[-1], self.characters[-1]
        part = bisect_left(self.before, n) - 1
        _, in_bytes, in_characters = self.parts[part]
        k = n - self.before[part] - 1
        return self.starts[part] + in_bytes[k], self.characters[part] + in_characters[k]


def _draws(seed: int, doc_id) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def rearrange(text: bytes, draws: list[int], percent: int, suffix_first: int) -> tuple:
    """(lines, form, prefix and middle in characters, output); see ``fill_in_middle``."""
    lines = Lines(text)
    prefix, suffix, middle = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in (prefix, suffix, middle)):
        return lines.count, "plain", None, None, text
    (a, first), (b, second) = sorted(lines.end(h % (lines.count + 1)) for h in draws[:2])
    if draws[3] % 100 < suffix_first:
        form, output = "spm", (suffix, text[b:], prefix, text[:a], middle, text[a:b])
    else:
        form, output = "psm", (prefix, text[:a], suffix, text[b:], middle, text[a:b])
    return lines.count, form, first, second - first, b"".join(output)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Move the middle lines of every text to its end, behind marks.

    ``percent`` of the documents are rearranged, ``suffix_first`` of these in the order
    suffix, prefix, middle (form spm), the others as prefix, suffix, middle (psm). Which
    ones, and where they are cut, depends on ``seed`` and doc_id alone; a null id has
    draws of its own. Empty texts and those that hold a mark stay plain; null is empty.
    Returns doc_id, n_lines, form, prefix_chars and middle_chars (null if plain) and
    output for every row, repeated ids included; other columns are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["n_lines", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches):
        for batch in batches:
            # A thousand texts at a time, as the output is as long as they are.
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                data, offsets = text_bytes(part.column("text"))
                rows = [rearrange(data[a:b].tobytes(), _draws(seed, doc), percent, suffix_first)
                        for doc, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:])]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def original(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
