"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a sequence are first cut into full
sequences; the remainders, longest first, each go to the open sequence with the
least room that still fits, found in a segment tree over the possible amounts of
room. Gaps left at the end are closed with cuts from the emptiest sequences, and
what then remains becomes sequences of smaller powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Tokens packed together; a task holds about one such block.
BLOCK_TOKENS = 1 << 22
CACHED_WORDS = 500_000

_ODD_BLANKS = regex.compile("[\x1c-\x1f]")
# Letters whose small forms are single letters: after others a mark may join the word's last token.
_LETTERS = regex.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Small letters that need no normalisation, and characters beyond Latin-1, whose small
# letters libraries do not agree on.
_SMALL = regex.compile("[a-zß-öø-ÿ]+")
_BEYOND = regex.compile("[^\x00-\xff]")
# Byte-level models write bytes that cannot be printed as characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_PRINTED = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space and ends words.

    Such a tokenizer reads every word on its own, so words met before come from a
    cache. Ids are little-endian 32-bit.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        sample = "One, two\n three"
        self.by_word = self._encode(sample) == b"".join(map(self._encode, sample.split()))
        self.known: dict[str, bytes] = {}
        self.marks = {m: self._encode(m) for m in ",."}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        # "word." is "word" and ".": both parts are tokens of their own.
        split = {w for w in words if w[-1] in ",." and len(w) > 1 and _LETTERS.fullmatch(w, endpos=len(w) - 1)}
        known, read = self.known, self.tokenizer.model.tokenize
        for w in (words - split).union(w[:-1] for w in split):
            if w not in known:
                # The model alone is faster, and enough where there is nothing to normalise.
                if _SMALL.fullmatch(w):
                    printed = w if w.isascii() else w.encode().decode("latin-1").translate(_PRINTED)
                    known[w] = array("I", [t.id for t in read(printed)]).tobytes()
                else:
                    known[w] = self._encode(w)
        known.update((w, known[w[:-1]] + self.marks[w[-1]]) for w in split)

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = {i for i, text in enumerate(texts) if not self.by_word or _ODD_BLANKS.search(text)}
        words = [[] if i in whole else (text if "<|" in text or _BEYOND.search(text) else text.lower()).split()
                 for i, text in enumerate(texts)]
        distinct = set().union(*words)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn(distinct.difference(self.known))
        find = self.known.__getitem__
        return [self._encode(texts[i]) if i in whole else b"".join(map(find, own)) for i, own in enumerate(words)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


class RoomTree:
    """Open sequences by room left; finds the least room that is large enough."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open = defaultdict(list)

    def _add(self, room: int, n: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least ``need``, now closed."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.open[room].pop()


def pack(lengths: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, size) that hold every token once.

    All but at most log2(length) sequences have exactly ``length`` tokens, and those
    have a smaller power of two. ``length`` is a power of two.
    """
    full, rest = [], []
    for doc, n in enumerate(lengths):
        cut = n - n % length
        full += [[(doc, start, length)] for start in range(0, cut, length)]
        if n > cut:
            rest.append((n - cut, doc, cut))
    tree, packed, room = RoomTree(length), [], []
    for size, doc, start in sorted(rest, reverse=True):
        found = tree.take(size)
        if found is None:
            found = length, len(packed)
            packed.append([])
            room.append(length)
        left, sequence = found
        packed[sequence].append((doc, start, size))
        room[sequence] = left - size
        if left > size:
            tree.put(left - size, sequence)
    full += [s for s, r in zip(packed, room) if not r]
    gaps = [(r, s) for s, r in zip(packed, room) if r]
    gaps.sort(key=lambda x: x[0])
    # The emptiest sequences give their pieces to close the others' gaps.
    pool, low, high = [], 0, len(gaps)
    while low < high:
        need, sequence = gaps[low]
        while need:
            if not pool:
                high -= 1
                if high <= low:
                    break
                pool = gaps[high][1]
            doc, start, size = pool.pop()
            if size > need:
                pool.append((doc, start + need, size - need))
                size = need
            sequence.append((doc, start, size))
            need -= size
        if need:
            pool = sequence
            break
        full.append(sequence)
        low += 1
    left = sum(size for _, _, size in pool)
    while left:
        need, sequence = 1 << (left.bit_length() - 1), []
        left -= need
        while need:
            doc, start, size = pool.pop()
            if size > need:
                pool.append((doc, start + need, size - need))
                size = need
            sequence.append((doc, start, size))
            need -= size
        full.append(sequence)
    return full


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: its tokens and its place in a sequence.

    Each text's ids, without special tokens, are followed by ``end_id``; a null text is
    empty. token_ids holds the piece's ids as little-endian 32-bit numbers, start is the
    number of the document's ids before it, offset its place in the sequence. Documents
    are packed in blocks of about ``block_tokens`` as the tasks read them, so nothing is
    shuffled; sequence_id is unique over all tasks.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def emit(ids, tokens, first):
        sequences = pack([len(t) // 4 for t in tokens], length)
        rows = [(ids[d], start, size, len(tokens[d]) // 4, first + k, place, tokens[d][4 * start : 4 * (start + size)])
                for k, pieces in enumerate(sequences)
                for (d, start, size), place in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]).tolist())]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        for k in range(0, len(rows), 5000):
            columns = zip(*rows[k : k + 5000])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
        return len(sequences)

    def run(batches):
        encode, ids, tokens, held = encoder(tokenizer_file), [], [], 0
        following = TaskContext.get().partitionId() << 40
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                new = [t + end for t in encode([t or "" for t in part.column("text").to_pylist()])]
                ids += part.column("doc_id").to_pylist()
                tokens += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    following += yield from emit(ids, tokens, following)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from emit(ids, tokens, following)

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
