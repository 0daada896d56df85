"""How the tokens of two tokenizers cover the same texts.

Bytes at which tokens of both end cut a text into groups; within a group every token of
one is linked to those of the other that it shares bytes with. Most groups are one token
each with equal bytes: these are counted in one number per id of the first vocabulary.
Only the pairs of the other groups are counted by pair and shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.common import row_spans, stored, text_bytes

# Pairs with the highest counts that are looked up in a broadcast table of 16 bytes each;
# the counts of rarer ones are joined.
FREQUENT_PAIRS = 1_000_000
# Different pairs that a task holds before it hands them on.
HELD_PAIRS = 1_000_000
# What a worker keeps of the words it has read.
CACHED_BYTES = 64 << 20

_WORD = re.compile(r"\s*\S+|\s+")
# How a byte-level tokenizer splits texts before it merges bytes.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_level() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte."""
    hidden = [*range(33), *range(127, 161), 173]
    return {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (first) and a sentencepiece model (second), loaded once a worker."""

    _loaded: dict[tuple[str, str], TokenizerPair] = {}

    @classmethod
    def of(cls, first: str, second: str) -> TokenizerPair:
        if (first, second) not in cls._loaded:
            cls._loaded[first, second] = cls(first, second)
        return cls._loaded[first, second]

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        byte = _byte_level()
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(byte[c] for c in token)
        self.fast = self._same_by_ranks(first)
        self.second_bytes, same = [], {}
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            single = self.second.is_byte(i)
            self.second_bytes.append(bytes([int(piece[3:5], 16)]) if single else piece.replace("▁", " ").encode())
            if not (single or self.second.is_control(i) or self.second.is_unknown(i)):
                same[self.second_bytes[i]] = i
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        # For each id of the first vocabulary that of the second with the same bytes, or -1.
        self.same = np.array([same.get(b, -1) for b in self.first_bytes])
        # No token of either reaches from a word into the blanks after it, so words met
        # before come from a cache. Texts with a blank that longer pieces hold are read whole.
        pieces = [piece.decode() for piece in same if len(piece) > 1]
        blanks = {c for piece in pieces for c in piece if c.isspace()} - {" "}
        self.joins = re.compile(f"[\x1c-\x1f{re.escape(''.join(blanks))}]")
        sample = " ﬁ  é\n x "
        self.by_word = (self.second.normalize(sample) == ("▁" + sample.replace(" ", "▁"))
                        and not any(re.search("[^ ] ", piece) for piece in pieces))
        self._forget()

    def _same_by_ranks(self, file: str) -> tiktoken.Encoding | None:
        """A faster reader of the first vocabulary, if its merges are numbered in their order."""
        with open(file, encoding="utf-8") as text:
            kind = json.load(text)
        vocabulary, first = kind["model"]["vocab"], kind["pre_tokenizer"] or {}
        merges = [m if isinstance(m, str) else " ".join(m) for m in kind["model"]["merges"]]
        if (kind["normalizer"] or first.get("type") != "ByteLevel" or not first["use_regex"] or first["add_prefix_space"]
                or any(vocabulary[m.replace(" ", "")] != 256 + i for i, m in enumerate(merges))):
            return None
        ranks = {self.first_bytes[i]: i for i in range(256 + len(merges))}
        return tiktoken.Encoding("first", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def _learn(self, texts: list[str]) -> None:
        """Keep both packed ids of texts, and which of them do not give back the text's bytes."""
        if self.fast:
            first = map(self.fast.encode_ordinary, texts)
        else:
            first = (e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False))
        # The second adds a space, but not to nothing. Before another blank it is a token of its own.
        second = self.second.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        read = self.second_bytes.__getitem__
        for text, a, b in zip(texts, first, second):
            if text[0] != " ":
                b = b[1:]
            elif text == " ":
                b = [self.second.piece_to_id("▁")]
            self.in_first[text] = array("I", a).tobytes()
            self.in_second[text] = array("I", b).tobytes()
            if b"".join(map(read, b)) != text.encode():
                self.altered.add(text)
            self.size += len(text) + 8 * len(b) + 250

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of both for every text; none where the second does not give back the text's bytes."""
        if self.size > CACHED_BYTES:
            self._forget()
        spaced = [" " + (t or "") for t in texts]
        words = [_WORD.findall(t) if self.by_word and not self.joins.search(t) else [t] for t in spaced]
        self._learn(list(set().union(*words).difference(self.in_first)))
        fits = [len(t) > 1 and self.altered.isdisjoint(own) for t, own in zip(spaced, words)]
        return tuple([b"".join(map(ids.__getitem__, own)) if fit else b"" for own, fit in zip(words, fits)]
                     for ids in (self.in_first, self.in_second))

    def _forget(self) -> None:
        self.in_first: dict[str, bytes] = {}
        self.in_second: dict[str, bytes] = {}
        self.altered: set[str] = set()
        self.size = 0


@dataclass
class Links:
    """The links of several texts in order: ids, and the places of their tokens in both lists.

    ``closes`` marks the last link of a group; ``direct`` the only one of a group whose
    tokens are the same bytes by ``TokenizerPair.same``.
    """

    a: np.ndarray
    b: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    closes: np.ndarray
    direct: np.ndarray


def link(pair: TokenizerPair, a: np.ndarray, b: np.ndarray) -> Links:
    """Links of texts whose ids follow each other in ``a`` and ``b``.

    Both lists cover the same bytes, so that groups never reach into the next text. The
    bytes between two neighbouring token ends of either list belong to one link.
    """
    end_a, end_b = np.cumsum(pair.first_sizes[a]), np.cumsum(pair.second_sizes[b])
    ends = np.zeros(end_a[-1] + 1 if len(a) else 0, np.int8)
    ends[end_a] = 1
    ends[end_b] += 2
    ends = ends[ends > 0]
    of_a, of_b, closes = ends & 1, ends >> 1, ends == 3
    at_a, at_b = np.cumsum(of_a, dtype=np.int64) - of_a, np.cumsum(of_b, dtype=np.int64) - of_b
    alone = closes & np.concatenate([[True], closes])[:-1]
    a, b = a[at_a], b[at_b]
    return Links(a, b, at_a, at_b, closes, alone & (pair.same[a] == b))


def _blocks(batches):
    """(rows, a, offsets of a, b, offsets of b) for a few texts at a time."""
    for batch in batches:
        packed = [text_bytes(batch.column(c)) for c in ("a", "b")]
        for start, end in row_spans(packed[0][1], 1 << 19):
            block = [batch.slice(start, end - start)]
            for data, offsets in packed:
                own = offsets[start : end + 1]
                block += [np.frombuffer(data[own[0] : own[-1]].tobytes(), "<u4").astype(np.int64), (own - own[0]) // 4]
            yield tuple(block)


def encode_documents(documents: DataFrame, first: str, second: str) -> DataFrame:
    """(row, doc_id, a, b): each row's ids of both tokenizers as packed 32-bit numbers.

    ``row`` is a number of its own for every row, as ids may be repeated.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        pair, row = TokenizerPair.of(first, second), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, end in row_spans(text_bytes(batch.column("text"))[1]):
                part = batch.slice(start, end - start)
                a, b = pair.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(part)), pa.int64()), part.column("doc_id"), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                    ["row", "doc_id", "a", "b"])
                row += len(part)

    return documents.select("doc_id", "text").mapInArrow(run, f"row long, doc_id {id_type}, a binary, b binary")


def pair_counts(encoded: DataFrame, first: str, second: str) -> DataFrame:
    """(a, b, n, direct): how many links of all texts hold each pair of ids.

    ``direct`` marks pairs of equal bytes; there are at most as many as the first
    vocabulary has ids.
    """

    def run(batches):
        pair = TokenizerPair.of(first, second)
        width = len(pair.second_bytes)
        direct = np.zeros(len(pair.first_bytes), np.int64)
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def merged():
            every, place = np.unique(np.concatenate(keys), return_inverse=True)
            return [every], [np.bincount(place, np.concatenate(counts), len(every)).astype(np.int64)]

        def rows(a, b, n, same):
            for k in range(0, len(a), 100_000):
                part = slice(k, k + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[part], pa.int32()), pa.array(b[part], pa.int32()), pa.array(n[part], pa.int64()),
                     pa.array(np.full(len(a[part]), same))], ["a", "b", "n", "direct"])

        for _, a, _, b, _ in _blocks(batches):
            links = link(pair, a, b)
            direct += np.bincount(links.a[links.direct], minlength=len(direct))
            found = np.unique(links.a[~links.direct] * width + links.b[~links.direct], return_counts=True)
            keys.append(found[0])
            counts.append(found[1])
            if sum(map(len, keys)) > HELD_PAIRS:
                keys, counts = merged()
                if len(keys[0]) > HELD_PAIRS // 2:
                    yield from rows(keys[0] // width, keys[0] % width, counts[0], False)
                    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        keys, counts = merged()
        yield from rows(keys[0] // width, keys[0] % width, counts[0], False)
        met = np.flatnonzero(direct)
        yield from rows(met, pair.same[met], direct[met], True)

    counted = encoded.select("a", "b").mapInArrow(run, "a int, b int, n long, direct boolean")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("direct").alias("direct"))


@dataclass
class Frequent:
    """Counts of pairs of equal bytes by first id, those of other frequent pairs by ascending
    key, and the highest count of each second id."""

    direct: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def score(self, links: Links) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every link's count, whether it is its second id's highest, and whether it is known."""
        count, known = self.direct[links.a], links.direct.copy()
        other = np.flatnonzero(~known)
        key = links.a[other] * len(self.highest) + links.b[other]
        place = np.searchsorted(self.keys, key)
        known[other] = found = self.keys[place] == key
        count[other] = np.where(found, self.counts[place], 0)
        return count, known & (count == self.highest[links.b]), known


def _frequent(counts: DataFrame, pair: TokenizerPair, limit: int) -> Frequent:
    """Read the tables that every task needs; their size is bounded by ``limit`` and the vocabularies."""
    width = len(pair.second_bytes)
    highest, direct = np.zeros(width, np.int64), np.zeros(len(pair.first_bytes), np.int64)
    best = counts.groupBy("b").agg(F.max("n").alias("n")).toArrow()
    highest[best["b"].to_numpy()] = best["n"].to_numpy()
    same = counts.where("direct").select("a", "b", "n")
    top = same.union(counts.where("NOT direct").orderBy(F.desc("n"), "a", "b").limit(limit).select("a", "b", "n")).toArrow()
    a, b, n = (top[c].to_numpy() for c in ("a", "b", "n"))
    equal = pair.same[a] == b
    direct[a[equal]] = n[equal]
    keys = a.astype(np.int64) * width + b
    order = np.argsort(keys)
    return Frequent(direct, np.append(keys[order], np.iinfo(np.int64).max), np.append(n[order], 0), highest)


def _in_groups(links: Links, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All ids group by group, the first list's before the second's: three times the id,
    plus what follows it (0: its own list goes on, 1: the second list, 2: the next group)."""
    group = np.concatenate([[0], np.cumsum(links.closes)])[:-1]
    last_a, last_b = links.at_a[links.closes], links.at_b[links.closes]
    group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    group_a[links.at_a], group_b[links.at_b] = group, group
    place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
    place_b = np.arange(len(b)) + (last_a + 1)[group_b]
    ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    ends_a[last_a], ends_b[last_b] = True, True
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[place_a] = a * 3 + ends_a
    codes[place_b] = b * 3 + 2 * ends_b
    return codes


class _Written(dict):
    """An id and the sign that follows it, by the codes of ``_in_groups``."""

    def __missing__(self, code: int) -> str:
        self[code] = text = f"{code // 3}{',|;'[code % 3]}"
        return text


def align(documents: DataFrame, first: str, second: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every row.

    ``first`` is the file of a byte-level tokenizer, which reads a space and the text, as
    ``second``, a sentencepiece model, adds that space itself. Returns doc_id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair is the most frequent of all with
    its second id, ties included), count_sum (links of all texts that hold the same pair,
    added up over the links) and groups (ids as ``a1,a2|b1;a3|b2,b3``). Rows with a null or
    empty text, or one that a tokenizer alters, have no tokens: zeros and an empty string.
    Repeated ids are rows of their own; other columns are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    encoded = stored(encode_documents(documents, first, second), "encoded")
    counts = stored(pair_counts(encoded, first, second), "pair_counts")
    table = documents.sparkSession.sparkContext.broadcast(
        _frequent(counts, TokenizerPair.of(first, second), frequent_pairs))

    def rare(batches):
        pair = TokenizerPair.of(first, second)
        for rows, a, offsets, b, _ in _blocks(batches):
            links = link(pair, a, b)
            missing = np.flatnonzero(~table.value.score(links)[2])
            row = rows.column("row").to_numpy()[np.searchsorted(offsets, links.at_a[missing], side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int64()), pa.array(links.a[missing], pa.int32()), pa.array(links.b[missing], pa.int32())],
                ["row", "a", "b"])

    # Rare pairs are in few links each, so no task of this join gets many rows of one pair.
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    known = counts.select("a", "b", "n").join(highest, "b")
    rest = encoded.select("row", "a", "b").mapInArrow(rare, "row long, a int, b int").join(known, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("rare_sum"), F.count_if(F.col("n") == F.col("highest")).alias("rare_best"))
    # Stored, so that its size is known and the ids need no exchange while it is small.
    rest = stored(rest, "rare_pairs")

    def score(batches):
        pair, written = TokenizerPair.of(first, second), _Written()
        for rows, a, a_offsets, b, b_offsets in _blocks(batches):
            links = link(pair, a, b)
            count, best, _ = table.value.score(links)
            cuts = np.searchsorted(links.at_a, a_offsets)

            def per_row(values):
                return np.diff(np.concatenate([[0], np.cumsum(values)])[cuts])

            texts = [written[c] for c in _in_groups(links, a, b).tolist()]
            both = (a_offsets + b_offsets).tolist()
            groups = ["".join(texts[s:e])[:-1] for s, e in zip(both, both[1:])]
            more = [rows.column(c).fill_null(0).to_numpy() for c in ("rare_best", "rare_sum")]
            numbers = [np.diff(a_offsets), np.diff(b_offsets), per_row(links.closes), np.diff(cuts),
                       per_row(best) + more[0], per_row(count) + more[1]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *[pa.array(n, pa.int64()) for n in numbers], pa.array(groups, pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return encoded.join(rest, "row", "left").mapInArrow(
        score, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
