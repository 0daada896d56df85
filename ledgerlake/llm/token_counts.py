"""Exact token counts of texts with a two-tier table of pre-token lengths.

A byte-level tokenizer first splits a text into pre-tokens and encodes each on its
own, so a text's count is a sum over pre-tokens. The lengths of frequent ones are
broadcast as a compact table; each Python worker encodes the others once and keeps
them in a bounded cache. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

# How a byte-level tokenizer splits texts.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Entries of the broadcast table, and of the tables that tasks count pre-tokens in: as many
# as they keep, and as many as they fill before they drop rare ones. All three bound memory
# and touch the speed only: what the broadcast table lacks is encoded where it occurs.
FREQUENT = 60_000
TALLIED, COUNTED = 30_000, 400_000
CACHED = 600_000


class TokenCounter(dict):
    """Number of tokens of a text; as a dict, that of each pre-token met so far."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        super().__init__(frequent or {})
        self.path, self.frequent = path, frequent or {}
        self.splits = self.special = None
        if path.endswith(".model"):
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_file=path)
            self._length = lambda text: len(self.library.encode(text, num_threads=1))
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self._length = lambda text: len(self.library.encode(text, add_special_tokens=False))
        with open(path, encoding="utf-8") as file:
            kind = json.load(file)
        first = kind["pre_tokenizer"] or {}
        self.splits = (first.get("type") == "ByteLevel" and first["use_regex"]
                       and not first["add_prefix_space"] and not kind["normalizer"])
        added = [t["content"] for t in kind["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED:
            self.clear()
            self.update(self.frequent)
        self[piece] = n = self._length(piece)
        return n

    def count(self, text: str) -> int:
        if not self.splits:
            return self._length(text)
        if self.special and self.special.search(text):
            # The library cuts a text at special strings and counts each as one token.
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


_COUNTERS: dict[str, TokenCounter] = {}


def _frequent_lengths(documents: DataFrame, tokenizer_file: str) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens of all texts.

    Every task counts in a bounded table and hands on its most frequent entries only, so
    the exchange stays small next to the texts.
    """
    counter = TokenCounter(tokenizer_file)
    if not counter.splits:
        return {}

    def tally(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(PRE_TOKEN.findall(text.as_py() or ""))
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(TALLIED)))
        top = seen.most_common(TALLIED)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    tallies = documents.select("text").mapInArrow(tally, "piece string, n long")
    top = tallies.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT)
    return {piece: counter[piece] for piece in top.select("piece").toArrow()["piece"].to_pylist()}


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens to every row, from its whole text.

    Counts are those of the tokenizer's library without added begin, end or special
    tokens; a null text is empty. Columns of those names are replaced.
    """
    documents = documents.drop("n_bytes", "n_tokens")
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_lengths(documents, tokenizer_file))

    def count(batches):
        counter = _COUNTERS.get(tokenizer_file)
        if counter is None:
            counter = _COUNTERS[tokenizer_file] = TokenCounter(tokenizer_file, frequent.value)
        for batch in batches:
            found = [counter.count(t) if t else 0 for t in (x.as_py() for x in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "n_tokens"])

    sized = documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(count, T.StructType(sized.schema.fields + [T.StructField("n_tokens", T.LongType())]))
