"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every text becomes a set of hashed shingles, from it a MinHash signature cut
   into bands, and an odd sketch: a bitmap in which each MinHash sample flips one
   bit, so that the number of differing bits of two bitmaps tells how many samples
   two documents do not share.
2. Documents with equal sets are one class, its smallest id stands for it. Only classes
   that meet in a band are candidates.
3. Each candidate goes to the group of the smallest id that it meets. The full sets of a
   group are compared by matrix products, two blocks of bounded size at a time.
4. Candidates that meet in a band but are in different groups and components are
   compared by their sketches; full sets confirm the pairs that these leave.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import LOWER, MIX_A, MIX_B, mix, row_spans, stored, text_bytes
from ledgerlake.operators.components import components

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * MIX_A)


@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingle length and the smallest share, in hundredths."""

    words: int = 5
    percent: int = 80
    # MinHash bands: two documents at 80 % meet in one with a chance of 0.999997.
    bands: int = 24
    rows: int = 4
    # Samples and bits of an odd sketch.
    samples: int = 512
    bits: int = 1024
    # Documents in one block.
    block: int = 512


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of the texts, A-Z read as a-z, and each text's first word."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    first[bounds] = inside[bounds]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edges = np.concatenate([[0], starts, [len(data)]])
    place = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
    powers = np.cumprod(np.full(int(place.max()) + 1, MIX_B))
    terms = np.where(inside, _BYTE[LOWER[data]] * powers[place], 0).astype(np.uint64)
    return mix(np.add.reduceat(terms, starts)), np.searchsorted(starts, offsets)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of ``length`` consecutive words; a shorter text has one
    shingle of all its words, and a text without words has none."""
    if not len(words):
        return words
    n = min(length, len(words))
    h = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        h = mix(h * MIX_A + words[i : i + len(h)])
    return np.unique(h)


def odd_sketch(shingles: np.ndarray, samples: int, bits: int) -> tuple[np.ndarray, int]:
    """Parity bitmap of the smallest shingle in each of ``samples`` hash ranges, and the
    number of ranges that have one."""
    ranges = (shingles >> np.uint64(64 - int(math.log2(samples)))).astype(np.int64)
    smallest = shingles[np.flatnonzero(np.diff(ranges, prepend=-1))]
    flips = np.bincount((mix(smallest) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64), len(smallest)


def differing_samples(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated number of samples that only one of two odd sketches holds."""
    bits = a.shape[-1] * 64
    odd = np.bitwise_count(a ^ b).sum(axis=-1).astype(float)
    return np.log(np.maximum(1 - 2 * odd / bits, 1 / bits)) / math.log(1 - 2 / bits)


def _each_set(batch, near: Similarity):
    """Row number and shingle set of every text of an Arrow batch."""
    data, offsets = text_bytes(batch.column("text"))
    for a, b in row_spans(offsets):
        words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        for i in range(b - a):
            yield a + i, shingle_set(words[first[i] : first[i + 1]], near.words)


def signatures(documents: DataFrame, near: Similarity) -> DataFrame:
    """(doc_id, n_shingles, set_hash, bands) of every document with an id."""
    factors = mix(np.arange(1, near.bands * near.rows + 1, dtype=np.uint64))[:, None] | np.uint64(1)

    def sign(batches):
        for batch in batches:
            sizes, hashes, bands = [], [], []
            for _, s in _each_set(batch, near):
                sizes.append(len(s))
                if not len(s):
                    hashes.append(None)
                    bands.append(None)
                    continue
                hashes.append(np.array([mix(s).sum(), (mix(s * MIX_B) >> np.uint64(1)).sum()]).tobytes())
                low = np.min([(s[k : k + 4096] * factors).min(axis=1) for k in range(0, len(s), 4096)], axis=0)
                key = np.arange(near.bands, dtype=np.uint64)
                for column in low.reshape(near.bands, near.rows).T:
                    key = mix(key * MIX_A + column)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_hash", "bands"])

    rows = documents.select("doc_id", "text").where("doc_id is not null")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_hash binary, bands array<long>")


def _least_likeness(near: Similarity, both):
    """The smallest share of common samples that two sketches of ``both`` samples can show
    at the similarity looked for."""
    # Of the samples, a share p / (2 - p) agrees at similarity p; five standard
    # deviations below it, and a margin for bits flipped twice, rule a pair out.
    share = near.percent / (200 - near.percent)
    return share - 5 * (share * (1 - share) * 2 / both) ** 0.5 - 0.05


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of a single set counts only for that set with itself.
    number = np.cumsum(held > 1) - 1
    repeated = held[codes] > 1
    rows, codes = rows[repeated], number[codes[repeated]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(number[-1]) + 1, columns):
        a, b = np.searchsorted(codes, [start, start + columns])
        holds = np.zeros((len(sets), min(columns, int(number[-1]) + 1 - start)), np.float32)
        holds[rows[a:b], codes[a:b] - start] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def _joined(ids: np.ndarray, sets: list[np.ndarray], near: Similarity) -> list[tuple[int, int]]:
    """Every document that links lead to a smaller one, and the smallest of those; ids ascend."""
    size, common = np.array([len(s) for s in sets]), _common(sets)
    linked = 100 * common >= near.percent * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label, len(ids)).min(axis=1)
        label = label[label]
    return [(int(a), int(b)) for a, b in zip(ids, ids[label]) if a != b]


def near_duplicates(documents: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their shingle sets reach the similarity, and
    component_id is the smallest doc_id that links lead to, the document's own
    included; kept marks that one. Null or blank texts have no shingles and are
    linked with nothing. Rows without a doc_id are left out; a doc_id that repeats
    counts as separate texts of one document.
    """
    signed = stored(signatures(documents, near), "signatures")
    classes = stored(
        signed.where("set_hash is not null").groupBy("set_hash").agg(
            F.min("doc_id").alias("leader"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    bands = classes.select(F.col("leader").alias("doc_id"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = stored(bands.join(shared.drop("n"), "band"), "met")
    members = stored(_candidates(documents, met, near), "members")

    linked = stored(components(_links_by_block(members, near)), "linked")
    across = stored(_links_across(met, members, linked, near), "links")
    if not across.isEmpty():
        linked = stored(components(across.union(linked)), "linked")
    same_set = signed.join(classes.select("set_hash", "leader"), "set_hash", "left")
    own = same_set.select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader"))
    found = own.join(linked.withColumnRenamed("node", "leader"), "leader", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _candidates(documents: DataFrame, met: DataFrame, near: Similarity) -> DataFrame:
    """Shingles and sketch of every document that meets others, its group (the smallest id
    that it meets) and the number of the group's blocks."""
    groups = met.groupBy("doc_id").agg(F.min("first").alias("group"))
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / near.block).alias("blocks"))

    def sets(batches):
        for batch in batches:
            found = [s for _, s in _each_set(batch, near)]
            sketches, sampled = zip(*(odd_sketch(s, near.samples, near.bits) for s in found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "group", "blocks"]).columns,
                 pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                 pa.array([s.view(np.int64) for s in sketches], pa.list_(pa.int64())), pa.array(sampled, pa.int64())],
                ["doc_id", "group", "blocks", "shingles", "sketch", "sampled"])

    texts = documents.select("doc_id", "text").join(groups.join(sizes, "group"), "doc_id").select(
        "doc_id", "text", "group", "blocks")
    return texts.mapInArrow(
        sets, "doc_id long, group long, blocks long, shingles array<long>, sketch array<long>, sampled long")


def _links_by_block(members: DataFrame, near: Similarity) -> DataFrame:
    """Links (a, b) that join what is linked within a group; a task gets two of its blocks."""
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    # The only block of a group is alone, any other meets each of the rest.
    rest = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1))
    dealt = members.select("doc_id", "group", "shingles", F.explode(F.transform(
        rest, lambda k: F.struct(F.least(k, own).alias("low"), F.greatest(k, own).alias("high")))).alias("pair"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        found = _joined(rows["doc_id"].to_numpy(), list(rows["shingles"]), near)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.select("doc_id", "group", "shingles", "pair.low", "pair.high").groupBy(
        "group", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def _links_across(met: DataFrame, members: DataFrame, linked: DataFrame, near: Similarity) -> DataFrame:
    """Links (a, b) between documents that meet in a band but share neither group nor component."""
    known = members.select("doc_id", "group", "sketch", "sampled", F.size("shingles").alias("size")).join(
        linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id")).drop("component")
    rows = met.select("doc_id", "band").join(known, "doc_id")
    # Whatever is apart from a band's most frequent component is compared with all of the band.
    mixed = rows.groupBy("band").agg(
        F.mode("label").alias("usual"), F.min("label").alias("low"), F.max("label").alias("high")
    ).where("low <> high").select("band", "usual")
    rows = stored(rows.join(mixed, "band"), "mixed")
    x, y = rows.where("label <> usual").alias("x"), rows.alias("y")

    odd = reduce(add, [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(near.bits // 64)])
    both = F.col("x.sampled") + F.col("y.sampled")
    apart = F.least(F.log(F.greatest(1 - 2 * odd / near.bits, F.lit(1 / near.bits))) / math.log(1 - 2 / near.bits), both)
    pairs = x.join(
        y, (F.col("x.band") == F.col("y.band")) & (F.col("x.label") != F.col("y.label"))
        & (F.col("x.group") != F.col("y.group"))
        & ((F.col("y.label") == F.col("y.usual")) | (F.col("x.doc_id") < F.col("y.doc_id")))
        & (100 * F.least("x.size", "y.size") >= near.percent * F.greatest("x.size", "y.size"))
        & (both - apart >= _least_likeness(near, both) * (both + apart))
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()

    one, other = (members.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(one, "a").join(other, "b").where(
        100 * common >= near.percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")
