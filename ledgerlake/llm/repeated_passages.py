"""Removal of passages that an earlier document already has.

Every byte covered by a string of ``length`` bytes that also starts in a document
with a smaller id goes. Equal strings are found by a suffix sort that never has to
see the whole corpus at once:

1. Each string of ``length`` bytes has a key, the smallest hash of the short grams
   inside it. Neighbouring strings mostly share it, so a text is a row of *runs*
   with one key each. Equal strings have equal keys wherever they stand.
2. Keys found in one document only are dropped: four bytes a run are exchanged.
3. Runs with the remaining keys are dealt out by key. Equal runs are settled by
   comparing ids; the others are sorted as suffixes by bucket-pointer refinement,
   which tells for every string the smallest document that has it.
4. Where a widespread passage begins and ends, runs of all its documents have one key
   but differ. Runs of such crowded keys are dealt out as single strings, by 64-bit
   hashes, and of those that documents read together share only the smallest
   document's: a task gets no more of a string than there are such portions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import MIX_A, MIX_B, mix, row_spans, stored, text_bytes

GRAM = 16
# Runs are sorted in portions of about this many bytes; a key is never cut in two.
SORTED_BYTES = 1 << 20
# A key with more runs than this, which fill a portion at 84 bytes each, is crowded.
CROWD = SORTED_BYTES // 84
# The exchange has a group for about this many bytes of text, or more groups than that.
GROUP_BYTES = 32 << 20
# Strings of crowded keys are compared in portions of about this many before the exchange.
STRINGS = 1 << 20
# Keys are exchanged by their lower halves, whose last bit tells whether they are crowded.
_KEY_BITS = np.uint32(0xFFFFFFFE)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * MIX_B)


def _gram_hashes(data: np.ndarray, length: int = GRAM) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on, built from halves."""
    h, size = _BYTE[data], 1
    while size < length:
        step = min(size, length - size)
        h = h[:-step] * MIX_A + (h[step:] ^ (h[step:] >> np.uint64(29)))
        size += step
    return h ^ (h >> np.uint64(32))


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, last): consecutive strings of ``length`` bytes with one key, by the
    positions of the first and the last of them."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    least, size, width = _gram_hashes(data), 1, length - GRAM + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], len(least)) - 1


def suffix_classes(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Bucket of every suffix, equal for two suffixes exactly if they share their first
    ``length`` bytes; ``room`` is how many bytes of its run a suffix has.

    Bucket-pointer refinement: suffixes start in buckets of eight bytes. A bucket is
    split by the buckets that its suffixes point to further on, and as those have
    been split before, the sorted depth doubles; suffixes alone in their bucket rest.
    """
    n, depth = len(data), 8
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(n, "<u8", padded, strides=(1,)).copy()
    values, bucket = np.unique(words, return_inverse=True)
    bucket, fresh = bucket.astype(np.int64), len(values)
    active = np.flatnonzero(room >= depth)
    while depth < length:
        step = min(depth, length - depth)
        crowd = np.bincount(bucket[active], minlength=fresh)
        active = active[crowd[bucket[active]] > 1]
        ready = active[room[active] >= depth + step]
        order, split = np.unique(bucket[ready] * (5 * n + 1) + bucket[ready + step], return_inverse=True)
        bucket[ready] = fresh + split
        fresh += len(order)
        depth += step
        active = ready
    return bucket


def _earlier(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a row's group has a row of a smaller document."""
    order = np.lexsort((docs, groups))
    g, d = groups[order], docs[order]
    start = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1]])) if len(g) else np.zeros(0, int)
    least = np.repeat(d[start], np.diff(np.append(start, len(g))))
    out = np.zeros(len(g), bool)
    out[order] = d > least
    return out


def _take(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``data`` one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _joined(owner: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, start, end): ranges that strings of ``length`` bytes cover, neighbours in one."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (owner[1:] != owner[:-1])
    last = np.append(new[1:], True)[: len(new)]
    return owner[new], starts[new], starts[last] + length


def _shared_in_runs(data, at, sizes, docs, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run, start, end): what strings of runs cover that a run of a smaller document has."""
    text, ends = _take(data, at, sizes), np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(text))
    starts = np.flatnonzero(room >= length)
    run = np.repeat(np.arange(len(sizes)), sizes)[starts]
    hit = _earlier(suffix_classes(text, room, length)[starts], docs[run])
    run, start, end = _joined(run[hit], starts[hit], length)
    shift = (ends - sizes)[run]
    return run, start - shift, end - shift


def _blobs(*arrays) -> list[bytes]:
    """Arrays packed for the exchange, in half the space that its own compression needs."""
    squeeze = zstandard.ZstdCompressor(level=1)
    return [squeeze.compress(a.tobytes()) for a in arrays]


def _read(table: pa.Table, name: str, kind) -> np.ndarray:
    expand = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(map(expand.decompress, table.column(name).to_pylist())), kind)


@F.pandas_udf(T.BinaryType())
def _packed(text: pd.Series) -> pd.Series:
    """Compressed texts, as whole texts are most of what the joins exchange."""
    squeeze = zstandard.ZstdCompressor()
    return text.map(lambda t: None if t is None else squeeze.compress(t.encode()))


def _unpacked(column: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor()
    return pa.array([None if t is None else expand.decompress(t) for t in column.to_pylist()], pa.binary())


def _by_part(part: np.ndarray):
    """(part, its rows) for every part that has rows."""
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return [(int(part[rows[0]]), rows) for rows in np.split(order, cuts) if len(rows)]


def _for_documents(docs: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """Values of documents, packed into one row for each part of the documents."""
    rows = [[p, *_blobs(docs[own], values[own])] for p, own in _by_part(mix(docs.astype(np.uint64)) % np.uint64(parts))]
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["part", "docs", "data"])


def _by_document(rows: DataFrame, name: str, kind, width: int = 1) -> DataFrame:
    """(doc_id, ``name``): all values of each document in one array, from packed rows."""

    def gather(table: pa.Table) -> pa.Table:
        docs, values = _read(table, "docs", np.int64), _read(table, "data", kind).reshape(-1, width)
        order = np.argsort(docs, kind="stable")
        docs, values = docs[order], values[order]
        cut = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
        return pa.table({"doc_id": docs[cut], name: pa.array([v.tobytes() for v in np.split(values, cut[1:])], pa.binary())})

    return rows.groupBy("part").applyInArrow(gather, f"doc_id long, {name} binary")


def _shared_keys(documents: DataFrame, length: int, parts: int, crowd: int) -> DataFrame:
    """(doc_id, shared): the lower halves of a document's keys that others have too, with
    the last bit set if the key is crowded."""

    def ask(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, keys, owner = batch.column("doc_id").to_numpy(zero_copy_only=False), [], []
            for i in range(len(ids)):
                key, first, last = runs(data[offsets[i] : offsets[i + 1]], length)
                # Monotonous text makes long runs, which count by their length.
                key = np.repeat(key, 1 + (last - first) // length)
                keys.append(key)
                owner.append(np.full(len(key), ids[i], np.int64))
            keys, owner = np.concatenate(keys), np.concatenate(owner)
            for p, rows in _by_part((keys >> np.uint64(32)) % np.uint64(parts)):
                docs, counts = np.unique(owner[rows], return_counts=True)
                rows = rows[np.argsort(owner[rows], kind="stable")]
                yield pa.RecordBatch.from_pylist([dict(zip(("part", "docs", "counts", "keys"), [int(p), *_blobs(
                    docs, counts.astype(np.uint32), keys[rows].astype(np.uint32) & _KEY_BITS)]))], schema=asked)

    def answer(table: pa.Table) -> pa.Table:
        keys = _read(table, "keys", np.uint32)
        docs = np.repeat(_read(table, "docs", np.int64), _read(table, "counts", np.uint32))
        order = np.argsort(keys)
        k, d = keys[order], docs[order]
        start = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
        size = np.diff(np.append(start, len(k)))
        many = np.minimum.reduceat(d, start) < np.maximum.reduceat(d, start)
        crowded = np.zeros(len(keys), np.uint32)
        crowded[order] = np.repeat(size > crowd, size)
        rows = np.sort(order[np.repeat(many, size)])
        return _for_documents(docs[rows], keys[rows] | crowded[rows], parts)

    asked = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())])
    rows = documents.mapInArrow(ask, "part int, docs binary, counts binary, keys binary")
    answers = rows.groupBy("part").applyInArrow(answer, "part int, docs binary, data binary")
    return _by_document(answers, "shared", np.uint32)


def _repeated_spans(documents: DataFrame, length: int, parts: int) -> DataFrame:
    """(doc_id, spans): byte ranges, as pairs of 64-bit numbers, that earlier documents have.

    ``documents`` hold packed texts and the keys that they share.
    """
    groups = 4 * parts  # small enough for sorting in memory
    nothing = np.zeros(0, np.uint8)

    def packed(part, key, docs, first, sizes, data):
        row = [int(part), *_blobs(key, docs, first, sizes.astype(np.int32), data)]
        return pa.RecordBatch.from_pylist([dict(zip(dealt.names, row))], schema=dealt)

    def deal_strings(strings):
        """Strings of crowded keys: those that a smaller document here has are settled."""
        key, docs, first = map(np.concatenate, zip(*strings))
        hit = _earlier(key, docs)
        if hit.any():
            owner, start, end = _joined(docs[hit], first[hit], length)
            yield packed(2 * groups + int(key[0] % np.uint64(groups)), nothing, owner, start, end - start, nothing)
        key, docs, first = key[~hit], docs[~hit], first[~hit]
        for p, rows in _by_part(key % np.uint64(groups)):
            yield packed(groups + p, key[rows], docs[rows], first[rows], np.full(len(rows), length), nothing)

    def deal(batches):
        strings, n_strings = [], 0
        for batch in batches:
            data, offsets = text_bytes(_unpacked(batch.column("text")))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = []
            for i, shared in enumerate(batch.column("shared").to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                key, first, last = runs(text, length)
                half, shared = key.astype(np.uint32) & _KEY_BITS, np.frombuffer(shared, np.uint32)
                some, crowded = np.isin(half, shared & _KEY_BITS), shared[shared & 1 > 0]
                if len(crowded):
                    single = np.isin(half, crowded & _KEY_BITS)
                    # If two keys have one half, it is open which is crowded: both ways then.
                    if len(np.unique(half[single])) == len(np.unique(key[single])):
                        some &= ~single
                    starts = _take(np.arange(len(text)), first[single], (last - first + 1)[single])
                    strings.append((_gram_hashes(text, length)[starts], np.full(len(starts), ids[i]), starts))
                    n_strings += len(starts)
                    if n_strings > STRINGS:
                        yield from deal_strings(strings)
                        strings, n_strings = [], 0
                found.append((key[some], np.full(some.sum(), ids[i]), first[some],
                              last[some] - first[some] + length, first[some] + offsets[i]))
            key, docs, first, sizes, at = map(np.concatenate, zip(*found))
            for p, rows in _by_part(key % np.uint64(groups)):
                yield packed(p, key[rows], docs[rows], first[rows], sizes[rows], _take(data, at[rows], sizes[rows]))
        if strings:
            yield from deal_strings(strings)

    def settle(table: pa.Table) -> pa.Table:
        key, docs = _read(table, "key", np.uint64), _read(table, "docs", np.int64)
        first, sizes = _read(table, "first", np.int64), _read(table, "sizes", np.int32).astype(np.int64)
        data = _read(table, "bytes", np.uint8)
        if not len(data):  # single strings, or settled ranges, which have no key
            hit = _earlier(key, docs) if len(key) else np.ones(len(docs), bool)
            return _for_documents(docs[hit], np.stack([first, first + sizes], axis=1)[hit], parts)
        ends = np.append(0, np.cumsum(sizes))
        at = ends[:-1]
        # Equal runs: all but the smallest document's are repeated from end to end.
        powers = np.cumprod(np.full(int(sizes.max()), MIX_B))
        same = np.zeros(len(key), np.uint64)
        for a, b in row_spans(ends, SORTED_BYTES):
            own = at[a:b] - at[a]
            place = np.arange(ends[b] - ends[a]) - np.repeat(own, sizes[a:b])
            same[a:b] = mix(np.add.reduceat(_BYTE[data[ends[a] : ends[b]]] * powers[place], own) + key[a:b])
        whole = _earlier(same, docs)
        spans = [np.stack([docs[whole], first[whole], first[whole] + sizes[whole]])]
        # Runs that differ but share their key may still have strings in common. Each is
        # looked at once; what is found holds for its twins in the same document.
        others = np.flatnonzero(~whole)
        _, once, twin, n_twins = np.unique(same[others], return_index=True, return_inverse=True, return_counts=True)
        twins, first_twin = others[np.argsort(twin, kind="stable")], np.cumsum(n_twins) - n_twins
        rest = others[once]
        _, group, crowd = np.unique(key[rest], return_inverse=True, return_counts=True)
        # Keys are independent of each other, so a few at a time are sorted.
        by_key = np.argsort(group, kind="stable")
        by_key = by_key[crowd[group[by_key]] > 1]
        key_ends = np.append(0, np.cumsum(crowd[crowd > 1]))
        for a, b in row_spans(np.append(0, np.cumsum(sizes[rest[by_key]]))[key_ends], SORTED_BYTES):
            own = by_key[key_ends[a] : key_ends[b]]
            run, start, end = _shared_in_runs(data, at[rest[own]], sizes[rest[own]], docs[rest[own]], length)
            copies = n_twins[own[run]]
            rows = _take(twins, first_twin[own[run]], copies)
            spans.append(np.stack([docs[rows], first[rows] + np.repeat(start, copies), first[rows] + np.repeat(end, copies)]))
        doc, start, end = np.concatenate(spans, axis=1)
        return _for_documents(doc, np.stack([start, end], axis=1), parts)

    dealt = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("key", "docs", "first", "sizes", "bytes")])
    rows = documents.mapInArrow(deal, "part int, key binary, docs binary, first binary, sizes binary, bytes binary")
    found = rows.groupBy("part").applyInArrow(settle, "part int, docs binary, data binary")
    return _by_document(found, "spans", np.int64, 2)


def remove_repeated(
    documents: DataFrame, length: int = 50, whole_characters: bool = False, crowd: int = CROWD
) -> DataFrame:
    """Add kept (the remaining bytes), n_bytes, n_removed and n_spans to every row.

    A byte is removed if it lies in a string of ``length`` bytes (24 at least) that
    also starts in a document with a smaller doc_id; n_spans counts the maximal
    removed ranges. Texts are judged as given, not as left by other removals. A null
    text is empty, and rows without a doc_id keep their text whole. Cuts may fall
    inside a character of several bytes; with ``whole_characters`` kept then lacks the
    rest of that character too, and is valid text. Runs of a key that has more than
    ``crowd`` of them are compared string by string; the result is the same.
    """
    if length < GRAM + 8:
        raise ValueError(f"strings must have {GRAM + 8} bytes at least")
    spark = documents.sparkSession
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    documents = documents.drop(*added)
    names = documents.columns
    cuts = "spans"
    while cuts in map(str.lower, names):
        cuts += "_"
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    # A group is held in memory, so their number grows with the texts.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    shared = _shared_keys(texts, length, parts, crowd)
    spans = stored(_repeated_spans(
        texts.withColumn("text", _packed("text")).join(shared, "doc_id"), length, parts), "repeated")

    def cut(batches):
        for batch in batches:
            texts = _unpacked(batch.column("text"))
            data, offsets = text_bytes(texts)
            given = [texts.cast(pa.string()) if name == "text" else batch.column(name) for name in names]
            kept, removed, count = [], [], []
            for i, found in enumerate(batch.column(cuts).to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                if found:
                    start, end = np.frombuffer(found, np.int64).reshape(-1, 2).T
                    depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)
                    inside = np.cumsum(depth[:-1]) > 0
                    removed.append(int(inside.sum()))
                    count.append(int(inside[0]) + int((inside[1:] & ~inside[:-1]).sum()))
                    text = text[~inside]
                else:
                    removed.append(0)
                    count.append(0)
                text = text.tobytes()
                kept.append(text.decode("utf-8", "ignore").encode() if found and whole_characters else text)
            yield pa.RecordBatch.from_arrays(
                [*given, pa.array(kept, pa.binary()),
                 pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                [*names, *added])

    kinds = (T.BinaryType(), T.LongType(), T.LongType(), T.LongType())
    schema = T.StructType(documents.schema.fields + list(map(T.StructField, added, kinds)))
    return documents.withColumn("text", _packed("text")).join(
        spans.withColumnRenamed("spans", cuts), "doc_id", "left").mapInArrow(cut, schema)
