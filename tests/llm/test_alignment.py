"""Alignment of two tokenizers against a walk over single bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from ledgerlake.llm import jobs
from ledgerlake.llm.alignment import TokenizerPair, align

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _byte_by_byte(texts, files):
    """The expected rows: every byte is labelled with its two tokens."""
    pair, found = TokenizerPair.of(*files), []
    for text in texts:
        ids_a, ids_b = pair.first.encode(" " + (text or "")).ids, pair.second.encode(text or "")
        bytes_a = [(i, k) for k, i in enumerate(ids_a) for _ in pair.first_bytes[i]]
        bytes_b = [(i, k) for k, i in enumerate(ids_b) for _ in pair.second_bytes[i]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(pair.second_bytes[i] for i in ids_b) != whole:
            found.append(([], [], [], ""))
            continue
        links = list(dict.fromkeys(zip(bytes_a, bytes_b)))
        groups, at = [([], [])], 0
        for at, (x, y) in enumerate(zip(bytes_a, bytes_b)):
            if at and bytes_a[at - 1] != x and bytes_b[at - 1] != y:
                groups.append(([], []))
            for side, token in zip(groups[-1], (x, y)):
                if token not in side:
                    side.append(token)
        written = ";".join("|".join(",".join(str(i) for i, _ in side) for side in group) for group in groups)
        found.append((ids_a, ids_b, [(x[0], y[0]) for x, y in links], written))
    counts = Counter(p for row in found for p in row[2])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(len(a), len(b), written.count(";") + 1 if written else 0, len(links), sum(counts[p] == highest[p[1]] for p in links),
             sum(counts[p] for p in links), written) for a, b, links, written in found]


@pytest.mark.parametrize("frequent_pairs", [1_000_000, 5])
def test_alignment_equals_byte_walk(spark, data_root, files, frequent_pairs):
    rows = spark.read.parquet(str(data_root / "odd" / "documents.parquet")).select("doc_id", "text").collect()
    texts = [r.text for r in rows][:150] + [
        None, "", " ", "  two  blanks ", "a\nb\tc", "ﬁ ligature", "é é", "<|endoftext|> </s> <s>", "▁x", "日本語 текст 😀",
        "<0x41>", "x y", "aaaaaaa" * 30, "\x00"]
    frame = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, a int")
    got = align(frame, *files, frequent_pairs=frequent_pairs)
    want = Counter((i // 2, *row) for i, row in enumerate(_byte_by_byte(texts, files)))
    assert Counter(tuple(r) for r in got.select("doc_id", *COLUMNS).collect()) == want
    assert any(row[1] == 0 for row in want) and sum(row[1] > 0 for row in want) > 100


def test_no_rows(spark, files):
    assert align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_digests_of_documents(spark, data_root, files):
    folder = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = dict(zip(texts, _byte_by_byte(texts.values(), files)))
    got = jobs.token_alignment(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        *numbers, groups = want[row.doc_id]
        assert list(row)[1:-1] == numbers
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
