"""Texts rearranged for fill-in-the-middle training."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs
from ledgerlake.llm.infilling import LEAST, MOST, Lines, chunks, fill_in_middle, original


def _plainly(doc_id, text, seed=7, percent=100, suffix_first=50):
    """Lines, form, sizes and output by splitting the text."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    before, middle, after = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(lines), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_plain_splitting(spark, data_root, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(str(data_root / folder / "documents.parquet")).collect()}
    got = jobs.infilled_documents(spark, str(data_root / folder)).collect()
    assert len(got) == len(texts)
    for row in got:
        *sizes, output = _plainly(row.doc_id, texts[row.doc_id])
        assert list(row)[1:5] == sizes
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_odd_texts_come_back(spark):
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "a", "a\n", "é\nü", "<P>x\ny", "<\n<P\n<S\nM>\n>", "x" * 300_000 + "\n" + "y" * 50_000,
             "\n" * 100_000, "a\r\nb\x0bc d\n"]
    texts += ["".join(rng.choices(["\n", "ab", "é", "<", ">", "P", "😀"], k=rng.randrange(400))) for _ in range(200)]
    rows = spark.createDataFrame([(i % 150, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    got = fill_in_middle(rows.coalesce(1), seed=3, percent=80, suffix_first=30)
    back = got.withColumn("back", original(F.col("output"), F.col("form"))).collect()
    assert len(back) == len(texts)
    for k, row in enumerate(back):
        assert tuple(row)[1:6] == _plainly(k % 150, texts[k] or "", 3, 80, 30)
        assert row.back == (texts[k] or "")
    empty = fill_in_middle(spark.createDataFrame([], rows.schema))
    assert empty.count() == 0
    assert fill_in_middle(spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")).first().n_lines == 2


def test_shared_passages_share_chunks():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 256, 60_000, np.uint8)

    def parts(*pieces):
        data = np.concatenate(pieces)
        ends = [0, *chunks(data)]
        sizes = np.diff(ends)
        assert ends[-1] == len(data) and sizes[:-1].min() >= LEAST and sizes.max() <= MOST
        return {data[a:b].tobytes() for a, b in zip(ends, ends[1:])}

    first, second = parts(rng.integers(0, 256, 777, np.uint8), passage), parts(passage, passage[:5])
    assert len(first & second) >= 0.8 * len(second)
    assert Lines(b"").count == 0 and Lines(b"a\nb").end(2) == (3, 3)
