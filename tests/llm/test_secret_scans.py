"""Secrets in texts; all credentials here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from ledgerlake.llm import jobs
from ledgerlake.llm.secret_scans import find_secrets, fit, labelled_samples

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _by_patterns(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [x[2] for x in sorted(found)]


@pytest.fixture(scope="module")
def ratio(spark, data_root):
    return fit(labelled_samples(spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_equal_plain_search(spark, data_root, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(str(data_root / folder / "documents.parquet")).collect()}
    got = jobs.secrets_found(spark, str(data_root / folder)).collect()
    assert len(got) == len(texts)
    for row in got:
        want = _by_patterns(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == want
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))


def test_random_strings_are_told_from_ordinary_ones(spark, ratio):
    def key(i):
        return base64.b64encode(hashlib.sha256(str(i).encode()).digest())[:32].decode()

    random = [f"the é {key(i)} and" for i in range(300)]
    ordinary = ["internationalisation of the configuration/documentation-directory", "=" * 40, "1111111111111111111111",
                "theconstitutionandtheinternationalrelations", "customer_relationship_history_table"] * 20
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(random + ordinary)], "doc_id long, text string, spans int")
    got = [r.spans for r in find_secrets(rows, ratio).orderBy("doc_id").collect()]
    assert all([tuple(s) for s in spans] == [("random", 6, 38)] for spans in got[:300])
    assert not any(got[300:])


def test_odd_rows(spark, ratio):
    schema = "doc_id long, text string"
    assert find_secrets(spark.createDataFrame([], schema), ratio).count() == 0
    texts = [None, "", "Token: 'short'", "ſecret=abcdefghij", "é api_key=token=12345678", "token=api_key:abcdefghij",
             "AKIA" + "A" * 11, "AKIA" + "A" * 12, "x " * 2_000_000 + "PASSWD = letmein-1"]
    rows = spark.createDataFrame([(7, t) for t in texts], schema).coalesce(1)
    got = [[f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "random"] for r in find_secrets(rows, ratio).collect()]
    assert got == [_by_patterns(t or "") for t in texts]
    assert got[-1] == ["assign:4000000:4000018"]
