"""Connected components and the customers that they join."""

from __future__ import annotations

import random

import pytest

from ledgerlake.operators.components import components
from ledgerlake.operators.identity import customer_identity_groups


def _least_reachable(edges):
    """Least node of each node's component, by repeated merging."""
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in root}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)],                                  # one long path
    [(5000, i) for i in range(3000)] + [(7001, 7000), (7002, 7001)],  # one node with most links
    [tuple(random.Random(4).sample(range(i, i + 200), 2)) for i in range(0, 2000, 3)],
    [(1, 1), (3, 2), (2, 3)],
    [],
])
def test_components_equal_repeated_merging(spark, edges):
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == _least_reachable([e for e in edges if e[0] != e[1]])


def _brute_force(rows):
    owners = {}
    edges = [(key, key) for key, *_ in rows]
    for key, customer_id, email in rows:
        for kind, value in (("id", customer_id), ("email", email)):
            value = (value or "").strip(" ").lower()
            if value and (kind == "id" or "@" in value):
                edges.append((key, owners.setdefault((kind, value), key)))
    groups = _least_reachable(edges)
    sizes = list(groups.values())
    return {key: (group, sizes.count(group)) for key, group in groups.items()}


def test_identity_groups_of_small_rows(spark):
    # Made up for the test.
    rows = [(5, "A1", "x@a.example"), (3, " a1 ", None), (9, "B", " X@A.EXAMPLE"), (9, "C", "none"), (8, "D", "none"),
            (7, "", "é@a.example"), (6, None, "e@a.example"), (2, "c", ""), (1, "x@a.example", None)]
    # One email that most customers share.
    rows += [(100 + i, f"many-{i}", "office@b.example") for i in range(2500)]
    frame = spark.createDataFrame(rows + rows[:3], "customer_key long, customer_id string, email string")
    got = {r.customer_key: (r.group_key, r.group_size) for r in customer_identity_groups(frame).collect()}
    assert got == _brute_force(rows)
    assert got[2] == (2, 4) and got[7] == (7, 1) and got[1] == (1, 1) and got[101] == (100, 2500)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_groups_of_extracts(spark, data_root, folder):
    frame = spark.read.parquet(str(data_root / folder / "src_customers.parquet"))
    rows = [tuple(r) for r in frame.select("customer_key", "customer_id", "email").collect()]
    got = {r.customer_key: (r.group_key, r.group_size) for r in customer_identity_groups(frame).collect()}
    assert got == _brute_force(rows)
