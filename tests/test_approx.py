"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.plans.warehouse import Warehouse


def test_monthly_active_estimates_within_five_percent(spark, data_root):
    source = str(data_root / "sf0.01")
    got = {r.month: r for r in jobs.approx_monthly_active_customers(spark, source).collect()}
    wh = Warehouse(spark, source)
    cal = wh.bronze("dates").select("date_key", "full_date").filter("full_date IS NOT NULL")
    exact = wh.bronze("transactions").join(cal, "date_key").groupBy(
        F.trunc("full_date", "month").alias("month")).agg(
        F.count_distinct("customer_key").alias("c"), F.count_distinct("account_key").alias("a"))
    rows = exact.collect()
    assert len(rows) == len(got) and rows
    for r in rows:
        est = got[r.month]
        assert abs(est.active_customers - r.c) <= 0.05 * r.c
        assert abs(est.active_accounts - r.a) <= 0.05 * r.a


def test_amount_quantiles_within_rank_error(spark, data_root):
    source = str(data_root / "sf0.01")
    got = {r.transaction_type: r for r in jobs.approx_amount_quantiles(spark, source).collect()}
    tx = Warehouse(spark, source).bronze("transactions")
    by_type: dict = {}
    for r in tx.select("transaction_type", "transaction_amount").collect():
        by_type.setdefault(r.transaction_type, [])
        if r.transaction_amount is not None:
            by_type[r.transaction_type].append(float(r.transaction_amount))
    assert set(by_type) == set(got)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].n == n
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            if n == 0:
                assert est is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{t} q={q}: {est} is not an amount of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
