"""Operators on small hand-built rows: thresholds, NULL paths, boundaries and the
equivalences the scale rewrites rely on."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import expressions as E
from ledgerlake.operators import history as H
from ledgerlake.operators import quality as Q
from ledgerlake.operators.temporal import account_day_spine, event_gaps, point_in_time_join
from ledgerlake.sources.incremental import load_incremental, upsert
from ledgerlake.sources.store import VersionedTable

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def naive(*a):
    """A UTC instant as Spark returns it under a UTC session (no tzinfo)."""
    return dt.datetime(*a)


def test_growth_rate_rounds_half_away_from_zero(spark):
    # 8.01 on 8.00 is exactly 0.125 %, a tie that must round away from zero.
    rows = [(150, 100), (-50, -100), (5, 0), (5, None), (8.01, 8), (7.99, 8), (100.01, 300)]
    df = spark.createDataFrame(
        [(Decimal(str(c)) if c is not None else None, Decimal(str(p)) if p is not None else None)
         for c, p in rows], "cur decimal(18,2), prev decimal(18,2)")
    got = [r[0] for r in df.select(E.growth_rate("cur", "prev")).collect()]
    assert got == [50.0, 50.0, None, None, 0.13, -0.13, -66.66]


def test_sign_conventions(spark):
    df = spark.createDataFrame(
        [("Transfer", Decimal("10")), ("Payment", Decimal("10")), (None, Decimal("10"))],
        "t string, a decimal(18,2)")
    out = df.select(*[E.signed_amount("t", "a", c).alias(c) for c in E.SIGN_CONVENTIONS]).collect()
    as_float = [[float(v) for v in r] for r in out]
    # account_metrics, daily_balance, net_amount, reconciliation
    assert as_float[0] == [10, 0, 10, 0]
    assert as_float[1] == [0, 0, 10, 10]
    assert as_float[2] == [0, 0, 10, 0]


def test_credit_utilization_cases(spark):
    df = spark.createDataFrame(
        [("Credit", 150, 100), ("Credit", -10, 100), ("Credit", 10, 0), ("Credit", None, 100),
         ("Savings", 50, 100)], "t string, b int, l int")
    got = [r[0] for r in df.select(E.credit_utilization("t", "b", "l")).collect()]
    assert got == [100.0, -10.0, None, None, None]


def test_classifications_null_falls_through(spark):
    df = spark.createDataFrame([(None,)], "x double")
    r = df.select(E.balance_segment("x"), E.fee_tier("x"), E.interest_rate_tier("x"),
                  E.credit_risk_category("x"), E.growth_status("x")).first()
    assert list(r) == ["Negative Balance", "Premium", "Low", "Healthy", "Declining"]


def _gap_rows(spark, rows):
    schema = "transaction_id string, account_key long, created_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_event_gaps_match_single_ordered_pass(spark):
    # Gaps of 0 s, 299 s and 300 s, some across hour boundaries, and a NULL key.
    base = ts(2025, 1, 1, 9, 58, 0)
    rows = [
        ("a", 1, base), ("b", 1, base), ("c", 1, base + dt.timedelta(seconds=299)),
        ("d", 1, base + dt.timedelta(seconds=599)), ("e", 1, base + dt.timedelta(hours=5)),
        ("f", 2, base), ("g", None, base),
    ]
    gaps = event_gaps(_gap_rows(spark, rows), split_by="hour")
    got = sorted((r.transaction_id, r.gap_minutes) for r in gaps.collect())
    assert got == [("b", 0), ("c", 4), ("d", 5), ("e", 290)]
    rapid = gaps.filter(F.col("gap_minutes") < 5).count()
    assert rapid == 2


def test_event_gaps_bucket_split_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        acct = 1 if i % 3 else rng.randint(2, 6)  # account 1 is hot
        rows.append((f"t{i:04d}", acct, ts(2025, 3, 1) + dt.timedelta(seconds=rng.randint(0, 40000))))
    got = {(r.transaction_id, r.gap_minutes) for r in event_gaps(_gap_rows(spark, rows)).collect()}
    want = set()
    for acct in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == acct), key=lambda r: (r[2], r[0]))
        for prev, cur in zip(seq, seq[1:]):
            want.add((cur[0], int((cur[2] - prev[2]).total_seconds() // 60)))
    assert got == want


def test_point_in_time_boundary_takes_later_version(spark):
    dim = spark.createDataFrame(
        [(1, "A", ts(2025, 1, 1), ts(2025, 2, 1), False), (1, "B", ts(2025, 2, 1), None, True)],
        "customer_key long, customer_segment string, valid_from timestamp, valid_to timestamp, "
        "is_current boolean")
    facts = spark.createDataFrame(
        [(1, ts(2025, 2, 1)), (1, ts(2024, 12, 31)), (1, ts(2025, 1, 15))],
        "customer_key long, created_at timestamp")
    out = point_in_time_join(facts, dim, "customer_key", "created_at", ["customer_segment"],
                             current_only=False)
    got = sorted((r.created_at, r.customer_segment) for r in out.collect())
    assert [s for _, s in got] == [None, "A", "B"]


def test_two_dimensions_are_joined_in_one_exchange_of_the_facts(spark, capsys):
    day = [dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc) for n in range(1, 10)]
    facts = spark.createDataFrame(
        [(n, account, customer, day[n % 9]) for n, (account, customer) in enumerate(
            (a, c) for a in (1, 2, 3, None) for c in (1, 2, 3, None) for _ in range(5))],
        "amount long, account_key long, customer_key long, created_at timestamp")
    # Account 2 and a version of customer 1 come twice, 3 is unknown to both.
    accounts = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "account_key long, account_type string")
    versions = spark.createDataFrame(
        [(1, day[2], day[5], False, "x"), (1, day[5], None, True, "y"), (1, day[5], None, True, "y"), (2, day[3], day[4], True, None),
         (None, day[0], None, True, "z")],
        "customer_key long, valid_from timestamp, valid_to timestamp, is_current boolean, customer_segment string")
    for current_only in (True, False):
        args = versions, "customer_key", "created_at", ["customer_segment"], current_only
        single = point_in_time_join(facts.join(accounts, "account_key", "left"), *args)
        both = point_in_time_join(facts, *args, beside=accounts, beside_key="account_key")
        assert Counter(both.select(single.columns).collect()) == Counter(single.collect())
    both.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert exchanges and sum("amount#" in columns for columns in exchanges) == 1


def test_account_day_spine_spans(spark):
    acc = spark.createDataFrame(
        [(1, dt.date(2025, 1, 30), dt.date(2025, 2, 1)), (2, dt.date(2025, 3, 1), dt.date(2025, 2, 1)),
         (3, None, None)], "account_key long, opened_date date, closed_date date")
    cal = spark.createDataFrame(
        [(20250000 + i, dt.date(2025, 1, 1) + dt.timedelta(days=i)) for i in range(90)],
        "date_key long, full_date date")
    out = account_day_spine(acc, cal, dt.date(2025, 3, 31))
    assert sorted(r.account_key for r in out.collect()) == [1, 1, 1]


def test_upsert_is_idempotent_and_null_keys_never_match(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", None, "keep"), ("c", 3, "stay")],
                                   "id string, k long, v string")
    batch = spark.createDataFrame([("a", 1, "new"), ("b", None, "ins")], "id string, k long, v string")
    once = upsert(target, batch, ["id", "k"])
    twice = upsert(once, batch, ["id", "k"])
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted([("a", 1, "new"), ("b", None, "keep"), ("b", None, "ins"),
                           ("c", 3, "stay")], key=str)
    # Keyed rows are idempotent; a NULL-keyed batch row never matches, so a second
    # application inserts it again.
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(
        [("a", 1, "new"), ("b", None, "keep"), ("b", None, "ins"), ("b", None, "ins"),
         ("c", 3, "stay")], key=str)


def _deliveries(spark):
    # Made-up deliveries of three keys over four daily batches.
    rows = [
        (1, "v1", ts(2025, 1, 1), ts(2025, 1, 2, 2)),
        (1, "v1", ts(2025, 1, 1), ts(2025, 1, 2, 2)),
        (2, "v1", ts(2025, 1, 1), ts(2025, 1, 2, 2)),
        (1, "v2", ts(2025, 1, 3), ts(2025, 1, 4, 2)),
        (3, "v1", ts(2025, 1, 3), ts(2025, 1, 4, 2)),
        (1, "late", ts(2025, 1, 2), ts(2025, 1, 5, 2)),
        (3, "v2", ts(2025, 1, 6), ts(2025, 1, 7, 2)),
        (3, "v0", ts(2025, 1, 5), ts(2025, 1, 7, 2)),
    ]
    return spark.createDataFrame(rows, "k long, v string, updated_at timestamp, "
                                       "ingestion_timestamp timestamp")


def test_incremental_load_resumes_and_equals_one_pass(spark, scratch):
    src = _deliveries(spark)
    batches = sorted({r[0] for r in src.select("ingestion_timestamp").collect()})
    step_path = str(scratch / "inc_steps")
    for b in batches:  # one run per delivery batch
        load_incremental(spark, src, step_path, "k", through=b)
    stepped = VersionedTable(spark, step_path).read()
    one = load_incremental(spark, src, str(scratch / "inc_once"), "k")
    again = load_incremental(spark, src, str(scratch / "inc_once"), "k")
    as_set = lambda df: sorted(map(tuple, df.select("k", "v").collect()))
    # Arrival order wins: the late delivery of key 1 replaces its newer version.
    assert as_set(stepped) == as_set(one) == as_set(again) == [(1, "late"), (2, "v1"), (3, "v2")]


_SNAP_COLS = H.SNAPSHOT_COLUMNS


def _customer_rows(spark, rows):
    """Made-up customer deliveries: (key, segment, updated_at, ingestion time)."""
    schema = T.StructType([
        T.StructField("customer_key", T.LongType()), T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("customer_segment", T.StringType()),
        T.StructField("is_active", T.BooleanType()), T.StructField("total_accounts", T.LongType()),
        T.StructField("active_accounts", T.LongType()),
        T.StructField("total_transaction_volume", T.DecimalType(18, 2)),
        T.StructField("last_transaction_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ])
    full = [(k, f"CU{k}", "n", "m", "e", seg, True, 1, 1, Decimal("1.00"), None, u, i)
            for k, seg, u, i in rows]
    return spark.createDataFrame(full, schema)


def test_snapshot_catch_up_equals_run_by_run(spark):
    # Key 1 gets a later updated_at; key 2 changes without one; key 3 has a NULL
    # updated_at and later a real one; key 4 arrives late.
    rows = [
        (1, "Basic", ts(2025, 1, 1), ts(2025, 1, 2, 2)),
        (2, "Basic", ts(2025, 1, 1), ts(2025, 1, 2, 2)),
        (3, "Basic", None, ts(2025, 1, 2, 2)),
        (1, "Premium", ts(2025, 1, 3), ts(2025, 1, 4, 2)),
        (2, "Premium", ts(2025, 1, 1), ts(2025, 1, 4, 2)),
        (3, "Premium", ts(2025, 1, 4), ts(2025, 1, 5, 2)),
        (1, "Student", ts(2025, 1, 2), ts(2025, 1, 5, 2)),
        (4, "Basic", ts(2025, 1, 5), ts(2025, 1, 6, 2)),
    ]
    src = _customer_rows(spark, rows)
    one_pass = H.customer_snapshot(None, src)
    history = None
    for b in sorted({r[3] for r in rows}):
        history = H.customer_snapshot(history, src.filter(F.col("ingestion_timestamp") == b))
    pick = lambda df: sorted((r.customer_key, r.customer_segment, r.valid_from, r.valid_to)
                             for r in df.collect())
    assert pick(one_pass) == pick(history)
    assert pick(one_pass) == [
        (1, "Basic", naive(2025, 1, 1), naive(2025, 1, 3)),
        (1, "Premium", naive(2025, 1, 3), None),
        (2, "Basic", naive(2025, 1, 1), None), (3, "Premium", naive(2025, 1, 4), None),
        (4, "Basic", naive(2025, 1, 5), None),
    ]


def test_snapshot_hard_deletes_close_missing_keys(spark):
    hist = H.customer_snapshot(None, _customer_rows(spark, [
        (1, "Basic", ts(2025, 1, 1), ts(2025, 1, 2)), (3, "Basic", ts(2025, 1, 1), ts(2025, 1, 2))]))
    src = _customer_rows(spark, [(1, "Premium", ts(2025, 2, 1), ts(2025, 2, 2)),
                                 (4, "Basic", ts(2025, 2, 1), ts(2025, 2, 2))])
    out = H.snapshot_hard_deletes(hist, src, ts(2026, 1, 1))
    got = sorted((r.customer_key, r.valid_from, r.valid_to) for r in out.collect())
    assert got == [(1, naive(2025, 1, 1), naive(2025, 2, 1)), (1, naive(2025, 2, 1), None),
                   (3, naive(2025, 1, 1), naive(2026, 1, 1)), (4, naive(2025, 2, 1), None)]


@pytest.mark.parametrize("failures,status", [(0, "pass"), (1, "warn"), (100, "warn"), (101, "error")])
def test_grading_limits(spark, failures, status):
    df = spark.createDataFrame([(failures,)], "n long")
    assert df.select(Q.grade(F.col("n"))).first()[0] == status


def test_compare_row_counts_threshold(spark):
    a = spark.createDataFrame([(1,)] * 100 + [(2,)] * 100 + [(3,)] * 100, "g long")
    b = spark.createDataFrame([(1,)] * 96 + [(2,)] * 94, "g long")
    got = [r.g for r in Q.compare_row_counts(a, b, "g").collect()]
    assert got == [2]
    got_all = sorted(r.g for r in Q.compare_row_counts(a, b, "g", missing_as_zero=True).collect())
    assert got_all == [2, 3]


def test_single_checks_find_planted_defects(spark):
    # One repeated key, one unknown type, one orphan key and one negative amount.
    child = spark.createDataFrame(
        [("t1", 1, "Deposit", 10.0), ("t1", 2, "deposit", -5.0), ("t3", 9, None, None)],
        "id string, account_key long, transaction_type string, amount double")
    parent = spark.createDataFrame([(1,), (2,)], "account_key long")
    assert [r.id for r in Q.check_unique(child, "id").collect()] == ["t1"]
    assert [r.transaction_type for r in Q.check_accepted_values(
        child, "transaction_type", Q.TRANSACTION_TYPES).collect()] == ["deposit"]
    assert [r.account_key for r in Q.check_relationships(child, "account_key", parent)
            .collect()] == [9]
    assert [r.id for r in Q.check_expression(child, "amount >= 0").collect()] == ["t1"]
    assert [r.id for r in Q.check_not_null(child, "amount").collect()] == ["t3"]


def test_run_checks_counts_and_grades(spark):
    # Made-up tables: a repeated key (twice), an unknown category, an orphan key on
    # three rows, one NULL key and one failing expression.
    parent = spark.createDataFrame([(1, "Savings"), (1, "credit"), (2, None)],
                                   "k long, category string")
    child = spark.createDataFrame([(1, 5), (7, -1), (7, 3), (7, 4), (None, 1)],
                                  "k long, amount long")
    checks = [
        Q.Check("parent", "k", "unique"),
        Q.Check("parent", "category", "accepted_values", values=Q.PRODUCT_CATEGORIES),
        Q.Check("parent", "category", "not_null"),
        Q.Check("child", "k", "relationships", parent="parent", parent_column="k"),
        Q.Check("child", "k", "not_null", warn_if=0, error_if=0),
        Q.Check("child", "amount", "expression", predicate="amount >= 0", severity="warn",
                error_if=0),
    ]
    got = [tuple(r) for r in Q.run_checks(spark, {"parent": parent, "child": child}, checks)
           .collect()]
    assert got == [
        ("parent", "k", "unique", 1, "warn"),
        ("parent", "category", "accepted_values", 1, "warn"),
        ("parent", "category", "not_null", 1, "warn"),
        ("child", "k", "relationships", 3, "warn"),
        ("child", "k", "not_null", 1, "error"),
        ("child", "amount", "expression", 1, "warn"),
    ]


def test_bronze_update_without_storage_matches_stored_load(spark, scratch):
    from ledgerlake.sources.incremental import bronze_update

    src = _deliveries(spark)
    cut = ts(2025, 1, 4, 2)
    first = bronze_update(src.filter(F.col("ingestion_timestamp") <= cut), None, "k")
    after = bronze_update(src, first, "k")
    rows = sorted(map(tuple, after.select("k", "v").collect()))
    assert rows == [(1, "late"), (2, "v1"), (3, "v2")]
