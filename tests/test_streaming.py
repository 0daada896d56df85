"""Stream jobs equal their batch definition after restarts, whatever the arrival
order of delivery files, and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.temporal import event_gaps, latest_per_key
from ledgerlake.sources.raw import read_source
from ledgerlake.streaming import transactions as S


def _newest(df):
    return latest_per_key(
        df, ["transaction_id"],
        [F.col("ingestion_timestamp").desc(), F.col("updated_at").desc_nulls_last()],
    )


@pytest.fixture(scope="module")
def deliveries(spark, data_root, scratch):
    """The small extract split into three delivery files, written newest first so
    late files carry older versions."""
    raw = read_source(spark, str(data_root / "sf0.001"), "transactions")
    bounds = raw.select(
        F.percentile_approx("ingestion_timestamp", [0.33, 0.66])).first()[0]
    parts = [
        raw.filter(F.col("ingestion_timestamp") > bounds[1]),
        raw.filter(F.col("ingestion_timestamp") <= bounds[0]),
        raw.filter((F.col("ingestion_timestamp") > bounds[0])
                   & (F.col("ingestion_timestamp") <= bounds[1])),
    ]
    staged = []
    for i, part in enumerate(parts):
        path = str(scratch / f"deliveries_src/part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        staged.append(path)
    return raw, staged


def _land(spark, staged, indices, inbox):
    for i in indices:
        spark.read.parquet(staged[i]).coalesce(1).write.mode("append").parquet(inbox)


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_stream_upsert_restart_equals_batch(spark, scratch, deliveries):
    raw, staged = deliveries
    inbox = str(scratch / "inbox_upsert")
    root, ckpt = str(scratch / "stream_upsert"), str(scratch / "stream_upsert_ckpt")
    _land(spark, staged, [0, 1], inbox)
    S.stream_upsert_transactions(spark, inbox, root, ckpt, max_files_per_trigger=1)
    _land(spark, staged, [2], inbox)
    out = S.stream_upsert_transactions(spark, inbox, root, ckpt, max_files_per_trigger=1)
    again = S.stream_upsert_transactions(spark, inbox, root, ckpt, max_files_per_trigger=1)
    want = _newest(raw)
    assert _rows(out, raw.columns) == _rows(want, raw.columns)
    assert _rows(again, raw.columns) == _rows(want, raw.columns)


def test_stream_daily_totals_equals_batch(spark, scratch, deliveries):
    raw, staged = deliveries
    inbox = str(scratch / "inbox_totals")
    root, ckpt = str(scratch / "stream_totals"), str(scratch / "stream_totals_ckpt")
    _land(spark, staged, [0, 1], inbox)
    S.stream_daily_totals(spark, inbox, root, ckpt, max_files_per_trigger=1)
    _land(spark, staged, [2], inbox)
    out = S.stream_daily_totals(spark, inbox, root, ckpt, max_files_per_trigger=1)
    want = _newest(raw).groupBy("date_key", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("fee_amount").cast("decimal(38,2)").alias("total_fees"),
        F.count_if(F.col("transaction_status") == "Completed").alias("completed"),
    )
    cols = ["date_key", "transaction_type", "transactions", "total_amount", "total_fees",
            "completed"]
    assert _rows(out, cols) == _rows(want, cols)


def test_stream_rapid_counts_equal_batch(spark, scratch, deliveries):
    raw, staged = deliveries
    inbox = str(scratch / "inbox_rapid")
    root, ckpt = str(scratch / "stream_rapid"), str(scratch / "stream_rapid_ckpt")
    _land(spark, staged, [0], inbox)
    S.stream_rapid_transactions(spark, inbox, root, ckpt, max_files_per_trigger=1)
    _land(spark, staged, [1, 2], inbox)
    out = S.stream_rapid_transactions(spark, inbox, root, ckpt, max_files_per_trigger=1)
    newest = _newest(raw).filter(F.col("account_key").isNotNull())
    gaps = event_gaps(newest.select("transaction_id", "account_key", "created_at"))
    rapid = gaps.filter(F.col("gap_minutes") < 5).groupBy("account_key").count()
    want = newest.groupBy("account_key").agg(F.count(F.lit(1)).alias("transactions")).join(
        rapid, "account_key", "left").select(
        "account_key", "transactions", F.coalesce("count", F.lit(0)).alias("rapid"))
    assert _rows(out, ["account_key", "transactions", "rapid_transaction_count"]) == \
        _rows(want, ["account_key", "transactions", "rapid"])
