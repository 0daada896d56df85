"""Rolling customer counts from daily summaries, and how those are kept."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.activity import daily_customer_sketches
from ledgerlake.plans import jobs
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.store import VersionedTable

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, data_root, folder):
    source = str(data_root / folder)
    wh = Warehouse(spark, source)
    dates = wh.bronze("dates").where("full_date IS NOT NULL").select("date_key", "full_date").distinct()
    active = {}
    for row in wh.bronze("transactions").where("customer_key IS NOT NULL").join(dates, "date_key").select(
            "full_date", "customer_key").distinct().collect():
        active.setdefault(row[0], set()).add(row[1])
    days = sorted(r[0] for r in dates.select("full_date").distinct().collect() if min(active) <= r[0] <= max(active))
    got = {r.day: r for r in jobs.rolling_active_customers(spark, source).collect()}
    assert sorted(got) == days
    for day in days:
        for length in (1, 7, 30):
            exact = len(set().union(*(active.get(day - i * DAY, ()) for i in range(length))))
            assert abs(got[day][f"active_{length}d"] - exact) <= 0.05 * exact


def test_only_changed_days_are_summarised_again(spark, tmp_path):
    def deliver(rows, name):
        frame = spark.createDataFrame(rows, "transaction_id string, date_key long, customer_key long, batch string")
        frame.withColumn("ingestion_timestamp", F.to_timestamp("batch")).coalesce(1).write.mode("append").parquet(name)

    path, table = str(tmp_path / "deliveries"), VersionedTable(spark, str(tmp_path / "sketches"))

    def run():
        rows = spark.read.parquet(path)
        current = rows.groupBy("transaction_id").agg(F.max_by(F.struct("date_key", "customer_key"), "batch").alias("r")).select("r.*")
        days = daily_customer_sketches(table, rows, current.where(F.col("date_key") != 3) if summarised else current)
        return {r[0]: r[1] for r in days.select("date_key", F.hll_sketch_estimate("customers")).collect()}

    summarised = False
    deliver([("a", 1, 1, "2025-01-01"), ("b", 1, 2, "2025-01-01"), ("c", 2, 3, "2025-01-01"), ("d", 3, 4, "2025-01-01"),
             ("e", None, 4, "2025-01-01"), ("f", 2, None, "2025-01-01")], path)
    assert run() == {1: 2, 2: 1, 3: 1}
    # b moves to another day. Day 3 is not looked at, although its rows are withheld.
    summarised = True
    deliver([("b", 2, 2, "2025-01-02")], path)
    assert run() == {1: 1, 2: 2, 3: 1}
    deliver([("c", 5, 3, "2025-01-03"), ("b", 5, 3, "2025-01-03")], path)
    assert run() == {1: 1, 3: 1, 5: 1}
    version = table.latest_version()
    assert run() == {1: 1, 3: 1, 5: 1} and table.latest_version() == version
