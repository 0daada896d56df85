"""Physical plans of the jobs stay on built-in operators: no Python UDF, no
Cartesian product or nested-loop join, and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlake.plans.warehouse import Warehouse

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("build", [
    "fact_transactions", "fact_account_balances", "account_risk_metrics",
    "customer_product_metrics", "dim_customer_history", "fact_customer_metrics",
])
def test_plan_uses_only_builtin_operators(wh, build):
    plan = _plan(getattr(wh, build)())
    for op in FORBIDDEN:
        assert op not in plan, f"{build} plan contains {op}"


def test_increment_filter_reaches_the_scan(spark, data_root, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerlake.sources.incremental import newer_rows
    from ledgerlake.sources.raw import read_source

    src = read_source(spark, str(data_root / "sf0.001"), "transactions")
    target = src.filter(F.col("ingestion_timestamp") < F.lit(dt.datetime(2025, 1, 1)))
    plan = _plan(newer_rows(src, target, "ingestion_timestamp"))
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), GreaterThan(ingestion_timestamp" \
        in plan


def test_checks_scan_each_raw_table_once(spark, data_root):
    from ledgerlake.plans import jobs

    report = jobs.source_quality_report(spark, str(data_root / "sf0.001"))
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 6


@pytest.mark.parametrize("job", ["fact_account_balances", "account_running_balances"])
def test_day_rows_are_neither_sorted_nor_exchanged(spark, data_root, wh, job):
    from ledgerlake.operators import facts as G

    days = wh.fact_account_balances() if job == "fact_account_balances" else G.account_running_balances(
        wh.dim_account(), wh.bronze("dates"), wh.bronze("transactions"), wh.clock.as_of)
    above = _plan(days).partition("Generate explode")[0]
    assert "Sort" not in above and "Exchange hash" not in above and "Window" not in above


def test_merge_sorts_its_rows_once(spark):
    from ledgerlake.sources.incremental import merge_pending

    rows = spark.createDataFrame([], "id string, updated_at timestamp, ingestion_timestamp timestamp")
    stored, pending = (rows.unionByName(spark.range(3).selectExpr(
        "cast(id as string) id", "current_timestamp() updated_at", "current_timestamp() ingestion_timestamp"))
        for _ in range(2))
    assert _plan(merge_pending(stored, pending, "id")).count("- Sort [") == 1


def test_days_of_the_balance_fact_are_stored_as_differences(spark, tmp_path):
    days = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id div 2000 AS account_key", "20200000 + id % 2000 AS date_key", "date_add(DATE'2020-01-01', int(id % 2000)) AS full_date")
    stored = Warehouse(spark, "unused", store_dir=str(tmp_path)).stored("gold/fact_account_balances", days)
    assert stored.exceptAll(days).isEmpty() and stored.count() == 20_000
    assert sum(path.stat().st_size for path in tmp_path.glob("gold/*/data/*/*.parquet")) < 10_000


def test_exchanged_rows_are_freed_when_a_query_ends(spark):
    import time

    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def exchanged():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().endswith(".data")}

    before = exchanged()
    assert spark.range(1000).repartition(7, "id").selectExpr("sum(id)").first()[0] == 499_500
    deadline = time.time() + 10
    while exchanged() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not exchanged() - before
