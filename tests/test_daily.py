"""The daily run over two days: fresh sources, extended tables, graded checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.schemas import SOURCES

CUT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def deliver(spark, data_root, tmp_path):
    """Write the extracts as they were at an instant, or all of them."""
    def write(until=None):
        for name in SOURCES:
            rows = spark.read.parquet(str(data_root / "sf0.001" / f"src_{name}.parquet"))
            if until is not None:
                rows = rows.filter(F.col("ingestion_timestamp") < until)
            rows.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"src_{name}.parquet"))
        return str(tmp_path)

    return write


def test_daily_refresh_reports_every_table(spark, deliver):
    folder = deliver()
    report = {row.table_name: row for row in jobs.daily_refresh(spark, folder).collect()}
    for name in SOURCES:
        assert report[name].layer == "bronze" and report[name].freshness == "error"
        assert report[name].row_count == Warehouse(spark, folder, store_layers=True).bronze(name).count()
    gold = {name for name, row in report.items() if row.layer == "gold"}
    assert gold == {"dim_account", "dim_customer", "dim_date", "dim_location", "dim_product",
                    "fact_transactions", "fact_account_balances", "fact_customer_metrics"}
    assert report["dim_customer"].row_count == Warehouse(spark, folder).dim_customer().count()
    assert all(report[name].freshness is None for name in gold)
