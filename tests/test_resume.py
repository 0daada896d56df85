"""Jobs that run again go on from what they stored and take only new deliveries."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.sources import incremental
from ledgerlake.sources.store import VersionedTable, source_home

CUT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def extracts(spark, data_root, tmp_path):
    """A folder whose customer and product tables get their later deliveries on demand."""
    def deliver(until=None):
        for name in ("src_customers", "src_products", "src_transactions"):
            rows = spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
            if until is not None:
                rows = rows.filter(F.col("ingestion_timestamp") < until)
            rows.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return deliver


@pytest.mark.parametrize("job, table", [
    (jobs.bronze_customers, "bronze/customers"), (jobs.customer_snapshot, "snapshots/customers")])
def test_second_run_merges_only_new_deliveries(spark, data_root, extracts, job, table):
    folder = extracts(CUT)
    early = job(spark, folder).count()
    stored = VersionedTable(spark, f"{source_home(spark, folder)}/{table}")
    assert stored.latest_version() == 1
    extracts()
    full = _rows(job(spark, folder))
    assert stored.latest_version() == 2 and len(full) >= early
    assert full == _rows(job(spark, str(data_root / "sf0.001")))
    assert _rows(job(spark, folder)) == full
    assert stored.latest_version() == 2


@pytest.mark.parametrize("job", [jobs.bronze_customers, jobs.customer_snapshot])
def test_run_without_news_reads_no_deliveries(spark, extracts, monkeypatch, job):
    folder = extracts()
    first = _rows(job(spark, folder))
    monkeypatch.setattr(incremental, "source_mark", lambda rows: pytest.fail("deliveries were read"))
    assert _rows(job(spark, folder)) == first


def test_new_file_is_loaded_without_the_known_ones(spark, extracts, tmp_path, monkeypatch):
    folder = extracts(CUT)
    jobs.bronze_customers(spark, folder)
    marked, count = [], incremental.source_mark
    monkeypatch.setattr(incremental, "source_mark", lambda rows: marked.append(rows.count()) or count(rows))
    rows = spark.read.parquet(f"{folder}/src_customers.parquet").limit(3).withColumn("ingestion_timestamp", F.lit(CUT))
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/src_customers.parquet")
    assert jobs.bronze_customers(spark, folder).where(F.col("ingestion_timestamp") == F.lit(CUT)).count() == 3
    assert marked == [3]


def test_replaced_source_is_loaded_anew(spark, extracts):
    folder = extracts()
    jobs.bronze_customers(spark, folder)
    extracts(CUT)
    rows = jobs.bronze_customers(spark, folder)
    assert rows.agg(F.max("ingestion_timestamp") < F.lit(CUT)).first()[0]


@pytest.mark.parametrize("job", [jobs.bronze_customers, jobs.customer_snapshot])
def test_values_restated_in_place_are_loaded(spark, data_root, extracts, job):
    folder = extracts()
    volume = F.sum("total_transaction_volume")
    before = job(spark, folder).agg(volume).first()[0]
    rows = spark.read.parquet(str(data_root / "sf0.001" / "src_customers.parquet"))
    twice = (F.col("total_transaction_volume") * 2).cast("decimal(18,2)")
    restated = rows.withColumn("total_transaction_volume", twice)
    restated.write.mode("overwrite").parquet(f"{folder}/src_customers.parquet")
    assert job(spark, folder).agg(volume).first()[0] == 2 * before


def test_dimension_replaces_the_stored_one(spark, extracts):
    folder = extracts()
    first = _rows(jobs.dim_product(spark, folder))
    stored = VersionedTable(spark, f"{source_home(spark, folder)}/gold/dim_product")
    assert _rows(jobs.dim_product(spark, folder)) == first == _rows(stored.read())
    assert stored.latest_version() == 2


def test_stream_goes_on_from_its_checkpoint(spark, extracts):
    folder = extracts(CUT)
    first = _rows(jobs.stream_upsert_transactions(spark, folder))
    root = f"{source_home(spark, folder)}/streams/stream_upsert_transactions/tables/transactions"
    assert _rows(jobs.stream_upsert_transactions(spark, folder)) == first
    assert VersionedTable(spark, root).latest_version() == 1


def test_stream_reads_a_file_that_grows_in_place(spark, data_root, tmp_path):
    rows = pq.read_table(data_root / "sf0.001" / "src_transactions.parquet")
    early = rows.filter(pc.less(rows["ingestion_timestamp"], pa.scalar(CUT, rows["ingestion_timestamp"].type)))
    pq.write_table(early, tmp_path / "src_transactions.parquet")
    first = _rows(jobs.stream_upsert_transactions(spark, str(tmp_path)))
    pq.write_table(rows, tmp_path / "src_transactions.parquet")
    full = _rows(jobs.stream_upsert_transactions(spark, str(tmp_path)))
    assert len(full) > len(first)
    assert full == _rows(jobs.stream_upsert_transactions(spark, str(data_root / "sf0.001")))
    assert _rows(jobs.stream_upsert_transactions(spark, str(tmp_path))) == full
