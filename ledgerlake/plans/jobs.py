"""Runnable jobs: each takes a Spark session and the folder of raw extracts, runs
one step of the daily build (or a report or check on it) and returns the
result as a DataFrame. Stored tables, histories and stream checkpoints have a fixed
place for each folder of extracts under the session's shared storage root. So a job
loads only pending deliveries and replaces the tables that its step is responsible for.

The reporting clock is the close of business 2025 (``as_of`` 2025-12-31, load
time 2026-01-01 00:00 UTC) so reruns reproduce their results.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import dimensions as D
from ledgerlake.operators import facts as G
from ledgerlake.operators import history as H
from ledgerlake.operators import quality as Q
from ledgerlake.operators import reports as R
from ledgerlake.operators import statements as S
from ledgerlake.operators.activity import daily_customer_sketches
from ledgerlake.operators.activity import rolling_active_customers as active_customers
from ledgerlake.operators.backfill import extend_months, repair_months
from ledgerlake.operators.identity import customer_identity_groups as identity_groups
from ledgerlake.operators.settlement import settlement_times as times_to_settle
from ledgerlake.operators.temporal import impossible_travel as travel_alerts
from ledgerlake.operators.temporal import latest_per_key, rapid_events
from ledgerlake.plans.warehouse import UTC, DailyWarehouse, Warehouse
from ledgerlake.sources.incremental import Deliveries, load_incremental, upsert
from ledgerlake.sources.months import MonthlyTable
from ledgerlake.sources.raw import delivery_glob
from ledgerlake.sources.schemas import SOURCES
from ledgerlake.sources.store import VersionedTable, new_run_path, publish, source_home, staged

# Mid-year cut used to rebuild the tables as the run before it stored them.
MID_2025 = dt.datetime(2025, 7, 1, tzinfo=UTC)
# Start of 2025: deliveries before it form the stored snapshot history.
START_2025 = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Freshness is judged at this instant, after the last late deliveries.
FRESHNESS_NOW = dt.datetime(2026, 2, 15, 12, tzinfo=UTC)


def _wh(spark: SparkSession, source_dir: str, **kw) -> Warehouse:
    return Warehouse(spark, source_dir, **kw)


# Bronze loads ---------------------------------------------------------------


def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load transaction deliveries into bronze by incremental merge on transaction_id."""
    return _wh(spark, source_dir).load_bronze("transactions")


def bronze_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load account deliveries into bronze by incremental merge on account_key."""
    return _wh(spark, source_dir).load_bronze("accounts")


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customer deliveries into bronze by incremental merge on customer_key."""
    return _wh(spark, source_dir).load_bronze("customers")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load product deliveries into bronze by incremental merge on product_key."""
    return _wh(spark, source_dir).load_bronze("products")


def bronze_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load location deliveries into bronze by incremental merge on location_key."""
    return _wh(spark, source_dir).load_bronze("locations")


def bronze_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load calendar deliveries into bronze by incremental merge on date_key."""
    return _wh(spark, source_dir).load_bronze("dates")


def _latest_per_transaction_day(rows: DataFrame) -> DataFrame:
    """One row per (transaction_id, date_key): greatest updated_at, then ingestion.
    Rows without a date_key cannot be matched, so all of them are kept."""
    dated = latest_per_key(
        rows.filter(F.col("date_key").isNotNull()), ["transaction_id", "date_key"],
        [F.col("updated_at").desc_nulls_last(), F.col("ingestion_timestamp").desc()],
    )
    return dated.unionByName(rows.filter(F.col("date_key").isNull()))


def upsert_transactions_since(
    spark: SparkSession, source_dir: str, cut: dt.datetime = MID_2025
) -> DataFrame:
    """Merge transactions delivered since ``cut`` into the table as stored before it,
    on (transaction_id, date_key), replacing matches and inserting the rest; the
    result is written to a new location."""
    raw = _wh(spark, source_dir).raw("transactions")
    target = _latest_per_transaction_day(raw.filter(F.col("ingestion_timestamp") < cut))
    batch = _latest_per_transaction_day(raw.filter(F.col("ingestion_timestamp") >= cut))
    merged = upsert(target, staged(batch, "delivered"), ["transaction_id", "date_key"])
    return publish(spark, merged, new_run_path(spark, "upsert"))


def transaction_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside raw transactions that fail the source checks, with the reasons.

    Quarantined rows are written to a quarantine table; the clean rows are
    loaded into a bronze table of accepted transactions. Returns the quarantined rows.
    """
    wh = _wh(spark, source_dir)
    flagged = Q.quarantine_transactions(wh.raw("transactions"), wh.raw("accounts"))
    flagged = wh.stored("quarantine/flagged", flagged)
    bad = flagged.filter(F.col("reasons").isNotNull())
    clean = flagged.filter(F.col("reasons").isNull()).drop("reasons")
    load_incremental(spark, clean, f"{wh.store_dir}/bronze/accepted_transactions", "transaction_id")
    return wh.stored("quarantine/transactions", bad)


# Silver ---------------------------------------------------------------------


def account_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly activity per account with month-over-month growth."""
    return _wh(spark, source_dir).account_metrics()


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly activity per customer with month-over-month growth."""
    return _wh(spark, source_dir).customer_metrics()


def account_risk_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: below-minimum flag, capped credit utilisation, rapid transactions."""
    return _wh(spark, source_dir).account_risk_metrics()


def customer_product_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: product breadth, first and latest opening, active products."""
    return _wh(spark, source_dir).customer_product_metrics()


def transaction_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer-account-type totals with norm, rank (shared per type) and label."""
    return _wh(spark, source_dir).transaction_metrics()


def transaction_metrics_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer-account-type totals, each group with its own rank once."""
    return _wh(spark, source_dir).transaction_metrics(match_account=True)


def rapid_transaction_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions made under five whole minutes after their account's previous one."""
    return rapid_events(_wh(spark, source_dir).bronze("transactions"))


# Gold -----------------------------------------------------------------------


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account dimension: latest account versions with product terms and funds."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/dim_account", wh.dim_account())


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one current row per customer with adoption measures."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/dim_customer", wh.dim_customer())


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer dimension over every delivered version."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/dim_customer_history", wh.dim_customer_history())


def dim_customer_incremental(
    spark: SparkSession, source_dir: str, cut: dt.datetime = MID_2025
) -> DataFrame:
    """The customer dimension as stored before ``cut``, extended by the daily merge."""
    before = _wh(spark, source_dir, ingested_before=cut)
    target = before.stored("gold/dim_customer", before.dim_customer())
    wh = _wh(spark, source_dir)
    merged = D.dim_customer_incremental(target, wh.dim_customer())
    return wh.stored("gold/dim_customer_incremental", merged)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension with season and calendar labels."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/dim_date", wh.dim_date())


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension with Domestic/International label and display name."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/dim_location", wh.dim_location())


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with interest-rate and fee tiers."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/dim_product", wh.dim_product())


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact with context attributes and derived labels."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/fact_transactions", wh.fact_transactions())


def _fact_by_month(wh: Warehouse) -> MonthlyTable:
    """The incrementally kept transaction fact, stored by month."""
    return MonthlyTable(
        wh.spark, f"{wh.store_dir}/gold/fact_transactions_by_month", wh.fact_transactions().schema, gathered=False)


def fact_transactions_incremental(
    spark: SparkSession, source_dir: str, cut: dt.datetime = MID_2025
) -> DataFrame:
    """The transaction fact as stored before ``cut``, extended by the daily event-time merge."""
    before, wh = _wh(spark, source_dir, ingested_before=cut), _wh(spark, source_dir)
    fact = _fact_by_month(wh)
    fact.replace(before.fact_transactions())
    return extend_months(fact, wh.bronze("transactions"), wh.build_fact)


def backfill_late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the incrementally kept transaction fact, month by month, and report the changes.

    The daily event-time merge misses late transactions and settled versions. Months that
    lack some are replaced; a run after that finds nothing to do.
    """
    wh = _wh(spark, source_dir)
    fact = _fact_by_month(wh)
    if fact.folders() is None:
        fact_transactions_incremental(spark, source_dir)
    changes = repair_months(fact, wh.bronze("transactions"), wh.build_fact)
    return wh.stored("gold/backfill_late_transactions", changes)


def fact_transactions_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction with the customer segment valid at its event time."""
    wh = _wh(spark, source_dir)
    return G.fact_transactions_as_of(wh.bronze("transactions"), wh.dim_customer_history())


def fact_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily account fact over each account's open days."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/fact_account_balances", wh.fact_account_balances())


def account_running_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily running balance per account from its initial deposit."""
    wh = _wh(spark, source_dir)
    return G.account_running_balances(
        wh.dim_account(), wh.bronze("dates"), wh.bronze("transactions"), wh.clock.as_of
    )


def fact_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer scorecard."""
    wh = _wh(spark, source_dir)
    return wh.stored("gold/fact_customer_metrics", wh.fact_customer_metrics())


def fact_increment_missed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that a daily load taking only rows created after the stored
    maximum would never pick up."""
    return G.missed_by_event_time_increment(_wh(spark, source_dir).raw("transactions"))


# Reports --------------------------------------------------------------------


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer segment: tenure, revenue, fees and value per month of tenure."""
    wh = _wh(spark, source_dir)
    return R.customer_lifetime_value(wh.dim_customer(), wh.fact_transactions(), wh.clock.as_of)


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: accounts, volume, fees, balance and revenue per account."""
    wh = _wh(spark, source_dir)
    return R.product_profitability(wh.dim_product(), wh.dim_account(), wh.fact_transactions())


def risk_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and product category: utilisation, minimum-balance and rapid-activity risk."""
    wh = _wh(spark, source_dir)
    return R.risk_analysis(
        wh.dim_account(), wh.dim_customer(), wh.dim_product(), wh.account_risk_metrics()
    )


def daily_transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day and type: rows, amounts, fees, distinct accounts."""
    return R.daily_transaction_summary(_wh(spark, source_dir).bronze("transactions"))


def monthly_segment_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and customer segment: transactions, net amount, fees, customers."""
    return R.monthly_segment_volume(_wh(spark, source_dir).fact_transactions())


def product_adoption_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category and opening month: accounts opened and customers."""
    return R.product_adoption_by_month(_wh(spark, source_dir).dim_account())


def high_value_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions of High Value customers above 5,000."""
    return R.high_value_transactions(_wh(spark, source_dir).fact_transactions())


def negative_balance_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts with a negative current balance."""
    return R.negative_balance_accounts(_wh(spark, source_dir).dim_account())


def hourly_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per weekday and hour: transactions and amounts."""
    return R.hourly_activity_profile(_wh(spark, source_dir).fact_transactions())


def ingestion_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay distribution of transaction rows."""
    return R.ingestion_lag_profile(_wh(spark, source_dir).raw("transactions"))


def repeat_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, keys, exact repeats and repeated keys."""
    return Q.repeat_delivery_counts(_wh(spark, source_dir).raw_tables())


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers and accounts with transactions per month."""
    wh = _wh(spark, source_dir)
    return R.approx_monthly_active_customers(wh.bronze("transactions"), wh.bronze("dates"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per type."""
    return R.approx_amount_quantiles(_wh(spark, source_dir).bronze("transactions"))


# History --------------------------------------------------------------------


def customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 snapshot history of customers, applying every pending delivery batch.

    A rerun resumes from the stored history and applies only batches after its last.
    """
    wh = _wh(spark, source_dir)
    return snapshot_into(spark, wh.raw("customers"), f"{wh.store_dir}/snapshots/customers")


def snapshot_into(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Apply the deliveries after the stored history's last batch; store and return it.

    A history of deliveries that are no longer there is started anew.
    """
    batch = F.col("ingestion_timestamp")
    found = Deliveries(VersionedTable(spark, path), deliveries, "ingestion_timestamp", stored_batch="_batch")
    history = None if found.stored is None else found.stored.drop("_batch")
    if found.pending is None:
        return history
    if history is None or not found.pending.isEmpty():
        last = found.pending.agg(F.max(batch)).first()[0]
        updated = H.customer_snapshot(history, found.pending).withColumn("_batch", F.lit(last).cast("timestamp"))
        history = found.commit(updated, found.pending).drop("_batch")
    found.done()
    return history


def snapshot_hard_deletes(
    spark: SparkSession, source_dir: str, cut: dt.datetime = START_2025,
    now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """One snapshot run from the extract delivered since ``cut``; customers missing from
    it have their open version closed at ``now``."""
    raw = _wh(spark, source_dir).raw("customers")
    history = H.customer_snapshot(None, raw.filter(F.col("ingestion_timestamp") < cut))
    source = raw.filter(F.col("ingestion_timestamp") >= cut)
    out = H.snapshot_hard_deletes(history, source, now)
    return publish(spark, out, new_run_path(spark, "snapshot_hard_deletes"))


# Checks ---------------------------------------------------------------------


def _graded(wh: Warehouse, name: str, rows: DataFrame, warn_if: int = 0, error_if: int = 0,
            severity: str = "error") -> DataFrame:
    """Store a check's violating rows and, beside them, its count and status; return the rows."""
    rows = wh.stored(f"checks/{name}/rows", rows)
    wh.stored(f"checks/{name}/status", Q.graded_count(rows, name, warn_if, error_if, severity))
    return rows


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing a declared not-null check."""
    return Q.not_null_violations(_wh(spark, source_dir).raw_tables())


def unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values repeated in raw columns declared unique."""
    return Q.unique_violations(_wh(spark, source_dir).raw_tables())


def accepted_values_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values outside their declared domains."""
    return Q.accepted_values_violations(_wh(spark, source_dir).raw_tables())


def relationship_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw foreign-key values without a parent row."""
    return Q.relationship_violations(_wh(spark, source_dir).raw_tables())


def current_customer_relationship_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact transactions whose customer has no current dimension row."""
    wh = _wh(spark, source_dir)
    rows = Q.current_customer_relationship_violations(wh.fact_transactions(), wh.dim_customer())
    return _graded(wh, "current_customer_relationship_violations", rows, error_if=100)


def balance_expression_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balance rows with a negative opening or closing balance."""
    wh = _wh(spark, source_dir)
    rows = Q.balance_expression_violations(wh.fact_account_balances())
    return _graded(wh, "balance_expression_violations", rows, error_if=100)


def reconcile_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts whose balance disagrees with deposit plus completed transactions."""
    wh = _wh(spark, source_dir)
    rows = Q.reconcile_balances(wh.dim_account(), wh.fact_transactions())
    return _graded(wh, "reconcile_balances", rows, warn_if=100, error_if=500)


def assert_positive_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact transactions with a negative amount."""
    wh = _wh(spark, source_dir)
    rows = Q.assert_positive_amounts(wh.fact_transactions())
    return _graded(wh, "assert_positive_amounts", rows, error_if=100)


def assert_valid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows outside 2020-01-01 to 2025-12-31."""
    wh = _wh(spark, source_dir)
    rows = Q.assert_valid_dates(wh.dim_date())
    return _graded(wh, "assert_valid_dates", rows, warn_if=100, error_if=500)


def check_positive_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze transactions with a zero or negative amount."""
    return Q.check_positive_amounts(_wh(spark, source_dir).bronze("transactions"))


def check_credit_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose credit utilisation lies outside 0 to 100 percent."""
    return Q.check_credit_utilization(_wh(spark, source_dir).account_risk_metrics())


def compare_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business days whose raw and bronze transaction counts differ by more than 5%."""
    wh = _wh(spark, source_dir)
    return Q.compare_row_counts(wh.raw("transactions"), wh.bronze("transactions"), "date_key")


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: latest load, its age and status against the freshness limits."""
    return Q.source_freshness(_wh(spark, source_dir).raw_tables(), FRESHNESS_NOW)


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared checks of the raw tables, graded."""
    return Q.source_quality_report(spark, _wh(spark, source_dir).raw_tables())


# Streams --------------------------------------------------------------------


def _stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Folders of a stream's tables and checkpoint, from which its next run goes on.

    A stream takes every path once. So when a delivery file has changed since it was
    first seen, the stream starts again in new folders and reads all files.
    """
    root = f"{source_home(spark, source_dir)}/streams/{name}"
    files = spark.read.format("binaryFile").load(delivery_glob(source_dir, "transactions")).select(
        "path", "length", "modificationTime")
    record = VersionedTable(spark, f"{root}/files")
    seen, start = record.read(), 1
    if seen is not None:
        start = seen.agg(F.max("start")).first()[0] or 1
        if not seen.drop("start").join(files, "path", "left_semi").subtract(files).isEmpty():
            seen, start = None, start + 1
    new = files if seen is None else files.join(seen, "path", "left_anti")
    if seen is None or not new.isEmpty():
        new = new.withColumn("start", F.lit(start))
        # Recorded before the stream reads: a change in between is noticed by the next run.
        record.commit(new if seen is None else seen.unionByName(new))
    folder = root if start == 1 else f"{root}/start-{start}"
    return f"{folder}/tables", f"{folder}/checkpoint"


def stream_upsert_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep bronze transactions current from the delivery stream, with a checkpoint."""
    from ledgerlake.streaming import transactions as S

    tables, checkpoint = _stream_paths(spark, source_dir, "stream_upsert_transactions")
    return S.stream_upsert_transactions(
        spark, delivery_glob(source_dir, "transactions"), tables, checkpoint
    )


def stream_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day, per-type totals kept current from the delivery stream."""
    from ledgerlake.streaming import transactions as S

    tables, checkpoint = _stream_paths(spark, source_dir, "stream_daily_totals")
    return S.stream_daily_totals(spark, delivery_glob(source_dir, "transactions"), tables, checkpoint)


def stream_rapid_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account rapid-transaction counts kept current from the delivery stream."""
    from ledgerlake.streaming import transactions as S

    tables, checkpoint = _stream_paths(spark, source_dir, "stream_rapid_transactions")
    return S.stream_rapid_transactions(
        spark, delivery_glob(source_dir, "transactions"), tables, checkpoint
    )


# Daily run ------------------------------------------------------------------


def _checked_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Raw, silver and gold tables under the names the declared checks use."""
    tables = dict(wh.raw_tables())
    tables.update({
        "int_account_metrics": wh.layer("silver/account_metrics", wh.account_metrics()),
        "int_account_risk_metrics": wh.account_risk_metrics(),
        "int_customer_metrics": wh.layer("silver/customer_metrics", wh.customer_metrics()),
        "int_customer_product_metrics": wh.customer_product_metrics(),
        "int_transaction_metrics": wh.layer("silver/transaction_metrics",
                                            wh.transaction_metrics()),
        "dim_account": wh.dim_account(),
        "dim_customer": wh.dim_customer(),
        "dim_date": wh.dim_date(),
        "dim_location": wh.dim_location(),
        "dim_product": wh.dim_product(),
        "fact_transactions": wh.fact_transactions(),
        "fact_account_balances": wh.fact_account_balances(),
    })
    return tables


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check over the raw, silver and gold tables plus the three
    hand-written assertions, each with its failure count and graded status."""
    wh = _wh(spark, source_dir, store_layers=True)
    return wh.stored("checks/quality_report", Q.quality_report(spark, _checked_tables(wh)))


def daily_refresh(spark: SparkSession, source_dir: str, full_refresh: bool = False) -> DataFrame:
    """The daily run: check how fresh the sources are, load the six bronze tables
    incrementally, store silver and gold in order, then run every declared check.

    The customer dimension and the transaction fact are extended by what is new since the
    last run, unless ``full_refresh`` asks to build them anew. Returns one row per stored
    table: layer, table_name, row_count, the number of its checks that warn or fail
    (``checks_not_passed``) and, for bronze tables, the ``freshness`` of their source.
    """
    wh = DailyWarehouse(spark, source_dir, full_refresh=full_refresh)
    freshness = wh.stored("checks/source_freshness", Q.source_freshness(wh.raw_tables(), FRESHNESS_NOW))
    stored = {("bronze", name): wh.load_bronze(name) for name in SOURCES}
    tables = _checked_tables(wh)
    tables["fact_customer_metrics"] = wh.fact_customer_metrics()
    report = wh.stored("checks/quality_report", Q.quality_report(spark, tables))
    stored |= {("silver" if name.startswith("int_") else "gold", name): rows
               for name, rows in tables.items() if name not in SOURCES}
    counts = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for (layer, name), rows in stored.items()]
    not_passed = report.groupBy("table_name").agg(
        F.count_if(F.col("status") != "pass").alias("checks_not_passed"))
    sources = freshness.select(
        F.regexp_replace("table_name", "^src_", "").alias("table_name"), F.col("status").alias("freshness"))
    summary = reduce(DataFrame.unionByName, counts)
    return summary.join(not_passed, "table_name", "left").join(sources, "table_name", "left").select(
        "layer", "table_name", "row_count",
        F.coalesce("checks_not_passed", F.lit(0)).alias("checks_not_passed"), "freshness")


# Checks configured by name only, built by their purpose ------------------------


def transaction_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze transactions whose amount breaks the allowed limits (error level)."""
    wh = _wh(spark, source_dir)
    rows = Q.transaction_limits(wh.bronze("transactions"))
    return _graded(wh, "transaction_limits", rows)


def referential_integrity_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts of every foreign key of the facts and the account dimension."""
    wh = _wh(spark, source_dir, store_layers=True)
    tables = {
        "fact_transactions": wh.fact_transactions(),
        "fact_account_balances": wh.fact_account_balances(),
        "dim_account": wh.dim_account(), "dim_customer": wh.dim_customer(),
        "dim_product": wh.dim_product(), "dim_location": wh.dim_location(),
        "dim_date": wh.dim_date(),
    }
    return Q.referential_integrity_full(spark, tables)


def balance_reconciliation_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of any status whose balance disagrees with deposit plus completed
    transactions by more than 1.00."""
    wh = _wh(spark, source_dir)
    rows = Q.balance_reconciliation_full(wh.dim_account(), wh.fact_transactions())
    return _graded(wh, "balance_reconciliation_full", rows)


def consistent_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose dimension balance differs from their last running balance."""
    wh = _wh(spark, source_dir)
    rows = Q.consistent_balances(wh.dim_account(), G.account_running_balances(
        wh.dim_account(), wh.bronze("dates"), wh.bronze("transactions"), wh.clock.as_of))
    return _graded(wh, "consistent_balances", rows)


def customer_metric_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose delivered account counts or volume disagree with the warehouse."""
    wh = _wh(spark, source_dir)
    rows = Q.customer_metric_consistency(
        wh.bronze("customers"), wh.dim_account(), wh.fact_transactions())
    return _graded(wh, "customer_metric_consistency", rows)


def metric_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose volume in the customer metrics and the transaction fact differ by
    more than 5 percent (warning level)."""
    wh = _wh(spark, source_dir)
    rows = Q.metric_variance(wh.customer_metrics(), wh.fact_transactions(), wh.bronze("dates"))
    return _graded(wh, "metric_variance", rows, warn_if=10, severity="warn")


# Further reports --------------------------------------------------------------


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts without a transaction in the 90 days up to the reporting date."""
    wh = _wh(spark, source_dir)
    return R.dormant_accounts(wh.dim_account(), wh.bronze("transactions"), wh.bronze("dates"),
                              wh.clock.as_of)


def segment_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of customers moving from one segment to another across their versions."""
    return R.segment_migrations(_wh(spark, source_dir).dim_customer_history())


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys that belong to one person, by shared customer ids and emails."""
    return identity_groups(_wh(spark, source_dir).raw("customers"))


def impossible_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions made farther from the customer's previous one than 900 km an hour allow."""
    wh = _wh(spark, source_dir)
    return travel_alerts(wh.raw("transactions"), wh.bronze("locations"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first transactions: how many customers transact in each later month."""
    wh = _wh(spark, source_dir)
    return R.customer_cohort_retention(wh.bronze("transactions"), wh.bronze("dates"))


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per day, 7 days and 30 days, from stored daily summaries."""
    wh = _wh(spark, source_dir)
    table = VersionedTable(spark, f"{wh.store_dir}/silver/daily_customer_sketches")
    sketches = daily_customer_sketches(table, wh.raw("transactions"), wh.bronze("transactions"))
    return active_customers(sketches, wh.bronze("dates"))


def uncovered_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed withdrawals that exceeded the account's funds at that time."""
    wh = _wh(spark, source_dir)
    return R.uncovered_withdrawals(wh.raw("transactions"), wh.raw("accounts"), wh.bronze("products"))


def account_statements(spark: SparkSession, source_dir: str, issued: dt.datetime = MID_2025) -> DataFrame:
    """Monthly statements per account, with the closing balances issued before later changes.

    Statements of the months before ``issued`` are stored as they were at that time and
    kept, unless the transactions delivered by then were replaced. Later deliveries restate
    the stored statements from the earliest month that they change.
    """
    wh = _wh(spark, source_dir)
    table = MonthlyTable(
        spark, f"{wh.store_dir}/gold/account_statements", T.StructType.fromDDL(S.STATEMENT_SCHEMA), "month",
        gathered=False)
    past = wh.raw("transactions").where(F.col("ingestion_timestamp") < F.lit(issued))
    found = Deliveries(
        VersionedTable(spark, f"{wh.store_dir}/gold/issued_statements"), past, "ingestion_timestamp", stored_batch="through")
    first_issue = found.stored
    if first_issue is None:
        then = _wh(spark, source_dir, ingested_before=issued)
        rows = S.statements(_movements(then)).where(F.col("month") < F.lit(issued.date()))
        through = past.agg(F.max("ingestion_timestamp")).first()[0]
        first_issue = found.commit(rows.withColumn("through", F.lit(through).cast("timestamp")), past)
        table.replace(first_issue)
    found.done()
    return S.with_issued_balances(S.update_statements(table, _movements(wh)), first_issue)


def _movements(wh: Warehouse) -> DataFrame:
    return S.monthly_movements(wh.dim_account(), wh.bronze("dates"), wh.bronze("transactions"), wh.clock.as_of)


def settlement_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type: how pending transactions ended, how long that took and how old the others are."""
    return times_to_settle(_wh(spark, source_dir).raw("transactions"))
