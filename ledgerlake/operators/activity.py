"""Distinct customers over any days, from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.incremental import Deliveries
from ledgerlake.sources.store import VersionedTable

# 2 ** 14 registers: a standard error of 0.8 percent.
PRECISION = 14


def daily_customer_sketches(table: VersionedTable, deliveries: DataFrame, transactions: DataFrame) -> DataFrame:
    """One sketch of the customers of every business day (date_key), kept in ``table``.

    Sketches can take customers in but not out. So a run summarises anew all days that a
    transaction delivered since the last run has, or had in an earlier version, and
    keeps the others. ``transactions`` are the current rows of the ``deliveries``.
    """
    found = Deliveries(table, deliveries, "ingestion_timestamp", stored_batch="through")
    if found.pending is None:
        return found.stored
    last = found.pending.agg(F.max("ingestion_timestamp")).first()[0]
    if found.stored is not None and last is None:
        found.done()
        return found.stored
    days = transactions.where("customer_key IS NOT NULL AND date_key IS NOT NULL")
    if found.stored is not None:
        changed = deliveries.join(found.pending.select("transaction_id").distinct(), "transaction_id", "left_semi").select(
            "date_key").distinct()
        days = days.join(changed, "date_key", "left_semi")
    sketches = days.groupBy("date_key").agg(F.hll_sketch_agg("customer_key", F.lit(PRECISION)).alias("customers"))
    if found.stored is not None:
        sketches = sketches.union(found.stored.join(changed, "date_key", "left_anti").select(sketches.columns))
    stored = found.commit(sketches.withColumn("through", F.lit(last).cast("timestamp")), found.pending)
    found.done()
    return stored


def rolling_active_customers(sketches: DataFrame, dates: DataFrame) -> DataFrame:
    """Estimated distinct customers of every day, and of the 7 and 30 days that end with it.

    Every calendar day from the first to the last one with a transaction appears. There is
    one row a day, so the windows stay small whatever the number of transactions.
    """
    calendar = dates.where("full_date IS NOT NULL").select("date_key", F.col("full_date").alias("day")).distinct()
    days = calendar.join(sketches, "date_key", "left").groupBy("day").agg(
        F.hll_union_agg("customers").alias("customers"), F.count("customers").alias("n"))
    days = days.withColumn("customers", F.when(F.col("n") > 0, F.col("customers")))
    span = days.where("n > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = days.where(F.col("day").between(span.select("first").scalar(), span.select("last").scalar()))
    by_day = Window.orderBy(F.datediff("day", F.lit("2000-01-01").cast("date")))

    def active(length: int):
        union = F.hll_union_agg("customers").over(by_day.rangeBetween(1 - length, 0))
        return F.coalesce(F.hll_sketch_estimate(union).cast("double"), F.lit(0.0)).alias(f"active_{length}d")

    return days.select("day", active(1), active(7), active(30))
