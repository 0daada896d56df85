"""How pending transactions end and how long that takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.facts import MONEY_SUM
from ledgerlake.sources.store import staged

MICROS_PER_HOUR = 3_600_000_000
# Widths, in bits, of the ranges that a median is narrowed down to, one after another.
RANGE_BITS = (32, 16, 0)


def exact_medians(counts: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """The exact median per group of the whole numbers ``value``, each occurring ``n`` times.

    No group is sorted whole. The middle one or two numbers are looked for by rank: first
    among ranges of 2**32 numbers, then among the 65,536 parts of the range found, then
    among that part's numbers. So every step sorts a bounded list of counts, whatever the
    size of the group. Null keys form groups. Returns the keys and ``median``.
    """
    total = F.sum(n)
    wanted = counts.groupBy(*keys).agg(
        F.array_distinct(F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1)).alias("ranks")).select(
        *keys, F.lit(0).cast("long").alias("within"), F.explode("ranks").alias("rank"))
    within = F.lit(0).cast("long")
    for bits in RANGE_BITS:
        w = wanted.select(*[F.col(k).alias(f"w_{k}") for k in keys], F.col("within").alias("w_within"), "rank")
        same = F.col("within") == F.col("w_within")
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"w_{k}"))
        parts = counts.select(*keys, within.alias("within"), F.shiftright(value, bits).alias("part"), n)
        sizes = parts.join(w, same, "left_semi").groupBy(*keys, "within", "part").agg(F.sum(n).alias("size"))
        by_part = Window.partitionBy(*keys, "within").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        ends = sizes.withColumn("end", F.sum("size").over(by_part))
        skipped = F.col("end") - F.col("size")
        wanted = ends.join(w, same & (F.col("rank") > skipped) & (F.col("rank") <= F.col("end"))).select(
            *keys, F.col("part").alias("within"), (F.col("rank") - skipped).alias("rank"))
        within = F.shiftright(value, bits)
    return wanted.groupBy(*keys).agg(F.avg("within").alias("median"))


def settlement_times(deliveries: DataFrame) -> DataFrame:
    """Outcome and duration of transactions that were first delivered as pending.

    A transaction is settled by its first later version with another status; without one
    its outcome is 'Pending' and it is aged up to the last delivery. Versions are ordered
    by ``updated_at``, then by delivery. Returns one row per type and outcome.
    """
    version = [F.col("updated_at"), F.col("ingestion_timestamp"), F.col("transaction_status").alias("status")]
    settled = F.col("transaction_status") != "Pending"
    pending = deliveries.groupBy("transaction_id").agg(
        F.min(F.struct(*version, "transaction_type", "transaction_amount")).alias("opened"),
        F.min(F.when(settled, F.struct(*version))).alias("closed")).where("opened.status = 'Pending'")
    last = deliveries.select(F.max("ingestion_timestamp")).scalar()
    micros = F.unix_micros(F.coalesce("closed.updated_at", last)) - F.unix_micros("opened.updated_at")
    keys = ["transaction_type", "outcome"]
    counts = staged(pending.select(
        "opened.transaction_type", F.coalesce("closed.status", F.lit("Pending")).alias("outcome"),
        micros.alias("micros"), "opened.transaction_amount").groupBy(*keys, "micros").agg(
        F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").cast(MONEY_SUM).alias("amount")), "settlement_times")
    medians = exact_medians(counts, keys, "micros", "n").select(
        *[F.col(k).alias(f"m_{k}") for k in keys], (F.col("median") / MICROS_PER_HOUR).alias("median_hours"))
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        (F.max("micros") / MICROS_PER_HOUR).alias("max_hours"))
    same = F.col("transaction_type").eqNullSafe(F.col("m_transaction_type")) & (F.col("outcome") == F.col("m_outcome"))
    return totals.join(medians, same).select(*keys, "transactions", "total_amount", "median_hours", "max_hours")
