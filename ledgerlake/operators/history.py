"""Type-2 snapshot history of customer records.

A snapshot run compares each key's source row with the key's open version:
a key without one opens a version at its ``updated_at``; a strictly later
``updated_at`` closes the open version at that instant and opens a new one;
anything else (an equal or earlier ``updated_at``, a NULL one, or changes in
other columns alone) changes nothing.

Applying many runs in order is the same as one ordered pass per key: a
delivery opens a version exactly when its ``updated_at`` exceeds every
earlier one of the key (the open version's included). So any number of
pending runs is applied with a running maximum over the key's deliveries
and a ``lead`` to close each new version, never one Spark job per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.temporal import latest_per_key

SNAPSHOT_COLUMNS = [
    "customer_key", "customer_id", "first_name", "last_name", "email", "customer_segment",
    "is_active", "total_accounts", "active_accounts", "total_transaction_volume",
    "last_transaction_date", "updated_at",
]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + ["version_id", "valid_from", "valid_to"]


def version_id(key: str = "customer_key", ts: str = "updated_at") -> F.Column:
    """Digest of the key and the version's ``updated_at``."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col(ts).cast("string")))


def run_sources(deliveries: DataFrame, batch_col: str = "ingestion_timestamp") -> DataFrame:
    """Per key and delivery batch, the row a snapshot run of that batch would read.

    A run reads per key the row with the greatest batch up to it, then the
    greatest ``updated_at``; between two deliveries of a key that row is
    unchanged and cannot open a version, so only the key's own deliveries matter.
    """
    return latest_per_key(
        deliveries, ["customer_key", batch_col], [F.col("updated_at").desc_nulls_last()]
    )


def apply_snapshot(
    history: DataFrame | None, candidates: DataFrame, order_col: str = "ingestion_timestamp",
    now: dt.datetime | None = None, close_missing: bool = False,
) -> DataFrame:
    """Apply snapshot runs to ``history``.

    ``candidates`` holds the source row of each key per run, with
    ``order_col`` giving the run order (one row per key and run). With
    ``close_missing`` (a single run), open versions of keys absent from
    ``candidates`` are closed at ``now``. Closed versions never change.
    """
    cand = candidates.select(*SNAPSHOT_COLUMNS, F.col(order_col).alias("_ord"),
                             F.lit(False).alias("_open"))
    if history is not None:
        open_v = history.filter(F.col("valid_to").isNull())
        closed = history.filter(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
        seeds = open_v.select(*SNAPSHOT_COLUMNS, F.lit(None).cast(cand.schema["_ord"].dataType)
                              .alias("_ord"), F.lit(True).alias("_open"))
        events = seeds.unionByName(cand)
    else:
        open_v, closed = None, None
        events = cand

    w_prior = Window.partitionBy("customer_key").orderBy(
        F.col("_ord").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("updated_at").over(w_prior)
    accepted = events.withColumn("_prior", prior_max).filter(
        ~F.col("_open") & F.col("updated_at").isNotNull()
        & (F.col("_prior").isNull() | (F.col("updated_at") > F.col("_prior")))
    )
    w_next = Window.partitionBy("customer_key").orderBy("_ord")
    new_versions = accepted.select(
        *SNAPSHOT_COLUMNS, version_id().alias("version_id"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w_next).alias("valid_to"),
    )
    if open_v is None:
        return new_versions

    first_new = accepted.groupBy("customer_key").agg(F.min("updated_at").alias("_close_at"))
    reopened = open_v.select(*HISTORY_COLUMNS).join(first_new, "customer_key", "left")
    close_at = F.col("_close_at")
    if close_missing:
        present = candidates.select("customer_key").distinct().withColumn("_present", F.lit(True))
        reopened = reopened.join(present, "customer_key", "left")
        close_at = F.coalesce(
            close_at, F.when(F.col("_present").isNull(), F.lit(now).cast("timestamp"))
        )
    updated_open = reopened.withColumn("valid_to", close_at).select(*HISTORY_COLUMNS)
    return closed.unionByName(updated_open).unionByName(new_versions)


def customer_snapshot(
    history: DataFrame | None, deliveries: DataFrame, batch_col: str = "ingestion_timestamp"
) -> DataFrame:
    """Apply every delivery batch in ``deliveries`` as one snapshot run each, in order."""
    return apply_snapshot(history, run_sources(deliveries, batch_col), batch_col)


def snapshot_hard_deletes(
    history: DataFrame, source: DataFrame, now: dt.datetime,
    batch_col: str = "ingestion_timestamp",
) -> DataFrame:
    """One snapshot run from an extract in which missing keys count as deleted.

    ``source`` may hold several deliveries per key; the run reads per key the
    latest (greatest ``batch_col``, then ``updated_at``). Open versions of keys
    absent from it are closed at ``now``.
    """
    one = latest_per_key(
        source, ["customer_key"],
        [F.col(batch_col).desc(), F.col("updated_at").desc_nulls_last()],
    )
    return apply_snapshot(history, one, batch_col, now=now, close_missing=True)
