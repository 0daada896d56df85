"""Structured Streaming jobs over transaction deliveries.

Deliveries arrive as Parquet files. Each micro-batch is merged into a stored
per-transaction table (latest version per id), written as a new committed
version named after the batch id; a replayed batch id rewrites the same
version from the same predecessor, so restarting from the checkpoint neither
loses nor duplicates rows. Totals and per-account counts are then updated
only for the day/type groups and accounts the batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.temporal import event_gaps, latest_per_key
from ledgerlake.sources.schemas import TRANSACTIONS
from ledgerlake.sources.store import VersionedTable



def _newest_first() -> list:
    return [F.col("ingestion_timestamp").desc(), F.col("updated_at").desc_nulls_last()]


def read_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Transaction deliveries under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def merge_latest(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The per-id table after a batch: for each id, its newest version among the
    stored row and the batch rows (greatest ingestion_timestamp, then updated_at).

    A row older than the stored one for its id does not replace it. This is a
    single window over stored and batch rows, so no derived input is joined
    back onto itself.
    """
    if stored is None:
        return latest_per_key(batch, ["transaction_id"], _newest_first())
    return latest_per_key(stored.unionByName(batch), ["transaction_id"], _newest_first())


def batch_winners(merged: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch rows that the merge kept (they inserted or replaced an id)."""
    keys = ["transaction_id", "ingestion_timestamp"]
    cond = [merged[k] == batch[k] for k in keys] + [
        merged["updated_at"].eqNullSafe(batch["updated_at"])
    ]
    return merged.join(batch.select(*keys, "updated_at").distinct(), cond, "left_semi")


class _BatchTables:
    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        self.spark = spark
        self.root = root
        self.tables = {n: VersionedTable(spark, f"{root}/{n}") for n in names}

    def staged(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The micro-batch written to the shared staging folder and read back.

        Later steps join it with stored tables several times; reading it from
        files gives them one plain, stable input, and a replayed batch id
        simply rewrites the same folder.
        """
        path = f"{self.root}/incoming/batch={batch_id:08d}"
        batch.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)

    def previous(self, name: str, batch_id: int) -> DataFrame | None:
        t = self.tables[name]
        v = t.latest_version(at_most=batch_id)
        return None if v is None else t.read(v)

    def commit(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        return self.tables[name].commit(df, version=batch_id + 1)


def _start(stream: DataFrame, handler, checkpoint: str):
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_upsert_transactions(
    spark: SparkSession, source_path: str, table_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a per-transaction table current from a delivery stream; returns the table.

    Runs until every available file is processed, then stops; rerunning with
    the same checkpoint resumes after the last committed batch.
    """
    tables = _BatchTables(spark, table_root, ["transactions"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = tables.staged(batch, batch_id)
        merged = merge_latest(tables.previous("transactions", batch_id), batch)
        tables.commit("transactions", merged, batch_id)

    query = _start(read_deliveries(spark, source_path, max_files_per_trigger), handle, checkpoint)
    query.awaitTermination()
    return tables.tables["transactions"].read()


def _daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date_key", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("fee_amount").cast("decimal(38,2)").alias("total_fees"),
        F.count_if(F.col("transaction_status") == "Completed").alias("completed"),
    )


def _null_safe_groups(df: DataFrame, groups: DataFrame, cols: list[str], how: str) -> DataFrame:
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(groups[c])
        cond = term if cond is None else cond & term
    return df.join(groups, cond, how)


def stream_daily_totals(
    spark: SparkSession, source_path: str, table_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-day, per-type totals kept current from a delivery stream; returns the totals.

    Each transaction counts once, in its newest version. A batch recomputes
    only the (date_key, type) groups that its winning rows enter or that the
    rows they replace leave; other groups are carried over unchanged.
    """
    tables = _BatchTables(spark, table_root, ["transactions", "totals"])
    keys = ["date_key", "transaction_type"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = tables.staged(batch, batch_id)
        stored = tables.previous("transactions", batch_id)
        merged = tables.commit("transactions", merge_latest(stored, batch), batch_id)
        winners = batch_winners(merged, batch)
        touched = winners.select(*keys)
        if stored is not None:
            replaced = stored.join(winners.select("transaction_id"), "transaction_id", "left_semi")
            touched = touched.unionByName(replaced.select(*keys))
        touched = touched.distinct()
        fresh = _daily_totals(_null_safe_groups(merged, touched, keys, "left_semi"))
        totals = tables.previous("totals", batch_id)
        if totals is not None:
            fresh = _null_safe_groups(totals, touched, keys, "left_anti").unionByName(fresh)
        tables.commit("totals", fresh, batch_id)

    query = _start(read_deliveries(spark, source_path, max_files_per_trigger), handle, checkpoint)
    query.awaitTermination()
    return tables.tables["totals"].read()


def _account_counts(rows: DataFrame, minutes: int) -> DataFrame:
    ids = rows.filter(F.col("account_key").isNotNull()).groupBy("account_key").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    gaps = event_gaps(rows.select("transaction_id", "account_key", "created_at"))
    rapid = gaps.filter(F.col("gap_minutes") < minutes).groupBy("account_key").agg(
        F.count(F.lit(1)).alias("rapid_transaction_count")
    )
    return ids.join(rapid, "account_key", "left").select(
        "account_key", F.col("transactions").cast("long"),
        F.coalesce("rapid_transaction_count", F.lit(0)).cast("long").alias(
            "rapid_transaction_count"
        ),
    )


def stream_rapid_transactions(
    spark: SparkSession, source_path: str, table_root: str, checkpoint: str,
    minutes: int = 5, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-account rapid-transaction counts kept current from a delivery stream.

    A batch recomputes the accounts its winning rows enter or the replaced
    rows leave, from the merged per-id table; late rows thus change the gaps
    around them, and the result does not depend on arrival order.
    """
    tables = _BatchTables(spark, table_root, ["transactions", "counts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = tables.staged(batch, batch_id)
        stored = tables.previous("transactions", batch_id)
        merged = tables.commit("transactions", merge_latest(stored, batch), batch_id)
        winners = batch_winners(merged, batch)
        touched = winners.select("account_key")
        if stored is not None:
            replaced = stored.join(winners.select("transaction_id"), "transaction_id", "left_semi")
            touched = touched.unionByName(replaced.select("account_key"))
        touched = touched.filter(F.col("account_key").isNotNull()).distinct()
        fresh = _account_counts(merged.join(touched, "account_key", "left_semi"), minutes)
        counts = tables.previous("counts", batch_id)
        if counts is not None:
            fresh = counts.join(touched, "account_key", "left_anti").unionByName(fresh)
        tables.commit("counts", fresh, batch_id)

    query = _start(read_deliveries(spark, source_path, max_files_per_trigger), handle, checkpoint)
    query.awaitTermination()
    return tables.tables["counts"].read()
