"""A SparkSession configured the way the jobs expect: UTC session time zone,
adaptive execution with skew-join splitting, and Parquet timestamps read as
instants."""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Let a join on (account_key, date_key) reuse an input already hash-partitioned
    # by account_key, shuffling only the other side.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Free a query's exchanged rows when it ends. Otherwise they stay on disk until the
    # driver collects garbage, and a run of many steps keeps those of all of them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
