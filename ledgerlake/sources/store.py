"""Stored tables on plain Parquet.

No table format with MERGE (Delta, Iceberg, Hudi) is assumed, and Spark cannot
overwrite a Parquet directory that the same plan reads. So every write of a
stored table goes to a new folder, and a version becomes visible only once its
one-row commit record is written after the data. A job that dies half-way leaves
a folder that readers ignore. Of several commits with one version number the last
one counts, so repeating a commit is safe, also while another session reads.

Layout::

    {path}/data/{version}-{id}/part-*.parquet
    {path}/commits/{version}-{id}/part-*.parquet     (one row)
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("folder", T.StringType()),
        T.StructField("source_mark", T.StringType()),
    ]
)


def storage_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints and stored state.

    Taken from the session: the checkpoint directory (``spark.checkpoint.dir``)
    or, when none is set, the SQL warehouse folder. Jobs never pick a
    machine-local temporary folder themselves.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "no shared storage folder: set spark.checkpoint.dir to a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of job ``name``."""
    return f"{storage_root(spark)}/ledgerlake/{name}/run-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it ran.
    """
    path = new_run_path(df.sparkSession, f"stages/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder for tables that later sessions go on with.

    It is ``ledgerlake.warehouse.dir`` if the session sets that, else the checkpoint
    directory. Spark gives every session its own sub-folder of the latter, so the
    tables lie beside those.
    """
    root = spark.conf.get("ledgerlake.warehouse.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        own = spark.sparkContext.getCheckpointDir()
        root = own.rstrip("/").rpartition("/")[0] if own else storage_root(spark)
    return root.rstrip("/")


def source_home(spark: SparkSession, source_dir: str) -> str:
    """The fixed folder of everything stored for the extracts in ``source_dir``."""
    source = source_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9.]+", "_", source.rpartition("/")[2])
    return f"{warehouse_root(spark)}/ledgerlake/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


class VersionedTable:
    """A Parquet table that is replaced by writing a new committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _last_commit(self, at_most: int | None = None):
        """The record of the greatest version (not above ``at_most`` when given), or None."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/commits/*")
        except AnalysisException:
            return None
        if at_most is not None:
            commits = commits.filter(F.col("version") <= at_most)
        return commits.agg(F.max(F.struct(*_COMMIT_SCHEMA.names))).first()[0]

    def latest_version(self, at_most: int | None = None) -> int | None:
        """Greatest committed version (not above ``at_most`` when given), or None."""
        last = self._last_commit(at_most)
        return None if last is None else last.version

    def source_mark(self) -> str | None:
        """What the latest commit says about the source rows that it holds."""
        last = self._last_commit()
        return None if last is None else last.source_mark

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given (default: latest committed) version, or None if there is none."""
        last = self._last_commit(version)
        if last is None or version not in (None, last.version):
            return None
        return self.spark.read.parquet(f"{self.path}/data/{last.folder}")

    def commit(
        self, df: DataFrame, version: int | None = None, source_mark: str | None = None,
        stepwise: tuple[str, ...] = (),
    ) -> DataFrame:
        """Write ``df`` as a new version (or replace ``version``) and return it read back.

        Reading back cuts the lineage: later steps start from the stored files. Whole
        numbers and dates named in ``stepwise`` are stored as differences from row to row,
        which takes little room where they rise in even steps.
        """
        if version is None:
            version = (self.latest_version() or 0) + 1
        folder = f"{version:08d}-{uuid.uuid4().hex}"
        writer = df.write.option("compression", "zstd")
        if stepwise:
            # The second version of the format has this encoding, for columns without a dictionary.
            writer = writer.option("parquet.writer.version", "v2").options(
                **{f"parquet.enable.dictionary#{name}": "false" for name in stepwise})
        writer.parquet(f"{self.path}/data/{folder}")
        record = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc), folder, source_mark)], _COMMIT_SCHEMA
        )
        record.coalesce(1).write.parquet(f"{self.path}/commits/{folder}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/data/{folder}")


def publish(spark: SparkSession, df: DataFrame, path: str, stepwise: tuple[str, ...] = ()) -> DataFrame:
    """Replace the stored table at ``path`` with ``df``; returns the stored rows."""
    return VersionedTable(spark, path).commit(df, stepwise=stepwise)
