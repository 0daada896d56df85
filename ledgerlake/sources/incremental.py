"""Incremental loads: select newer rows, merge them on a key, adopt schema changes.

A bronze table is kept current by one run per delivery batch. A run that
finds several pending batches applies them in one pass, which yields the same
table as applying them one by one in arrival order: every batch replaces all
stored rows of its keys, so per key only its last pending batch survives.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.store import VersionedTable


def newer_rows(source: DataFrame, target: DataFrame | None, ts_col: str) -> DataFrame:
    """Rows of ``source`` strictly later than the greatest ``ts_col`` of ``target``.

    The maximum is fetched as a one-row aggregate and applied as a literal, so
    the filter is pushed into the Parquet scan and skips old row groups. An
    empty or missing target loads everything.
    """
    if target is None:
        return source
    high = target.agg(F.max(ts_col)).first()[0]
    if high is None:
        return source
    return source.filter(F.col(ts_col) > F.lit(high))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key occurs in ``batch`` and insert the rest. Never deletes.

    Keys compare with ``=``, so a NULL key part never matches: such target
    rows always stay and such batch rows are always inserted.
    """
    kept = target.join(batch.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(batch)


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Reshape stored rows to the batch schema before a merge.

    Columns the batch gained are NULL in stored rows, columns it lost are
    dropped, and kept columns take the batch's type.
    """
    have = set(target.columns)
    return target.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in batch.schema.fields
        ]
    )


def upsert_evolving(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``upsert`` for a batch whose schema changed: stored rows adopt the batch's columns."""
    return upsert(sync_columns(target, batch), batch, keys)


def merge_pending(
    target: DataFrame, pending: DataFrame, key: str,
    batch_col: str = "ingestion_timestamp", version_col: str = "updated_at",
) -> DataFrame:
    """Apply all pending batches at once: per key, the row of its last batch with the
    greatest ``version_col`` (NULL lowest) replaces every stored row of that key.

    One window over stored and pending rows (partitioned by key) decides which
    rows stay: stored rows of keys without pending rows, and the first pending
    row of each key. Stored rows with a NULL key never match and always stay.
    Remaining ties are broken by row content.
    """
    aligned = sync_columns(target, pending)
    cols = pending.columns
    both = aligned.withColumn("_new", F.lit(0)).unionByName(pending.withColumn("_new", F.lit(1)))
    ordered = Window.partitionBy(key).orderBy(
        F.col("_new").desc(), F.col(batch_col).desc(), F.col(version_col).desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in cols],
    )
    marked = both.select(
        "*",
        # Pending rows come first, so one sort serves both columns.
        F.first("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_has_new"),
        F.row_number().over(ordered).alias("_rn"),
    )
    keep = ((F.col("_new") == 0) & (F.col(key).isNull() | (F.col("_has_new") == 0))) | (
        (F.col("_new") == 1) & (F.col("_rn") == 1)
    )
    return marked.filter(keep).select(*cols)


def bronze_state(
    source: DataFrame, key: str, batch_col: str = "ingestion_timestamp",
    version_col: str = "updated_at",
) -> DataFrame:
    """The table ``load_incremental`` leaves after applying every batch of ``source``
    to an empty target, as a DataFrame (nothing is stored).

    The first batch is kept whole and the later ones merge onto it. The first
    batch's time is an uncorrelated scalar subquery, evaluated inside the plan.
    """
    first = source.select(F.min(batch_col)).scalar()
    base = source.filter(F.col(batch_col) == first)
    pending = source.filter(F.col(batch_col) > first)
    return merge_pending(base, pending, key, batch_col, version_col)


def bronze_update(
    source: DataFrame, target: DataFrame | None, key: str,
    batch_col: str = "ingestion_timestamp", version_col: str = "updated_at",
) -> DataFrame:
    """The bronze table after one run over ``source``, as a DataFrame (no storage).

    Without a target this is ``bronze_state``; with one, the rows newer than the
    target's latest batch are merged onto it.
    """
    if target is None:
        return bronze_state(source, key, batch_col, version_col)
    pending = newer_rows(source, target, batch_col)
    return merge_pending(target, pending, key, batch_col, version_col)


def source_mark(deliveries: DataFrame) -> str:
    """Number and joint hash of rows, to tell whether rows loaded earlier are still those.

    Every column counts. Hashes are added up, as equal rows would cancel each other in an
    exclusive or; nulls are hashed by their place, as the hash of a row skips them.
    """
    columns = sorted(deliveries.columns)
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return deliveries.agg(F.concat_ws(
        ":", F.count(F.lit(1)).cast("string"), F.sum(row.cast("decimal(20,0)")).cast("string"))).first()[0]


def _add_marks(a: str | None, b: str) -> str:
    """The mark of two sets of rows together."""
    return b if a is None else ":".join(str(int(x) + int(y)) for x, y in zip(a.split(":"), b.split(":")))


class Deliveries:
    """What a stored table lacks of its source: ``stored`` and ``pending``.

    While the source's files are those of the last load, nothing is pending, and no raw row
    is read. Files that only joined them are read above the last loaded batch. If a known
    file has changed, the rows loaded before are compared by their mark: they are the same
    where deliveries were added to the file; otherwise the source was replaced, ``stored``
    is None and everything is pending.
    """

    def __init__(self, table: VersionedTable, source: DataFrame, batch_col: str, stored_batch: str | None = None):
        self.table, self.pending = table, source
        self.record = VersionedTable(table.spark, f"{table.path}/files")
        self.files = self._list(source)
        self.stored = table.read()
        if self.stored is None:
            return
        seen = self.record.read()
        seen = set() if seen is None else {tuple(row) for row in seen.collect()}
        if self.files and seen == self.files:
            self.pending = None
            return
        high = self.stored.agg(F.max(stored_batch or batch_col)).first()[0]
        batch = F.col(batch_col)
        if high is not None and (
                seen and seen < self.files or source_mark(source.filter(batch <= F.lit(high))) == table.source_mark()):
            self.pending = source.filter(batch > F.lit(high))
        else:
            self.stored = None

    def _list(self, source: DataFrame) -> set[tuple[str, int, int]]:
        """Path, size and time of every file of the source."""
        paths = [unquote(path) for path in source.inputFiles()]
        if not paths:
            return set()
        files = self.table.spark.read.format("binaryFile").load(paths)
        return {tuple(row) for row in files.select("path", "length", F.unix_micros("modificationTime")).collect()}

    def done(self) -> None:
        """Remember that all rows of the files have been loaded."""
        files = self.table.spark.createDataFrame(sorted(self.files), "path string, length long, changed long")
        self.record.commit(files.coalesce(1))

    def commit(self, rows: DataFrame, loaded: DataFrame) -> DataFrame:
        """Store the table's new rows, which hold the source rows ``loaded`` from now on."""
        before = None if self.stored is None else self.table.source_mark()
        return self.table.commit(rows, source_mark=_add_marks(before, source_mark(loaded)))


def load_incremental(
    spark: SparkSession, source: DataFrame, table_path: str, key: str,
    batch_col: str = "ingestion_timestamp", version_col: str = "updated_at",
    through: dt.datetime | None = None,
) -> DataFrame:
    """Bring the stored table at ``table_path`` up to date with ``source``; return it.

    The first run stores the earliest batch whole, repeats included. Each later
    run takes rows with ``batch_col`` strictly above the stored maximum (up to
    ``through`` when given) and merges them on ``key`` without deletes. After a
    stop, rerunning resumes from the last committed version; rerunning with
    nothing new reads no source rows and leaves the table unchanged. If the batches
    loaded before are no longer those of the source, everything is loaded anew.
    """
    deliveries = Deliveries(VersionedTable(spark, table_path), source, batch_col)
    stored, pending = deliveries.stored, deliveries.pending
    if pending is None:
        return stored
    if through is not None:
        pending = pending.filter(F.col(batch_col) <= F.lit(through))
    first = None if stored is not None else pending.agg(F.min(batch_col)).first()[0]
    if stored is not None and not pending.isEmpty():
        stored = deliveries.commit(merge_pending(stored, pending, key, batch_col, version_col), pending)
    elif first is not None:
        # The first batch is stored whole; later pending batches merge onto it in
        # the same commit.
        base, later = (pending.filter(c) for c in (F.col(batch_col) == F.lit(first), F.col(batch_col) > F.lit(first)))
        stored = deliveries.commit(merge_pending(base, later, key, batch_col, version_col), pending)
    elif stored is None:
        stored = deliveries.commit(pending.limit(0), pending.limit(0))
    if through is None:
        deliveries.done()
    return stored
