"""Web archives: pages written as WARC files, and a Spark data source that reads them.

Writing is a plain Spark text write, one record per row, so the files go wherever
Spark can write and a lost task is simply run again. The data source plans one
partition per file, takes over filters on header columns, reads each record's
header first and skips the payload of records that the filters exclude.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from ledgerlake.llm.common import stored

BREAK = "\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as archives write it: 32 capital letters and digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def archive_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html) with what their records say about them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty payload;
    rows without a page_id are responses that nothing refers to.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload.cast("binary")).alias("digest"),
                         F.octet_length(payload).alias("bytes"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("page_id").alias("n"))
    # Stored, so that Spark knows its size and leaves the pages where they are while it is small.
    repeated = stored(first.where("n > 1").drop("n"), "repeated_payloads")
    records = pages.join(repeated, "digest", "left")
    again = (F.col("bytes") >= least_bytes) & (F.col("page_id") > F.col("first"))
    return records.withColumn("refers_to", F.when(again, F.col("first"))).drop("first")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the result of ``archive_records`` as WARC 1.1 files, each compressed with gzip."""
    revisit = F.col("refers_to").isNotNull()
    http = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"
    block = F.concat(F.lit(http), F.when(revisit, "").otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        # Not in the standard, which allows further fields: the size that a revisit leaves out.
        "WARC-Payload-Length": F.col("bytes").cast("string"),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    head = F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines)
    record = F.concat(head, F.lit(BREAK * 2), block)
    records.select(record.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
          "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "payload_length": "WARC-Payload-Length",
          "refers_to": "WARC-Refers-To"}


class ArchiveFile(InputPartition):
    """One file of an archive folder."""


class WarcReader(DataSourceReader):
    """Reads the records of WARC files; see ``WarcSource``."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, []

    def _store(self):
        from pyarrow import fs

        if match := re.match("s3[an]://", self.path):
            # Spark's names for what Arrow calls s3.
            return fs.FileSystem.from_uri("s3://" + self.path[match.end():])
        if "://" in self.path or self.path.startswith("file:"):
            return fs.FileSystem.from_uri(self.path.replace("file:/", "file:///", 1) if "://" not in self.path else self.path)
        return fs.LocalFileSystem(), self.path

    def pushFilters(self, filters):
        """Take over equality filters on header columns; Spark applies the others."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in FIELDS and isinstance(f, EqualTo | In):
                self.wanted.append((FIELDS[name], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            elif not (name == "record_type" and isinstance(f, IsNotNull)):
                yield f

    def partitions(self):
        from pyarrow import fs

        store, path = self._store()
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        files = [f.path for f in found if f.is_file and not f.base_name.startswith((".", "_"))]
        return [ArchiveFile(f) for f in sorted(files)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, _ = self._store()
        rows, held = [], 0
        with io.BufferedReader(store.open_input_stream(partition.value), 1 << 20) as file:
            for fields, payload in self._records(file):
                rows.append([fields.get(name) for name in FIELDS.values()] + [payload])
                held += len(payload or b"") + 500
                if held > 1 << 23:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows) -> pa.RecordBatch:
        kinds = [pa.string()] * len(FIELDS) + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [*FIELDS, "payload"])

    def _records(self, file) -> Iterator[tuple[dict[str, str], bytes | None]]:
        """Header fields and payload of every wanted record; others are skipped over."""
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name] = value.strip()
            size = int(fields.get("Content-Length", 0))
            wanted = all(fields.get(name) in values for name, values in self.wanted)
            if wanted and self.with_payload:
                block = file.read(size)
                http = fields.get("Content-Type", "").startswith("application/http")
                yield fields, block.partition(b"\r\n\r\n")[2] if http else block
            else:
                while size:
                    size -= len(file.read(min(size, 1 << 20))) or size
                if wanted:
                    yield fields, None


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record.

    With the option payload = false only headers are read, and payload is null.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return ", ".join(f"{name} string" for name in FIELDS) + ", payload binary"

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the WARC files in a folder, with filters taken over by the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
