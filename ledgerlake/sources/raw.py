"""Reading the raw landing tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import SOURCES


def source_path(location: str, table: str) -> str:
    """Path of one raw extract: ``{location}/src_{table}.parquet``."""
    return f"{location.rstrip('/')}/src_{table}.parquet"


def delivery_glob(location: str, table: str) -> str:
    """Glob matching every delivery file of one raw table under ``location``.

    A stream reads deliveries as the files of a folder; the glob also matches
    a single extract file, and new delivery files that land beside it.
    """
    return f"{location.rstrip('/')}/src_{table}*.parquet"


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one of the six raw tables with its declared schema.

    The schema is passed to the reader, so no file footer is sampled for
    inference, and the select + cast pins column order and types even when a
    delivery writes a column with a wider physical type.
    """
    schema, _ = SOURCES[table]
    df = spark.read.schema(schema).parquet(source_path(location, table))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All six raw tables keyed by their short name (``customers``, ...)."""
    return {name: read_source(spark, location, name) for name in SOURCES}
