"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.store import staged

# A key with more than this share of all rows is looked up in a broadcast table.
HEAVY_SHARE = 1 / 1000


def with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the least ``value`` of all rows with the same ``key``.

    Keys that hold more than a thousandth of the rows, fewer than a thousand, are
    looked up in a broadcast table, so that no task gets all rows of such a key.
    """
    least = rows.groupBy(key).agg(F.min(value).alias(name), F.count(F.lit(1)).alias("_rows"))
    heavy = least.where(F.col("_rows") > HEAVY_SHARE * rows.count()).select(key, F.col(name).alias("_heavy"))
    looked = rows.join(F.broadcast(heavy), key, "left")
    rest = looked.where("_heavy IS NULL").drop("_heavy").join(least.drop("_rows"), key)
    return looked.where("_heavy IS NOT NULL").withColumnRenamed("_heavy", name).unionByName(rest)


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the node's least neighbour.

    With ``larger_only`` every neighbour that is larger than the node moves, else
    the node itself and its smaller neighbours do.
    """
    if larger_only:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = with_least(sides, "a", "b", "least").where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        moved = with_least(sides, "a", "b", "least").select("b", "least").toDF("a", "b").union(
            sides.groupBy("a").agg(F.min("b").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node of its component for every node of ``edges`` (a, b).

    Returns (node, component); an edge from a node to itself counts for nothing. Rows
    are re-pointed to ever smaller neighbours until each node but the least has one
    edge, to the least; the number of passes grows with the logarithm of the longest
    path. Only minima are gathered per node, never lists of neighbours, and each pass
    is written to the shared folder.
    """
    edges = edges.select("a", "b").where("a <> b")
    while True:
        edges = staged(_towards_least(staged(_towards_least(edges, True), "components"), False), "components")
        # Done when every node has one edge, to a node that has none.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("edges"), F.lit(0).alias("roots")).union(
            edges.select("b", F.lit(0), F.lit(1)))
        open_ends = ends.groupBy("node").agg(F.sum("edges").alias("edges"), F.max("roots").alias("roots"))
        if open_ends.where("edges + roots > 1").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
