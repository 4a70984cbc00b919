"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.sources.workspace import written_copy


def _attached_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang neighbours of every node on the smallest node of its neighbourhood.

    ``larger_only`` moves the neighbours above the node; otherwise the node and
    its neighbours below it move.
    """
    both = edges.union(edges.select(F.col("dst"), F.col("src")))
    if not larger_only:
        both = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    moved = both.join(smallest, "src")
    if larger_only:
        moved = moved.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            smallest.select("src", F.col("low").alias("dst"))
        )
    return moved.where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (src, dst) to the smallest node it is connected with.

    Returns ``id`` and ``component``.  Alternates two re-hanging steps until
    every component is a star around its smallest node, which takes a number of
    rounds logarithmic in the longest path.  Every round is written to the
    shared folder, so a lost executor costs one round at most.
    """

    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    edges = written_copy(edges.select("src", "dst").where("src <> dst").distinct())
    before = mark(edges)
    while before[0]:
        edges = written_copy(_attached_to_smallest(_attached_to_smallest(edges, True), False))
        after = mark(edges)
        if after == before:
            break
        before = after
    low = edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(low)
