"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.sources.summary_store import work_table


def _towards_smallest(edges: DataFrame, everyone: bool) -> DataFrame:
    """Link the neighbours of each node, and the node itself, to the smallest of them.

    ``everyone`` False considers smaller neighbours only, True all of them but
    moves only the larger ones. Minima combine before the shuffle, so a node
    with very many neighbours costs one row per task.
    """
    pairs = edges.union(edges.select("high", "low")) if everyone else edges.select("high", "low")
    pairs = pairs.toDF("node", "other")
    least = pairs.groupBy("node").agg(F.min("other").alias("root"))
    least = least.select("node", F.least("node", "root").alias("root"))
    moved = pairs.join(least, "node")
    if everyone:
        moved = moved.where("other > node").select("root", F.col("other").alias("high"))
    else:
        moved = moved.select("root", F.col("other").alias("high")).union(least.select("root", F.col("node").alias("high")))
    return moved.where("root < high").toDF("low", "high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its component, for all nodes but the roots themselves.

    ``edges`` has two columns of comparable ids; self-links, repeated and
    reversed edges are fine. Alternates two steps that keep components and pull
    every node towards its smallest one, until nothing changes; the number of
    steps grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low < high").distinct()
    seen = None
    while True:
        edges = work_table(_towards_smallest(_towards_smallest(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = now
