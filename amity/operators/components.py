"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of an edge.

    Each pass hangs a node's larger neighbours, then its smaller ones, under the smallest node
    around it, which shortens paths quickly: long chains take about log(length) passes.  The
    edges never grow in number.  A pass only needs minima per node, which combine before the
    shuffle, and joins that adaptive execution can split at a hub.  Edges with a null end and
    loops are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = cut_lineage(links.filter(edges[a].isNotNull() & edges[b].isNotNull() & (F.col("high") != F.col("low"))).distinct())
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        hung = ends.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        inner = hung.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = cut_lineage(inner.union(least).distinct())
    roots = links.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
