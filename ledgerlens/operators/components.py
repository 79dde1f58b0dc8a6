"""Connected components of a table of links, without gathering any component.

Alternating large-star and small-star steps: each step points the neighbours
of a node at the smallest node it knows, by one partial aggregation and one
join. A component of any size is only ever handled link by link, and the number
of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import materialize


def _star(ends: DataFrame, keep) -> DataFrame:
    """Point each kept neighbour ``v`` of ``u`` at the smallest of ``u`` and its neighbours."""
    least = ends.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return ends.join(least, "u").where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame, left: str, right: str, folder: str) -> DataFrame:
    """The component of every linked node, as ``(node, component)``.

    ``links`` holds one undirected link per row; repeated links, both
    directions and links of a node to itself are fine, and a link with a null
    end is ignored. The component is the smallest node in it. Nodes without a
    link to another node do not appear. Every step is written below
    ``folder``, a fresh folder on storage that all executors share.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = materialize(edges, f"{folder}/links-0")
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state, step = now, step + 1
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = _star(both, F.col("v") > F.col("u"))
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
        small = _star(down, F.col("v") != F.col("m")).union(
            down.groupBy("u").agg(F.min("v")))
        edges = materialize(small.distinct(), f"{folder}/links-{step}")
