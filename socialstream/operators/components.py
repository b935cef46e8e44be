"""Connected components of an undirected graph, by alternating star contractions.

The algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond" (SoCC 2014): rounds of
*large-star* (every node links its larger neighbours to its smallest
neighbour) and *small-star* (every node links its smaller neighbours and
itself to the smallest of them) shrink every component to a star around its
smallest node in O(log^2 n) rounds; the loop ends when a round changes
nothing.  Each step is one aggregation and one join, so no component is ever
gathered in one task.  The aggregated side of each join is checkpointed:
adaptive execution splits a skewed key (a hub with many neighbours) only
where neither side of the join is itself grouped by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.session import cut_lineage


def _normalized(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as ``(lo, hi)`` with ``lo < hi``, deduplicated."""
    return (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(
        F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")),
        F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
    )))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    smallest = cut_lineage(adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    linked = adj.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalized(linked, "a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """With ``lo < hi`` in every edge, the smaller neighbours of ``hi`` are its ``lo`` values."""
    smallest = cut_lineage(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    linked = edges.join(smallest, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )
    return _normalized(linked, "a", "b")


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free fingerprint of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("lo", "hi")), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Component of every vertex: ``vertex, component`` (the smallest vertex in it).

    Vertices are all ids in ``src`` and ``dst``; an edge from a vertex to
    itself only makes the vertex exist.
    """
    edges = edges.select(src, dst)
    vertices = edges.select(F.explode(F.array(src, dst)).alias("vertex")).distinct()
    current = cut_lineage(_normalized(edges, src, dst))
    state, before = _state(current), None
    while state != before:
        current = cut_lineage(_small_star(cut_lineage(_large_star(current))))
        state, before = _state(current), state
    # Converged: every component is a star (smallest vertex, each other vertex).
    labels = current.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    return vertices.join(labels, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )
