"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import saved


def components(edges: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Edges with different values in the ``scope`` columns belong to separate graphs.  Each pass
    links every node and its neighbours to the smallest of them, first from the small end,
    then from the large end, until the edges no longer change; the number of passes grows
    with the logarithm of the longest path.  A node with very many edges is only a join key
    here, never a collected group.
    """
    scope = scope or []
    now = saved(_pairs(edges, scope))
    before, after = None, _mark(now, scope)
    while before != after:
        now = saved(_link_small(_link_large(now, scope), scope))
        before, after = after, _mark(now, scope)
    roots = now.select(*scope, F.col("b").alias("node")).distinct()
    return now.select(*scope, F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _mark(edges: DataFrame, scope: list[str]) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b", *scope).cast("decimal(38,0)"))).first())


def _pairs(edges: DataFrame, scope: list[str]) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).select(
        *scope, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _link_large(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Larger neighbours of each node point at the smallest node around it."""
    both = edges.unionByName(edges.select(*scope, F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(*scope, "a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _pairs(both.filter("b > a").join(least, [*scope, "a"]).select(
        *scope, F.col("b").alias("a"), F.col("low").alias("b")), scope)


def _link_small(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of those."""
    least = edges.groupBy(*scope, "a").agg(F.min("b").alias("low"))
    moved = edges.join(least, [*scope, "a"]).select(*scope, F.col("b").alias("a"), F.col("low").alias("b"))
    return _pairs(moved.unionByName(least.select(*scope, "a", F.col("low").alias("b"))), scope)
