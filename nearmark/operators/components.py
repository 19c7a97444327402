"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmark.operators.materialize import materialize


def _nearer(edges: DataFrame, everyone: bool) -> DataFrame:
    """Link nodes to the smallest neighbour they share.

    With ``everyone`` each node links its greater neighbours to the smallest node
    around it, otherwise itself and its smaller neighbours.
    """
    seen = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if everyone:
        seen = seen.union(edges.select("b", "a"))
    least = seen.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("least", "u"))
    joined = seen.join(least, "u")
    moved = joined.where("v > u").select("v", "least") if everyone else joined.select("v", "least").union(least.select("u", "least"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that isn't the smallest of its component, which names it.

    ``edges`` has the columns a and b.  The edges are rearranged until each node
    is linked to the smallest one alone; the number of steps grows with the
    logarithm of the number of nodes.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        edges = materialize(_nearer(_nearer(edges, everyone=True), everyone=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
