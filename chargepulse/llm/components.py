"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargepulse.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node around it.

    ``edges`` has rows ``a < b``.  With ``larger`` each node hands its larger
    neighbours over, else its smaller ones and itself.
    """
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = near.groupBy("a").agg(F.min("b").alias("low"))
        out = near.join(low, "a").filter("b > a").select(F.least("a", "low").alias("x"), F.col("b").alias("y"))
    else:
        low = edges.groupBy("b").agg(F.min("a").alias("low"))
        out = edges.join(low, "b").select(F.col("low").alias("x"), F.explode(F.array("a", "b")).alias("y"))
    return out.filter("x < y").distinct().select(F.col("x").alias("a"), F.col("y").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; root is its component's smallest node.

    ``edges`` has two columns of equal, ordered type; direction, repeated edges
    and loops do not matter.  Large and small stars alternate until nothing
    changes, a number of passes logarithmic in the diameter.  Each pass is
    written to the shared work folder, which cuts the lineage.
    """
    a, b = edges.columns
    now = materialize(
        edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct(), "edges"
    )
    stamp = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == stamp:
            break
        stamp = seen
        now = materialize(_star(_star(now, True), False), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.union(now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
