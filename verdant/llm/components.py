"""Connected components of a large edge table by alternating star contraction.

Each round points every node at its smallest neighbour, first from the larger side of its
edges, then from the smaller side, until each component is one star around its smallest
id. Neighbour minima are ordinary aggregates, and joins split busy nodes at run time, so
neither a component nor a node with a third of all edges has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has long columns ``a`` and ``b``; returns each node once as ``id`` with its ``component``.

    ``component`` is the smallest id reachable, the node itself included. Repeated edges,
    loops and nulls in either column change nothing; nodes known only from them are left out.
    """
    shared_dir(edges.sparkSession)
    stars = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    stars = stars.filter("a is not null and b is not null and a <> b").distinct().checkpoint()
    mark = None
    while (seen := _mark(stars)) != mark:
        mark = seen
        stars = _small_star(_large_star(stars)).checkpoint()
    inner = stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return inner.unionByName(stars.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())


def _mark(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id next to that node."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("least")).withColumnRenamed("hi", "node").checkpoint()
    joined = stars.join(least, stars["lo"] == least["node"], "left")
    return joined.select("hi", F.coalesce("least", "lo").alias("lo")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    stars = stars.checkpoint()
    least = stars.groupBy("hi").agg(F.min("lo").alias("least")).checkpoint()
    others = stars.join(least, "hi").filter("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return least.select("hi", F.col("least").alias("lo")).unionByName(others).distinct()
