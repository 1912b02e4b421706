"""Connected components of a large graph, by alternating star operations.

Every round joins each node to the least neighbour it has seen, so hubs and
long chains shrink to stars in a few rounds. Edges stay distributed and are
written to the shared folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.store import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Join every node's larger (or smaller) neighbours to the least of its neighbours and itself."""
    if larger:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges
    least = (sides.groupBy("a").agg(F.min("b").alias("least"))
             .select(F.col("a").alias("node"), F.least("a", "least").alias("root")))
    joined = sides.join(least, F.col("a") == F.col("node"))
    moved = (joined.where("b > a") if larger else joined).select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b`` (long), the root being the component's least node.

    Self-loops are ignored; an empty graph has no components.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "component-edges")
    digest = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == digest:
            break
        digest = now
        stars = written(_star(_star(stars, larger=True), larger=False), "component-edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
