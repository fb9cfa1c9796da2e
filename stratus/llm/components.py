"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node that each node sees.

    ``larger`` moves the neighbours above a node, otherwise the node itself and
    those below it.  Alternating both turns every component into one star.
    """
    if larger:
        seen = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = seen.join(lowest, "a")
    moved = joined.where("b > a" if larger else "b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.unionAll(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: any ordered type) to its component's smallest node.

    Returns (node, root), one row per node that has an edge to another node.
    Rounds grow with the logarithm of the component sizes.  A node with very
    many neighbours is reduced map-side and its join partition can be split.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
            ).distinct()
        state = new
        edges = materialize(_stars(_stars(edges, larger=True), larger=False))
