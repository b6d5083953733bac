"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.texts import written


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them: its larger neighbours, or else
    the smaller ones and the node itself."""
    if larger_only:
        ends = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = ends.join(smallest, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(smallest.select("node", "least"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and label of every node in ``links`` (columns a, b); the label is the smallest node
    reachable. Alternately linking larger and smaller neighbours to the smallest one turns each
    component into a star in a few rounds, whatever its size, with no node's links in one task."""
    links, before = links.toDF("a", "b").where("a <> b"), None
    while True:
        links = written(_to_smallest(_to_smallest(links, True), False), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.union(links.select("b", "b").distinct())
