"""Connected components of a table of links, by alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.stored import stored


def _stars(links: DataFrame, towards: str) -> DataFrame:
    """Link the neighbours of every node to its smallest one.

    ``"larger"`` moves the neighbours above a node, ``"smaller"`` those
    below it and the node itself. Minimums are combined before the
    shuffle, so a node with very many neighbours is no bottleneck.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if towards == "smaller":
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if towards == "larger":
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is a centre or linked to a single centre only, so that another round would change nothing."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("centre")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("centre").alias("centre")).where("up + centre > 1").count() == 0


def connected(links: DataFrame) -> DataFrame:
    """Component of every linked node: (``node``, ``component``), the component's smallest node.

    ``links`` has the integer columns ``a`` and ``b``. Nodes linked to
    nothing but themselves don't appear. Each round is written to the
    session's shared folder.
    """
    links = links.select("a", "b").where("a <> b")
    while True:
        links = stored(_stars(_stars(links, "larger"), "smaller"), "stars")
        if _settled(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
