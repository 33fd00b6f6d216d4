"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component (node, root); roots themselves are left out.

    ``links`` has two long columns; links with a null end are ignored.  Each round hangs the smaller
    neighbours of a node on the smallest of them, and each node on the one above its own, until only
    stars are left; the number of rounds grows with the logarithm of a component's width.  A round
    never adds links.  Rounds are written to the checkpoint folder, and a node with very many links is
    summed up before it is shuffled.
    """
    edges = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    while True:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a").select(
            F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), "low", (F.col("b") > F.col("low")).alias("moved"))
        edges = hung.join(lowest.toDF("low", "above"), "low", "left").select(
            "a", F.coalesce("above", "low").alias("b"), (F.col("moved") | F.col("above").isNotNull()).alias("moved")).checkpoint()
        if edges.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()
