"""Connected groups of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.session import ensure_checkpoint_dir


def connected_groups(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b), the smallest node it is connected with: ``node``, ``group``.

    In turns, every node is tied to the smallest node around it and its larger
    neighbours are tied to that node as well, until nothing changes.  The number of turns grows with the logarithm of
    the longest chain.  Minima are taken before the shuffle, so a node with very many neighbours costs no more than others.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of a node go to the smallest node around it.
        both = links.select("node", "to").union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        # Smaller neighbours of a node, and the node itself, go to the smallest of them.
        low = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(low, "node")
        links = small.select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
                             F.col("least").alias("to")).where("node <> to").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy("node").agg(F.min("to").alias("group")).union(
                links.select(F.col("to").alias("node"), F.col("to").alias("group")).distinct())
        state = now
