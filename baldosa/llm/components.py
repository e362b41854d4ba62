"""Connected components of a link table by alternating star contraction.

Every round replaces links by links to the smallest known neighbour: first
for the larger neighbours of each node, then for its smaller ones. A round
is two aggregations and joins on the node; minima are combined before the
shuffle and adaptive joins split a node with very many links. The link table
is checkpointed after each round, so lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baldosa.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node reachable, for every node with a smaller one.

    ``links`` has two columns of one orderable type; repeated links, links in
    either direction and links of a node to itself are fine, links with a
    null are ignored. No links give an empty table.
    """
    links = links.toDF("a", "b").where("a <> b").distinct()
    before = None
    while True:
        links = materialize(_small_star(_large_star(links)).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root")
        before = state
