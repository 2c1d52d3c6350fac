"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each id of ``links`` (``a``, ``b``): a distributed union-find.

    Each round hangs every node's larger neighbours, and then its smaller ones,
    below the smallest of them, until each component is a star around its smallest
    id.  That takes about as many rounds as the logarithm of the longest path.
    Returns ``id`` and ``component``; links from a node to itself name components of
    one node, null ends are ignored, and repeated links count once.  Each round is
    written to the shared folder, so a lost executor costs no earlier round.
    """
    ends = links.where("a is not null and b is not null")
    down = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = materialize(down, "links")
    alone = down.where("a = b").select("b")
    stars = down.where("a > b")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        # Done when no centre hangs below another node and every node has one centre.
        tangled = stars.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").unionByName(stars.join(stars.select(F.col("b").alias("a")), "a", "left_semi").select("a"))
        if tangled.isEmpty():
            break
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    centres = stars.select("b").unionByName(alone).distinct().join(members.select(F.col("id").alias("b")), "b", "left_anti")
    return members.unionByName(centres.select(F.col("b").alias("id"), F.col("b").alias("component")))
