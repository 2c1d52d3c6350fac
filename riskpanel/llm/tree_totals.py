"""Totals over every subtree of a forest, by parallel tree contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize


def coin(depth: Column, node: Column, turn: int, bits: int) -> Column:
    """Whether a node may leave its chain this turn: by one bit of its depth after the other, later by chance."""
    return (F.shiftright(depth, turn) if turn < bits else F.xxhash64(node, F.lit(turn))).bitwiseAND(1) == 1


def contract(live: DataFrame, count: int, turn: int, bits: int) -> DataFrame:
    """Rakes all leaves, whose sums go to their parents, and marks every other node of the unary chains as spliced out."""
    leaf, spots = F.col("children") == 0, range(count)
    gone = [F.sum(F.when(leaf, F.col(f"own{i}") + F.col(f"owed{i}"))).alias(f"raked{i}") for i in spots]
    only = F.max(F.when(~leaf, F.struct("depth", "id", *(f"owed{i}" for i in spots)))).alias("child")
    below = live.where("parent is not null").groupBy("parent").agg(*gone, only, F.count_if(~leaf).alias("left"))
    met = live.join(below.withColumnRenamed("parent", "id"), "id", "left")
    splice = F.col("parent").isNotNull() & (F.col("left") == 1) & coin(F.col("depth"), F.col("id"), turn, bits) & ~coin(F.col("child.depth"), F.col("child.id"), turn, bits)
    sums = [(F.col(f"own{i}") + F.coalesce(f"raked{i}", F.lit(0))).alias(f"own{i}") for i in spots]
    state = F.when(leaf, "raked").when(splice, "spliced").otherwise("live").alias("state")
    return met.select("id", "parent", "depth", F.coalesce("left", F.lit(0)).alias("children"), *sums, *(f"owed{i}" for i in spots), "child", state)


def rejoin(step: DataFrame, count: int) -> DataFrame:
    """The live nodes, each child of a spliced node now below that node's parent, which it owes the spliced node's sums."""
    spots = range(count)
    moved = step.where("state = 'spliced'").select("child.id", F.col("parent").alias("above"), *((F.col(f"own{i}") + F.col(f"owed{i}")).alias(f"more{i}") for i in spots))
    owed = [(F.col(f"owed{i}") + F.coalesce(f"more{i}", F.lit(0))).alias(f"owed{i}") for i in spots]
    return step.where("state = 'live'").join(moved, "id", "left").select(
        "id", F.coalesce("above", "parent").alias("parent"), "depth", "children", *(f"own{i}" for i in spots), *owed)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums the whole-numbered columns ``values`` over the subtree of every node, the node included.

    ``nodes`` has ``id`` (unique), ``parent`` (null for a root), ``depth``, which grows by one from
    parent to child, and ``children``, the number of child nodes.  Each turn rakes all leaves
    and splices about half of each unary chain out, so the number of turns grows with the
    logarithm of the tree's size, also where it is one long chain.  Then the turns are walked back: a
    spliced node's total is its own sum at that time and what its only child had below it.
    Children are summed before they meet, so a node may have any number of them.  Every turn is written to
    the shared folder.  Returns ``id`` and the totals; null values count as 0, and an empty table gives an empty one.
    """
    spots = range(len(values))
    bits = (nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    own = [F.coalesce(F.col(v).cast("long"), F.lit(0)).alias(f"own{i}") for i, v in enumerate(values)]
    live = nodes.select("id", "parent", "depth", "children", *own, *(F.lit(0).cast("long").alias(f"owed{i}") for i in spots))
    steps = []
    while not steps or not steps[-1].where("state = 'live'").isEmpty():
        steps.append(materialize(contract(rejoin(steps[-1], len(values)) if steps else live, len(values), len(steps), bits), "contraction"))
    totals = None
    for step in reversed(steps):
        known = step.where("state = 'raked'").select("id", *(f"own{i}" for i in spots))
        if totals is not None:
            later = totals.select(F.col("id").alias("below"), *(F.col(f"own{i}").alias(f"sum{i}") for i in spots))
            whole = [(F.col(f"own{i}") + F.col(f"child.owed{i}") + F.col(f"sum{i}")).alias(f"own{i}") for i in spots]
            spliced = step.where("state = 'spliced'").join(later, F.col("child.id") == F.col("below")).select("id", *whole)
            known = materialize(totals.unionByName(known).unionByName(spliced), "totals")
        totals = known
    return totals.select("id", *(F.col(f"own{i}").alias(v) for i, v in enumerate(values)))
