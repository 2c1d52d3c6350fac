"""The trie of all conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.frames import free_name
from riskpanel.llm.tree_totals import subtree_totals
from riskpanel.session import materialize

BLOCK = 1_024
WORD = r"[^\x20\x09-\x0D]+"


def earlier_blocks(rows: DataFrame, key: str, block: str, totals: dict[str, Column], add) -> DataFrame:
    """What ``totals`` come to over all blocks of a key before each one, for every block but its first."""
    sums = rows.groupBy(key, block).agg(*(value.alias(name) for name, value in totals.items()))
    before = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(key, block, *(add(name).over(before).alias(name) for name in totals)).where(F.col(next(iter(totals))).isNotNull())


def turn_places(turns: DataFrame, order: list[str], key: str = "conv_id", turn: str = "turn", place: str = "place") -> DataFrame:
    """Adds ``place``, the number of turns before each one in its conversation.

    Null turn numbers come first; rows of one number stand in the order of the columns ``order``.  A
    long conversation is numbered in blocks of 1,024 turn numbers, so it doesn't pass through one task.
    """
    block, before = free_name("block", turns), free_name("before", turns)
    dealt = turns.withColumn(block, F.floor(F.col(turn) / BLOCK))
    offsets = earlier_blocks(dealt, key, block, {before: F.count("*")}, F.sum)
    within = F.row_number().over(Window.partitionBy(key, block).orderBy(turn, *order))
    known = offsets.select(F.col(key).alias("_" + key), F.col(block).alias("_" + block), before)
    found = dealt.withColumn(place, within - 1).join(known, (F.col(key) == F.col("_" + key)) & F.col(block).eqNullSafe(F.col("_" + block)), "left")
    return found.withColumn(place, F.col(place) + F.coalesce(before, F.lit(0))).drop(block, "_" + key, "_" + block, before)


def joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted ids of each node with commas, one row for each node and batch."""
    for batch in batches:
        if batch.num_rows:
            parts = [batch.column(n).to_numpy() for n in ("depth", "one", "two")]
            starts = np.flatnonzero(np.any([np.diff(p, prepend=p[0] ^ 1) != 0 for p in parts], axis=0))
            ids = batch.column("conv_id")
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), ids.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*(pa.array(p[starts]) for p in parts), ids.take(pa.array(starts)), pc.binary_join(lists, ",")], ["depth", "one", "two", "first", "ids"])


def hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feeds each node's runs to one hash, in order; holds no more than a batch of them."""
    node, digest, names = None, None, ["depth", "one", "two", "ends_sha256"]

    def result(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    for batch in batches:
        done = []
        for *now, ids in zip(*(batch.column(n).to_pylist() for n in ("depth", "one", "two", "ids"))):
            if now == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = now, hashlib.sha256(ids.encode())
        if done:
            yield result(done)
    if node:
        yield result([(*node, digest.hexdigest())])


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The hash of a list is sequential, so one task makes it, but from long runs of ids that were sorted and joined before.
    """
    keys = ["depth", "one", "two"]
    runs = ends.repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id").mapInArrow(joined_runs, "depth long, one long, two long, first long, ids string")
    return runs.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(hashed_runs, "depth long, one long, two long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Merges conversations into a trie and measures each node's subtree.

    ``turns`` has ``conv_id`` (whole number), ``turn``, ``role`` and ``text``.  A node stands for the first
    ``depth`` turns of the conversations that share them, its members; the root, at depth 0, for all.
    ``conversations`` may name conversations without turns, which end at the root.  Null roles and
    texts are empty; rows without ``conv_id`` are left out; turns of one number, repeated rows included, follow each
    other by role and text digest.  An empty table gives no nodes.

    Returns one row for each node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of its subtree), ``saved_tokens`` (words that needn't be read again where members share
    the subtree's turns) and ``ends_sha256``, the digest of the members that end there.  Nodes are told
    apart by 128-bit hashes of their turns; texts never leave the task that reads them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null")
    hashed = known.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(role, text).alias("one"), F.xxhash64(text, role, F.lit(1)).alias("two"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = turn_places(hashed, ["role", "one", "two"]).select("conv_id", "place", "words", F.xxhash64("place", "one", "two").alias("one"), F.xxhash64("two", "place", "one").alias("two"))
    placed = materialize(placed.withColumn("block", F.floor(F.col("place") / BLOCK)), "turns")
    # A prefix's hash is that of all its turns and their places, put together block by block.
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    offsets = earlier_blocks(placed, "conv_id", "block", {"one0": F.bit_xor("one"), "two0": F.bit_xor("two")}, F.bit_xor)
    prefixes = placed.withColumns({f"{c}1": F.bit_xor(c).over(so_far) for c in ("one", "two")}).join(offsets, ["conv_id", "block"], "left")
    whole = {c: F.col(f"{c}1").bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))) for c in ("one", "two")}
    steps = prefixes.select("conv_id", (F.col("place") + 1).cast("long").alias("depth"), *(h.alias(c) for c, h in whole.items()), "words",
                            F.struct(F.col("place").cast("long").alias("depth"), *(h.bitwiseXOR(F.col(c)).alias(c) for c, h in whole.items())).alias("parent"))
    members = known.select("conv_id") if conversations is None else known.select("conv_id").unionByName(conversations.where("conv_id is not null").select("conv_id"))
    zero = F.lit(0).cast("long")
    tops = members.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select("conv_id", *(zero.alias(c) for c in ("depth", "one", "two", "words")))
    steps = materialize(steps.unionByName(tops, allowMissingColumns=True), "prefixes")

    node = F.struct("depth", "one", "two")
    nodes = steps.groupBy("depth", "one", "two").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"), F.min("parent").alias("parent"))
    nodes = nodes.select(node.alias("id"), "parent", "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    nodes = materialize(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("children"))
    nodes = materialize(nodes.join(children, "id", "left").fillna(0, ["children"]).withColumn("n_leaves", (F.col("children") == 0).cast("long")), "nodes")
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])

    ends = ends_digests(steps.groupBy("conv_id").agg(F.max(node).alias("end")).select("end.*", "conv_id")).select(node.alias("id"), "ends_sha256")
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(totals, "id").join(ends, "id", "left").join(above, "parent", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
