"""Exact comparison of all pairs within groups of rows, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.components import connected_components
from riskpanel.llm.frames import whole_groups
from riskpanel.session import materialize

# Which pairs of a table's rows are linked, for one range of rows after the other.
Links = Callable[[int, int], np.ndarray]
BLOCK_ROWS = 1_000
FILTER_BITS, PIECE_BITS = 1 << 26, 1 << 15


def local_components(alike: np.ndarray) -> np.ndarray:
    """Smallest row number that each row of a symmetric table of links reaches."""
    labels = np.arange(len(alike))
    while True:
        lower = np.minimum(labels, np.where(alike, labels, len(alike)).min(axis=1, initial=len(alike)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def count_links(rows: DataFrame, alike: Callable[[pa.Table], Links]) -> DataFrame:
    """Compares all pairs of rows of the same ``cluster``.

    ``rows`` has ``id``, ``cluster``, ``copies`` and what ``alike`` needs; that
    function gets a table of rows and returns another that tells which pairs within a range of them are linked.  A cluster of
    more than a thousand rows is cut into blocks by hash, and each pair of blocks is
    a task of its own, so no task holds more than two blocks and pairs are never
    written out.  Returns ``id``, ``root`` (a row it is connected to, or itself) and
    ``n_links``, the copies of the rows linked to it, in one row for each comparison of blocks.
    """
    sizes = rows.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    # Blocks vary in size about the mean, as rows go to them by hash.
    dealt = rows.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    keys = ["cluster", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            changed = np.zeros(table.num_rows, bool)
            changed[0] = True
            columns = {name: table[name].combine_chunks().to_numpy(zero_copy_only=False) for name in [*keys, "block", "copies"]}
            for key in keys:
                changed[1:] |= columns[key][1:] != columns[key][:-1]
            starts = np.flatnonzero(changed).tolist()
            roots, counts, links = np.arange(table.num_rows), np.zeros(table.num_rows, np.int64), alike(table)
            for lo, hi in zip(starts, [*starts[1:], table.num_rows]):
                linked, block = links(lo, hi), columns["block"][lo:hi]
                np.fill_diagonal(linked, False)
                roots[lo:hi] = lo + local_components(linked)
                if columns["low"][lo] != columns["high"][lo]:
                    linked = linked & (block[:, None] != block)  # pairs within a block are counted where it meets itself
                counts[lo:hi] = linked @ columns["copies"][lo:hi]
            ids = table["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, ids.take(pa.array(roots)), pa.array(counts)], ["id", "root", "n_links"])

    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, root long, n_links long")


def probably_in(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``chosen``, and a few others.

    The keys' hashes fill a bitmap of 8 MB at most, whatever the number of keys, so every task can have it.  With a
    million keys about one other row in 60 passes; with hundreds of millions, all may.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = chosen.select(spot.alias("spot")).groupBy(F.floor(F.col("spot") / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.col("spot") % PIECE_BITS).alias("bits"))
    place = spot % PIECE_BITS
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.floor(spot / PIECE_BITS) == F.col("piece")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bits), found, "left_semi")


def verified_groups(members: DataFrame, links: DataFrame, payload: DataFrame, alike: Callable[[pa.Table], Links], bulky: bool = False) -> DataFrame:
    """Turns candidate links between contents into exact groups and counts.

    ``members`` has each row's ``id`` (the same only for equal rows) and ``content`` (a number that equal rows share),
    ``links`` pairs of contents ``a`` and ``b`` that may be alike, and ``payload`` what
    ``alike`` compares, by ``id``.  All pairs within a connected cluster of candidates are
    compared, so a pair that no candidate link names still counts if its cluster holds both.
    If most of the payload is ``bulky`` and in no cluster, it is left out before rows are shuffled.
    Returns ``id``, ``content``, ``component`` and ``n_links`` for each row of ``members``.
    """
    clusters = connected_components(links).select(F.col("id").alias("content"), F.col("component").alias("cluster"))
    # One row stands for each content; only those in a cluster are compared.
    contents = members.groupBy("content").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).join(clusters, "content", "left")
    contents = materialize(contents.where("copies > 1 or cluster is not null"), "contents")
    chosen = materialize(contents.where("cluster is not null").withColumnRenamed("first_id", "id"), "compared")
    rows = (probably_in(payload, chosen, "id") if bulky else payload).join(chosen, "id").dropDuplicates(["content"]).drop("id").withColumnRenamed("content", "id")
    verified = materialize(count_links(rows, alike), "verified")
    groups = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = verified.groupBy("id").agg(F.sum("n_links").alias("linked"))
    known = contents.join(groups.withColumnRenamed("id", "content"), "content", "left").join(counts.withColumnRenamed("id", "content"), "content", "left")
    n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
    known = materialize(known.select("content", "component", n_links.alias("n_links")), "groups")
    return members.join(known, "content", "left").select("id", "content", F.coalesce("component", "content").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
