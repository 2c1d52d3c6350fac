"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.near_blocks import Links, verified_groups
from riskpanel.session import materialize

BITS = 48
WINDOW = 512
PROBES = 2_000


def pass_count(rows: int, threshold: float, recall: float, window: int = WINDOW) -> int:
    """Passes after which a pair at the threshold has been in one window with chance ``recall``, if rows are evenly spread.

    Rows that agree in the first log2(rows / window) bits fit a window, and each
    random hyperplane leaves a pair on one side with chance 1 - angle / pi.
    """
    together = (1 - acos(threshold) / pi) ** max(log2(max(rows, 1) / window), 0)
    return 1 if together > recall else ceil(log(1 - recall) / log(1 - together))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, in double precision and of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # or squares of very small or large numbers get lost
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def length_runs(vectors: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Length, start and end of each run of vectors of one length."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(lengths, prepend=-1)).tolist()
    for lo, hi in zip(starts, [*starts[1:], len(lengths)]):
        yield int(lengths[lo]), lo, hi


@lru_cache(maxsize=4)
def directions(length: int, start: int, passes: int) -> np.ndarray:
    """Random directions for vectors of this length, the same in every task."""
    return np.random.default_rng([20240301, start]).standard_normal((length, passes * BITS))


def partners(units: np.ndarray, threshold: float) -> np.ndarray:
    """For each row a vector in a random direction from it, at this cosine."""
    away = np.random.default_rng(20240302).standard_normal(units.shape)
    away -= (away * units).sum(axis=1, keepdims=True) * units
    return threshold * units + sqrt(max(1 - threshold**2, 0)) * away / np.sqrt((away * away).sum(axis=1, keepdims=True))


def by_crowding(units: np.ndarray, near: int = 10) -> np.ndarray:
    """Order of the rows from the loneliest to the most crowded, by the cosine to their tenth nearest."""
    place = max(len(units) - near, 0)
    return np.argsort(np.partition(units @ units.T, place, axis=1)[:, place])


def window_pairs(units: np.ndarray, threshold: float, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with this cosine, all of those at most ``window`` rows apart among them."""
    ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo in range(0, len(units), window):
        alike = units[lo : lo + 2 * window] @ units[lo : lo + window].T >= threshold
        later, earlier = np.nonzero(np.tril(alike, -1))
        ones.append(earlier + lo)
        others.append(later + lo)
    return np.concatenate(ones), np.concatenate(others)


def lowest_rows(count: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Lowest row that each of ``count`` rows is connected to by these pairs."""
    roots = np.arange(count)
    while True:
        before = roots.copy()
        low = np.minimum(roots[ones], roots[others])
        np.minimum.at(roots, ones, low)
        np.minimum.at(roots, others, low)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links vectors whose cosine, in double precision, is ``threshold`` or more.

    Returns one row for each row of ``vectors``: ``key``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest key reachable by links, itself included) and
    ``kept`` (whether that is its own).  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and vectors of different length not with each other.

    Each pass sorts all vectors by the signs of their products with its own random
    directions, one after the other, and compares each with the next few in that
    order.  The links of all passes are united, and all pairs within a connected group are
    then compared, so a group of any density is counted in full.

    How many passes that takes depends on how crowded the vectors lie.  So two
    thousand of them get a made-up partner at the threshold, which is sorted with the rest but
    links with nothing.  Passes are added until the share ``recall`` has met its partner in each
    quarter of them, from the most crowded to the loneliest.
    """
    kind = vectors.schema[key].dataType.simpleString()
    values = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).alias("id"), values.alias("vector"))
    count = rows.count()
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    content = F.xxhash64("vector", F.size("vector"))
    # The content tells rows apart that repeat a key with another vector.
    sound = rows.where("usable").select(F.struct("id", content.alias("content")).alias("id"), "vector", content.alias("content"))
    passes = pass_count(count, threshold, recall)

    def projector(start: int, passes: int):
        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    signs = [unit_rows(batch.column("vector")[lo:hi]) @ directions(length, start, passes) > 0 for length, lo, hi in length_runs(batch.column("vector"))]
                    codes = pa.array((np.concatenate(signs).reshape(batch.num_rows, passes, BITS) @ weights).ravel())
                    bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * passes)
                    columns = [*(batch.column(c) for c in ("content", "vector", "probe")), pa.ListArray.from_arrays(bounds, codes)]
                    yield pa.RecordBatch.from_arrays(columns, ["content", "vector", "probe", "codes"])

        return project

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between contents, and a row without ``b`` for each content that met its made-up partner."""
        held = None
        for batch in batches:
            for length, lo, hi in length_runs(batch.column("vector")):
                part = batch.slice(lo, hi - lo)
                rows = part.column("content").to_numpy(), part.column("probe").to_numpy(zero_copy_only=False), unit_rows(part.column("vector"))
                if held is not None and held[2].shape[1] == length:
                    rows = tuple(np.concatenate(both) for both in zip(held, rows))
                content, probe, units = rows
                held = tuple(column[-WINDOW:] for column in rows)
                ones, others = window_pairs(units, threshold - 1e-9)
                met = content[ones[content[ones] == content[others]]]
                real = ~(probe[ones] | probe[others])
                roots = lowest_rows(len(units), ones[real], others[real])
                own = roots != np.arange(len(roots))
                ends = pa.concat_arrays([pa.array(content[roots[own]]), pa.nulls(len(met), pa.int64())])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([content[own], met])), ends], ["a", "b"])

    def alike(table: pa.Table) -> Links:
        def links(lo: int, hi: int) -> np.ndarray:
            units = unit_rows(table["vector"][lo:hi].combine_chunks())
            return units @ units.T >= threshold

        return links

    distinct = sound.select("content", "vector").dropDuplicates(["content"])
    # Contents are hashes, so the lowest are an even sample.
    sample = distinct.where(F.size("vector") > 1).orderBy("content").limit(PROBES).orderBy(F.size("vector")).toArrow()
    entries = distinct.withColumn("probe", F.lit(False))
    quarters = []
    if sample.num_rows:
        sampled, made = sample["vector"].combine_chunks(), []
        for _, lo, hi in length_runs(sampled):
            units = unit_rows(sampled[lo:hi])
            quarters += np.array_split(sample["content"].to_numpy()[lo:hi][by_crowding(units)], 4)
            made += list(partners(units, threshold))
        probes = pa.table({"content": sample["content"], "vector": pa.array(made, pa.list_(pa.float64()))})
        entries = entries.unionByName(vectors.sparkSession.createDataFrame(probes).withColumn("probe", F.lit(True)))
    links, done = None, 0
    while True:
        projected = entries.mapInArrow(projector(done, passes), "content long, vector array<double>, probe boolean, codes array<long>")
        placed = projected.select("content", "vector", "probe", F.size("vector").alias("length"), F.posexplode("codes").alias("pass", "code"))
        # The content breaks ties, so that a crowd of almost equal vectors can be split.
        order = ["pass", "length", "code", "content"]
        ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("length")
        found = materialize(ordered.mapInArrow(compare, "a long, b long"), "vector-links")
        links, done = found if links is None else links.unionByName(found), done + passes
        met = links.where("b is null").select("a").distinct().toArrow()["a"].to_numpy()
        if all(np.isin(quarter, met).sum() >= int(recall * len(quarter)) for quarter in quarters):
            break
        passes = done
    found = verified_groups(sound.select("id", "content"), links, sound.select("id", "vector"), alike)
    lowest = found.groupBy("component").agg(F.min("id.id").alias("component_id"))
    linked = found.join(lowest, "component").select("id.id", "n_links", "component_id")
    rest = rows.where(~F.col("usable")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(rest).select(F.col("id").cast(kind).alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
