"""Groups of texts whose shingle sets are alike, found by MinHash bands and verified on the full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import text_slices
from riskpanel.llm.minhash import band_count, bucket_links, signatures
from riskpanel.llm.near_blocks import Links, verified_groups
from riskpanel.session import materialize

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
BAND_ROWS = 4
# Sketches of a few dozen bytes misjudge a similarity by up to 0.1, and a leader stands for rows up to 0.05 away on either side.
SKETCH_SLACK = 0.25
COLUMNS = 4_096
PIECE_BYTES = 1 << 20


def jaccard_links(hashes: np.ndarray, bounds: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``threshold`` or more, counted on their full contents."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")  # texts stay in order
    text, hashes = text[order], hashes[order]
    first = np.ones(len(text), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[first], hashes[first]
    sizes = np.bincount(text, minlength=len(bounds) - 1)
    starts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)) != 0)
    spread = np.diff(starts, append=len(hashes))
    member = np.repeat(spread > 1, spread)  # what only one set holds is in no intersection
    text, column = text[member], np.repeat(np.arange((spread > 1).sum()), spread[spread > 1])
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [lo, lo + COLUMNS]))
        held = np.zeros((len(sizes), min(COLUMNS, int(column[-1]) + 1 - lo)), np.float32)
        held[text[part], column[part] - lo] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes - common
    return common >= threshold * union - 1e-6


def text_links(texts: pa.Array, shingles: Shingler, threshold: float) -> Links:
    """Compares the texts within one range after the other; as most are short, about a megabyte is cut into shingles at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, stop, hashes, bounds = 0, 0, None, None

    def links(lo: int, hi: int) -> np.ndarray:
        nonlocal start, stop, hashes, bounds
        if lo < start or hi > stop:
            start, stop = lo, max(hi, int(np.searchsorted(ends, ends[lo] + PIECE_BYTES)))
            hashes, bounds, _ = shingles(texts.slice(start, stop - start))
        own = bounds[lo - start : hi - start + 1]
        return jaccard_links(hashes[own[0] : own[-1]], own - own[0], threshold)

    return links


def near_texts(rows: DataFrame, shingles: Shingler, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Groups rows (``id``, ``text``) by the similarity of their texts' shingle sets; rows of one ``id`` have one text.

    Returns one row for each row given: ``id``, ``content`` (equal for equal texts),
    ``component`` (equal for all texts connected by pairs of ``threshold`` or more) and
    ``n_links``, the number of other rows with such a text.

    Equal texts are one content from the start, so copies cost nothing further.  Two
    contents at the threshold share a band with chance ``recall``.  Contents that
    share bands are compared by sketch with the leaders of their bucket, within each
    task before the shuffle and again after it, which gives clusters small enough to
    verify every pair within on the full sets.
    """
    bands = band_count(threshold, recall, BAND_ROWS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, bounds, digests = shingles(part.column("text"))
                keys, sketches = signatures(hashes, bounds, bands, BAND_ROWS)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
                raw = sketches.tobytes()
                width = bands * BAND_ROWS
                bodies = pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(digests), lists, bodies], ["id", "content", "keys", "sketch"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links rows within each bucket; of the leaders, those of the last bucket meet the next batch."""
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, content = (batch.column(c).to_numpy() for c in ("key", "content"))
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            if held is not None:
                key, content, sketch = (np.concatenate(both) for both in zip(held, (key, content, sketch)))
            ones, others, leads = bucket_links(key, sketch, threshold - SKETCH_SLACK)
            last = leads[key[leads] == key[-1]]
            held = key[last], content[last], sketch[last]
            done = leads[key[leads] != key[-1]]
            yield found(content[ones], content[others], done, key, sketch, content)
        if held is not None:
            key, content, sketch = held
            yield found(content[:0], content[:0], np.arange(len(key)), key, sketch, content)

    def found(ones, others, leads, key, sketch, content) -> pa.RecordBatch:
        blank = pa.nulls(len(ones), pa.int64())
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(ones), pa.array(content[leads])]),
                pa.concat_arrays([pa.array(others), pa.nulls(len(leads), pa.int64())]),
                pa.concat_arrays([blank, pa.array(key[leads])]),
                pa.concat_arrays([pa.nulls(len(ones), pa.binary()), pa.array([s.tobytes() for s in sketch[leads]], pa.binary())]),
            ],
            ["content", "other", "key", "sketch"],
        )

    def alike(table: pa.Table) -> Links:
        return text_links(table["text"].combine_chunks(), shingles, threshold)

    kind = rows.schema["id"].dataType.simpleString()
    measured = materialize(rows.select("id", "text").mapInArrow(measure, f"id {kind}, content long, keys array<long>, sketch binary"), "signatures")
    banded = measured.select("content", F.explode("keys").alias("key"))
    # Written tables have a known size, so what is small gets broadcast and the signatures stay where they are.
    shared = materialize(banded.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high").select("key"), "shared-bands")
    buckets = materialize(banded.join(shared, "key").distinct(), "bucket-rows")
    sketches = measured.select("content", "sketch").join(buckets.select("content"), "content", "left_semi").dropDuplicates(["content"])
    schema = "content long, other long, key long, sketch binary"
    before = materialize(buckets.join(sketches, "content").select("key", "content", "sketch").sortWithinPartitions("key").mapInArrow(link, schema), "buckets")
    leaders = before.where("other is null").select("key", "content", "sketch")
    after = leaders.repartition("key").sortWithinPartitions("key").mapInArrow(link, schema)
    links = before.unionByName(after).where("other is not null").select(F.col("content").alias("a"), F.col("other").alias("b"))
    return verified_groups(measured.select("id", "content"), links, rows.select("id", "text"), alike, bulky=True)
