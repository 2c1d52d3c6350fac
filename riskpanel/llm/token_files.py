"""Token ids as ORC files in document order, and their reader."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.llm.arrays import offsets, text_slices
from riskpanel.llm.tokens import with_end, word_encoder

STRIPE_BYTES = 64 << 20


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Writes each document's ids, ended by ``end_id``, to ORC files in ascending order of ``key``.

    A row is ``key``, ``ids`` (array of int, which ORC stores run-length encoded),
    their number ``n_tokens`` and ``part``, the number of its file in the order of keys.  Stripes carry row
    indexes and a Bloom filter on ``key``, so a reader skips the stripes that can't
    hold a document and many tasks can read one file.  Null counts as the empty
    text, which is ``end_id`` alone; rows without a key come first.  ``folder`` must not exist yet.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, bounds = with_end(*word_encoder(tokenizer).ids(rows.column("text")), end_id)
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))), pa.array(np.diff(bounds))], [key, "ids", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    coded = ordered.mapInArrow(encode, f"`{key}` {kind}, ids array<int>, n_tokens long").withColumn("part", F.spark_partition_id())
    coded.write.options(**{"compression": "zstd", "orc.stripe.size": STRIPE_BYTES, "orc.create.index": "true", "orc.bloom.filter.columns": key}).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``write_token_files``; a filter on the key reads only the stripes that may hold it."""
    return spark.read.orc(folder)


def token_index(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """Where each document lies in the stream of all ids, from the files' rows.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).  Sums run
    within each file, and one total for each file gives the ids before it.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = offsets(lists.value_lengths().to_numpy(zero_copy_only=False))
            raw = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").data.cast("B")
            sums = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("part"), pa.array(np.diff(bounds)), sums], [key, "part", "n_tokens", "ids_crc32"])

    kind = tokens.schema[key].dataType.simpleString()
    sizes = tokens.mapInArrow(digest, f"`{key}` {kind}, part int, n_tokens long, ids_crc32 long")
    # One row for each file, and so small enough for one task and for a broadcast.
    files = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = files.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    up_to = F.sum("n_tokens").over(Window.partitionBy("part").orderBy(F.col(key).asc_nulls_first(), "ids_crc32").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        sizes.withColumn("within", up_to - F.col("n_tokens"))
        .join(F.broadcast(before), "part")
        .select(key, (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
