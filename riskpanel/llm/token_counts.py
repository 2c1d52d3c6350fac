"""Token counts with a cache of the contents counted before."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.arrays import text_slices
from riskpanel.llm.frames import free_name
from riskpanel.llm.tokens import word_encoder

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file: counts made with other versions of the file don't match it."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def content_digest(text: Column) -> Column:
    """16 bytes that stand for a text; null is the empty text."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts; a folder that doesn't exist yet is an empty cache."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(folder) if there else spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Adds ``n_bytes`` and ``n_tokens`` of each row's whole text to ``docs``.

    Contents are known by digest.  Those that the table in the folder ``cache``
    lacks for this version of the tokenizer are encoded once each, however many
    rows repeat them, and appended to it; every row then gets its count from the
    cache.  Null counts as the empty text, which has 0 tokens.  An empty table
    gives no rows.  Columns of ``docs`` named ``n_bytes`` or ``n_tokens`` are
    replaced, all others stay.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "body"):
                counts = pa.array(word_encoder(tokenizer).counts(rows.column("body")), pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column("content"), pa.array([version] * len(counts)), counts], ["content", "tokenizer", "n_tokens"])

    known = read_cache(spark, cache).where(F.col("tokenizer") == version)
    contents = docs.select(content_digest(F.col(text)).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    misses = contents.dropDuplicates(["content"]).join(known.select("content"), "content", "left_anti")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    stored = free_name("stored", docs)
    # Two runs at the same time may both have stored a content.
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias(stored))
    key = free_name("content", docs)
    sized = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"), key: content_digest(F.col(text))}).drop("n_tokens")
    return sized.join(counts.withColumnRenamed("content", key), key).drop(key).withColumnRenamed(stored, "n_tokens")
