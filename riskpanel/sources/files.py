"""Readers and writers for landed files: header CSV extracts, JSON documents and API pages.

These turn files as they land (CSV extracts, one JSON document per weather
request, one JSON response per API page) into the tables the jobs read, and
write published tables back out as CSV or partitioned JSON.  Everything is a
Spark reader or writer over a folder, so it scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel import presets


def read_header_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None,
                    text_columns: tuple[str, ...] = ()) -> DataFrame:
    """A CSV extract with a header row, its columns bound by name.

    Every column is read as text first (an explicit schema would bind by
    position), then the columns in ``types`` are cast by name with ``try_cast``
    so a bad value becomes null instead of failing the job.  ``text_columns``
    (codes such as ``kode_kemendagri``) stay text so leading zeros survive.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if name in text_columns or not types or name not in types:
            cols.append(c.alias(name))
        else:
            cols.append(F.trim(c).try_cast(types[name]).alias(name))
    return raw.select(*cols)


_DAILY = T.StructType([T.StructField("time", T.ArrayType(T.StringType()))] + [
    T.StructField(v, T.ArrayType(T.DoubleType())) for v in presets.DAILY_VARIABLES])
_HOURLY = T.StructType([T.StructField("time", T.ArrayType(T.StringType()))] + [
    T.StructField(v, T.ArrayType(T.DoubleType())) for v in presets.HOURLY_VARIABLES])
_META = T.StructType([
    T.StructField("kode_kemendagri", T.StringType()), T.StructField("nama_clean", T.StringType()),
    T.StructField("nama_singkat", T.StringType()), T.StructField("tipe", T.StringType()),
    T.StructField("latitude_request", T.DoubleType()), T.StructField("longitude_request", T.DoubleType()),
    T.StructField("periode_start", T.StringType()), T.StructField("periode_end", T.StringType()),
    T.StructField("daily_variables_requested", T.ArrayType(T.StringType())),
    T.StructField("hourly_variables_requested", T.ArrayType(T.StringType())),
    T.StructField("point_id", T.LongType()),
])
WEATHER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()), T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("timezone", T.StringType()), T.StructField("elevation", T.DoubleType()),
    T.StructField("daily_units", T.MapType(T.StringType(), T.StringType())),
    T.StructField("daily", _DAILY), T.StructField("hourly", _HOURLY), T.StructField("metadata_wilayah", _META),
])


def read_weather_documents(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """A folder of landed weather documents (one multi-line JSON object per file, or one per line with its own ``file_name``).

    The declared schema keeps the scan from inferring types over every file and
    gives nulls for an absent hourly block.  ``file_name`` and ``landed_at`` come
    from the file's own metadata, and ``doc_id`` is a stable hash of name and
    landing time, so the result has the shape of the ``weather_docs`` table.
    """
    schema = T.StructType([*WEATHER_DOCUMENT_SCHEMA.fields, *([T.StructField("file_name", T.StringType())] if lines else [])])
    docs = spark.read.schema(schema).option("multiLine", not lines).json(path)
    meta = F.col("_metadata")
    name = F.col("file_name") if lines else meta["file_name"]
    return docs.select(
        F.xxhash64(meta["file_path"] if not lines else name, meta["file_modification_time"]).alias("doc_id"),
        name.alias("file_name"),
        meta["file_modification_time"].cast("timestamp_ntz").alias("landed_at"),
        *[F.col(c) for c in WEATHER_DOCUMENT_SCHEMA.fieldNames()],
    )


def read_api_pages(spark: SparkSession, path: str, source: str, page_limit: int,
                   offset_pattern: str = r"page_skip_(\d+)\.json$") -> DataFrame:
    """A folder of landed API responses, one whole file per page.

    The page offset is read from the file name (``page_skip_<offset>.json`` by
    default); the result has the shape of the ``flood_pages`` table.
    """
    pages = spark.read.text(path, wholetext=True)
    meta = F.col("_metadata")
    offset = F.regexp_extract(meta["file_name"], offset_pattern, 1)
    return pages.select(
        F.xxhash64(meta["file_path"], meta["file_modification_time"]).alias("page_id"),
        F.lit(source).alias("source"),
        F.when(offset != "", offset.cast("long")).alias("page_offset"),
        F.lit(page_limit).cast("int").alias("page_limit"),
        meta["file_modification_time"].cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def attach_provenance(payloads: DataFrame, points: DataFrame, regions: DataFrame, start: Column, end: Column,
                      key: str = "point_id") -> DataFrame:
    """Adds the ``metadata_wilayah`` provenance block to each payload row.

    The block records the region, the requested coordinates, the period and the
    requested variables.  Points join by key; the fixed region dimension is
    broadcast.
    """
    reg = F.broadcast(regions.select("kode_kemendagri", "nama_clean", "nama_singkat", "tipe"))
    pts = points.select(key, "kode_kemendagri", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    joined = payloads.join(pts, key, "left").join(reg, "kode_kemendagri", "left")
    block = F.struct(
        F.col("kode_kemendagri"), F.col("nama_clean"), F.col("nama_singkat"), F.col("tipe"),
        F.col("_lat").alias("latitude_request"), F.col("_lon").alias("longitude_request"),
        F.date_format(start, "yyyy-MM-dd").alias("periode_start"), F.date_format(end, "yyyy-MM-dd").alias("periode_end"),
        F.array(*[F.lit(v) for v in presets.DAILY_VARIABLES]).alias("daily_variables_requested"),
        F.array(*[F.lit(v) for v in presets.HOURLY_VARIABLES]).alias("hourly_variables_requested"),
        F.col(key).alias("point_id"),
    )
    return joined.withColumn("metadata_wilayah", block).drop("_lat", "_lon", "nama_clean", "nama_singkat", "tipe")


def write_weather_documents(docs: DataFrame, path: str) -> None:
    """Writes one JSON document per line, with its ``file_name``; an existing ``path`` is an error.

    Null fields, such as an absent hourly block, are left out; nulls within arrays keep their place.
    """
    docs.select("file_name", *WEATHER_DOCUMENT_SCHEMA.fieldNames()).write.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the table as header CSV files; by default an existing ``path`` is an error."""
    df.write.mode(mode).option("header", True).csv(path)


def write_json_by(df: DataFrame, path: str, key: str, mode: str = "errorifexists") -> None:
    """Writes the table as JSON lines, one folder per value of ``key``; an existing ``path`` is an error."""
    df.write.mode(mode).partitionBy(key).json(path)
