"""Ingest of landed pages from a paged open-data API of flood counts.

A landed page is one JSON response.  Its records sit in an array whose place
depends on the source (the root, ``data``, ``data.rows``, ``result.items`` ...).
The ingest finds that array, keeps each source's pages up to its first short
page, rejects sources that returned a page without any record array, types the
records and drops exact duplicates (retried pages repeat records).

The body is parsed once into a variant only to find where the array is; the
array itself is read with ``from_json`` and string-typed fields so a code
written as ``3201.0`` keeps its text exactly as written.  :func:`page_summary`
does this; everything else starts from its rows, which jobs write once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel import presets
from riskpanel.functions.codes import whole_number

REJECT_NO_ARRAY = "no_record_array"


def record_array_paths() -> list[str]:
    """JSON paths searched for the record array, in order: root, top-level keys, nested keys."""
    paths = ["$"] + [f"$.{k}" for k in presets.RECORD_ARRAY_KEYS]
    for container in presets.RECORD_CONTAINER_KEYS:
        paths += [f"$.{container}.{k}" for k in presets.RECORD_NESTED_KEYS]
    return paths


_RAW_RECORD = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in presets.FLOOD_RECORD_COLUMNS]))


def locate_records(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``array_path`` (index into :func:`record_array_paths`, null when no array)
    and ``records_json``, the text of the record array (null when none)."""
    paths = record_array_paths()
    v = F.try_parse_json(F.col(body))
    found = F.coalesce(*[
        F.when(F.try_variant_get(v, p, "array<variant>").isNotNull(), F.lit(i)) for i, p in enumerate(paths)
    ])
    with_idx = pages.withColumn("array_path", found)
    text = F.when(F.col("array_path") == 0, F.col(body))
    for i, p in enumerate(paths[1:], start=1):
        text = text.when(F.col("array_path") == i, F.get_json_object(F.col(body), p))
    return with_idx.withColumn("records_json", text)


def page_summary(pages: DataFrame) -> DataFrame:
    """Per landed page: where its array is, how many records it holds, and their fields as text.

    Exact repeats of a listing row are not removed here: they change neither a
    source's short-page cut nor its rejection, and their records are dropped by
    the record de-duplication, so raw bodies are never shuffled.
    """
    located = locate_records(pages.select(
        "page_id", "source", "page_offset", "page_limit", "fetched_at", "body"))
    return located.select(
        "page_id", "source", "page_offset", "page_limit", "fetched_at", "array_path",
        F.json_array_length("records_json").alias("n_records"),
        F.from_json("records_json", _RAW_RECORD).alias("records"),
    )


def source_summary(summary: DataFrame) -> DataFrame:
    """Per source: whether any page lacks a record array, and the first short offset."""
    short = F.col("n_records") < F.col("page_limit")
    return summary.groupBy("source").agg(
        F.max(F.col("array_path").isNull()).alias("has_page_without_array"),
        F.min(F.when(F.col("array_path").isNotNull() & short, F.col("page_offset"))).alias("last_offset"),
    )


def kept_pages(summary: DataFrame) -> DataFrame:
    """Pages of accepted sources up to and including the source's first short page.

    Every landing at a kept offset stays (a retried page repeats records, which the
    record de-duplication removes); stray pages beyond the short page are dropped.
    The cut is made on offsets alone.  Records then meet it by source and offset, so
    the pages of one large source never gather in one task.
    """
    sources = source_summary(summary).where(~F.col("has_page_without_array"))
    offsets = summary.select("source", "page_offset").distinct().join(sources, "source").where(
        F.col("last_offset").isNull() | (F.col("page_offset") <= F.col("last_offset")))
    return summary.join(offsets.select("source", "page_offset"), ["source", "page_offset"], "left_semi")


def rejected_sources(summary: DataFrame) -> DataFrame:
    """Sources rejected whole because one of their pages has no record array."""
    return source_summary(summary).where(F.col("has_page_without_array")).select(
        F.lit("flood_pages").alias("table_name"), F.col("source").alias("item"),
        F.lit(REJECT_NO_ARRAY).alias("reason"))


def typed_records(kept: DataFrame) -> DataFrame:
    """One typed row per record of the kept pages (duplicates not yet removed)."""
    rec = kept.select("source", F.explode("records").alias("r"))
    r = F.col("r")
    return rec.select(
        "source",
        whole_number(r["id"]).alias("id"),
        whole_number(r["kode_provinsi"], "int").alias("kode_provinsi"),
        r["nama_provinsi"].alias("nama_provinsi"),
        r["kode_kabupaten_kota"].alias("kode_kabupaten_kota"),
        r["nama_kabupaten_kota"].alias("nama_kabupaten_kota"),
        whole_number(r["jumlah_banjir"]).alias("jumlah_banjir"),
        r["satuan"].alias("satuan"),
        whole_number(r["tahun"], "int").alias("tahun"),
    )


def flood_records(summary: DataFrame) -> DataFrame:
    """The ingested flood records: one row per distinct record of each accepted source."""
    return typed_records(kept_pages(summary)).dropDuplicates()


def record_balance(summary: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Accounts for every landed record of each source.

    A record is rejected with its source, stray on a page beyond the last short one, a duplicate of one
    that counts already, ``unreadable`` (per source, as given, with how many are ``distinct``) or counted.  Listing rows that repeat a page count once.
    """
    pages = summary.select("page_id", "source", "page_offset", "page_limit", "array_path", "n_records").dropDuplicates(["page_id"])
    records = F.coalesce(F.sum("n_records"), F.lit(0))
    landed = pages.groupBy("source").agg(records.alias("landed"), F.max(F.col("array_path").isNull()).alias("out"))
    kept = kept_pages(pages).groupBy("source").agg(records.alias("kept"))
    all_of = landed.join(kept, "source", "left").join(unreadable, "source", "left").fillna(0, ["kept", "distinct", "unreadable"])
    counts = {"stray": F.col("landed") - F.col("kept"), "duplicates": F.col("kept") - F.col("distinct"), "unreadable": F.col("unreadable"), "counted": F.col("distinct") - F.col("unreadable")}
    zero = F.lit(0).cast("long")
    return all_of.select("source", "landed", F.when(F.col("out"), F.col("landed")).otherwise(zero).alias("rejected"),
                         *(F.when(F.col("out"), zero).otherwise(n).alias(name) for name, n in counts.items()))


def ingest_manifest(summary: DataFrame) -> DataFrame:
    """Per accepted source: page size, pages used, records kept, last fetch and record columns."""
    kept = kept_pages(summary)
    page_stats = kept.groupBy("source").agg(
        F.max("page_limit").alias("page_limit"),
        F.count_distinct(F.when(F.col("n_records") > 0, F.col("page_offset"))).alias("pages"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    records = typed_records(kept).dropDuplicates().groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    columns = F.array(*[F.lit(c) for c in presets.FLOOD_RECORD_COLUMNS])
    return page_stats.join(records, "source", "left").select(
        "source", F.col("page_limit").cast("int").alias("page_limit"), "pages",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.col("last_fetched_at").cast("timestamp_ntz").alias("last_fetched_at"),
        columns.alias("columns"),
    )
