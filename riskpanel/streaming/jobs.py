"""Structured Streaming jobs that keep the monthly weather and annual flood tables current.

Both read their landed table as a file stream.  ``foreachBatch`` parses only the new rows (the expensive
part: JSON pages, weather arrays) and appends what it found to plain Parquet tables, one row for each landed
document, document and month, or page.  A batch that is replayed after a failure appends the same rows again, and
readers take one of equal keys, so a replay changes nothing.  Readers merge the rows by grouping; after the
whole input has been consumed the published table equals the batch job over the full table.

* Weather: a document's monthly partial aggregates count while it is the current landing of its file, so a
  re-landed file replaces its own, however late it lands.
* Floods: kept pages and rejected sources are derived from all pages seen, so a later short or error page
  can shorten a source or reject it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel import __version__, presets
from riskpanel.functions.measures import nonneg_sum, rate_null_if_zero
from riskpanel.operators import rollup
from riskpanel.session import checkpoint_dir
from riskpanel.sources import flood_api, tables, weather


def job_folder(spark: SparkSession, job: str, source_path: str) -> str:
    """Folder for what a job has read of one landed table, under the shared folder.

    A table that gains files keeps its folder over restarts.  One that was replaced
    under the same path has another earliest file, and so a folder of its own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path)
    first = files.agg(F.min(F.struct("modificationTime", "path", "length")).alias("first")).first().first
    key = hashlib.sha1(f"{__version__} {source_path} {first}".encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}/{key}"


def _file_stream(spark: SparkSession, path: str, max_files: int | None):
    """A file stream over a landed Parquet table given as a folder or a single file."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def follow(spark: SparkSession, job: str, path: str, found, schemas: dict[str, str], max_files: int | None) -> dict[str, DataFrame]:
    """Reads what has landed since the last run and returns all rows found so far, by table.

    ``found`` turns a batch of landed rows into the new rows of each table in ``schemas``.
    """
    folder = job_folder(spark, job, path)
    for name, schema in schemas.items():  # so that there is a table before anything has landed
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")

    def append(batch: DataFrame, _: int) -> None:
        for name, rows in found(batch).items():
            rows.write.mode("append").parquet(f"{folder}/{name}")

    stream = _file_stream(spark, path, max_files).writeStream.foreachBatch(append)
    stream.option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()}


# Weather ------------------------------------------------------------------
_LANDING_SCHEMA = "file_name string, doc_id bigint, landed_at timestamp_ntz, kode_kemendagri string, point_id bigint, periode_start date"
_PARTIAL_SCHEMA = ("doc_id bigint, kode_kemendagri string, nama_clean string, tahun int, bulan int, "
                   "p_sum double, r_sum double, h_sum double, rainy bigint, heavy bigint, p_max double, "
                   "g_max double, et0_sum double, et0_n bigint, soil_sum double, soil_n bigint, "
                   "int_sum double, int_n bigint")
_QUARANTINE_SCHEMA = "table_name string, item string, reason string"


def month_partials(daily: DataFrame, heavy_mm: float = presets.HEAVY_RAIN_MM) -> DataFrame:
    """Per document and month: the decomposable parts of the monthly weather aggregates."""
    p = F.col("precipitation_sum")
    keyed = daily.select(
        "doc_id", "kode_kemendagri", "nama_clean", F.year("tanggal").alias("tahun"),
        F.month("tanggal").alias("bulan"), *presets.DAILY_VARIABLES, "soil_moisture_0_to_7cm",
        rate_null_if_zero("precipitation_sum", "precipitation_hours").alias("intensity"),
    ).where(F.col("kode_kemendagri").isNotNull() & F.col("nama_clean").isNotNull()
            & F.col("tahun").isNotNull() & F.col("bulan").isNotNull())
    return keyed.groupBy("doc_id", "kode_kemendagri", "nama_clean", "tahun", "bulan").agg(
        F.sum(p).alias("p_sum"), F.sum("rain_sum").alias("r_sum"), F.sum("precipitation_hours").alias("h_sum"),
        F.count_if(p > 0).cast("long").alias("rainy"), F.count_if(p >= heavy_mm).cast("long").alias("heavy"),
        F.max(p).alias("p_max"), F.max("wind_gusts_10m_max").alias("g_max"),
        F.sum("et0_fao_evapotranspiration").alias("et0_sum"), F.count("et0_fao_evapotranspiration").alias("et0_n"),
        F.sum("soil_moisture_0_to_7cm").alias("soil_sum"), F.count("soil_moisture_0_to_7cm").alias("soil_n"),
        F.sum("intensity").alias("int_sum"), F.count("intensity").alias("int_n"))


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    """The monthly weather table from per-document partials."""
    def mean(s: str, n: str):
        return F.when(F.sum(n) > 0, F.sum(s) / F.sum(n))

    return partials.groupBy("kode_kemendagri", "nama_clean", "tahun", "bulan").agg(
        nonneg_sum("p_sum").cast("double").alias("precipitation_sum_mm"),
        nonneg_sum("r_sum").cast("double").alias("rain_sum_mm"),
        nonneg_sum("h_sum").cast("double").alias("precipitation_hours_total"),
        F.sum("rainy").cast("long").alias("rainy_days"),
        F.sum("heavy").cast("long").alias("heavy_rain_days_50mm"),
        F.max("p_max").alias("max_daily_precipitation_mm"),
        F.max("g_max").alias("wind_gusts_10m_max_kmh"),
        mean("et0_sum", "et0_n").alias("et0_fao_evapotranspiration_mm_avg"),
        mean("soil_sum", "soil_n").alias("soil_moisture_0_to_7cm_avg"),
        mean("int_sum", "int_n").alias("rain_intensity_mm_per_hour_avg"),
    ).select("kode_kemendagri", "nama_clean", F.col("tahun").cast("int"), F.col("bulan").cast("int"),
             *presets.WEATHER_MEASURES)


def weather_found(batch: DataFrame) -> dict[str, DataFrame]:
    """Landings, monthly partials and rejected documents of a batch, replaced documents included."""
    days = weather.daily_rows(batch)
    return {"landings": weather.landings(batch), "partials": month_partials(days), "quarantine": weather.rejected_daily_docs(batch)}


def _of_current(rows: DataFrame, keys: list[str], current: DataFrame) -> DataFrame:
    """One row for each key whose document, named by the first one, is its file's current landing."""
    ids = current.select(F.col("doc_id").cast(rows.schema[keys[0]].dataType).alias(keys[0]))
    return rows.dropDuplicates(keys).join(ids, keys[0], "left_semi").select(*rows.columns)


def weather_tables(spark: SparkSession, root: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The monthly weather and the rejected documents of all landings read so far."""
    schemas = {"landings": _LANDING_SCHEMA, "partials": _PARTIAL_SCHEMA, "quarantine": _QUARANTINE_SCHEMA}
    read = follow(spark, "weather_monthly", tables.table_path(root, "weather_docs"), weather_found, schemas, max_files)
    current = weather.merged_docs(read["landings"].dropDuplicates(["doc_id"]))
    partials = _of_current(read["partials"], ["doc_id", "kode_kemendagri", "nama_clean", "tahun", "bulan"], current)
    return monthly_from_partials(partials), _of_current(read["quarantine"], ["item"], current)


def weather_monthly_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Monthly weather kept current by a file stream over the landed weather documents."""
    return weather_tables(spark, root, max_files)[0]


def current_docs_table(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The current weather document per file name, kept by upsert as landings arrive."""
    source = tables.table_path(root, "weather_docs")
    read = follow(spark, "weather_current_docs", source, lambda batch: {"landings": weather.landings(batch)}, {"landings": _LANDING_SCHEMA}, max_files)
    return weather.publish_current_docs(weather.merged_docs(read["landings"].dropDuplicates(["doc_id"])))


# Floods -------------------------------------------------------------------
_PAGE_SCHEMA = ("page_id bigint, source string, page_offset bigint, page_limit int, fetched_at timestamp, "
                "array_path int, n_records int, records array<struct<"
                + ", ".join(f"{c}: string" for c in presets.FLOOD_RECORD_COLUMNS) + ">>")


def flood_annual_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Annual flood counts kept current by a file stream over the landed API pages.

    Repeated pages change nothing, as their records are told apart from copies anyway.
    """
    source = tables.table_path(root, "flood_pages")
    read = follow(spark, "flood_annual", source, lambda batch: {"pages": flood_api.page_summary(batch)}, {"pages": _PAGE_SCHEMA}, max_files)
    return rollup.flood_annual(flood_api.flood_records(read["pages"]), tables.region_ref(spark, root))
