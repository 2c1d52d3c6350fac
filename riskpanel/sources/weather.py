"""Landed weather documents: one archive-API response per grid point and month.

A file name can land more than once; the latest landing (largest ``landed_at``,
then largest ``doc_id``) is the current document and replaces earlier ones.
Current documents are unpacked into one row per point and day.  Their parallel
daily arrays must be equally long, otherwise the document is quarantined.  The
hourly soil-moisture block is rolled up to a daily mean within its document, before
any shuffle, so hourly readings never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.functions.codes import slugify
from riskpanel.session import materialize
from riskpanel.sources.files import attach_provenance

REJECT_UNEQUAL_DAILY = "unequal_daily_arrays"


def _latest(value: Column) -> Column:
    """The value of the latest landing: largest landed_at, then largest doc_id."""
    return F.max_by(value, F.struct(F.col("landed_at"), F.col("doc_id")))


def current_doc_ids(docs: DataFrame) -> DataFrame:
    """doc_id of the current landing of each file name (a light shuffle on file_name)."""
    return docs.select("file_name", "landed_at", "doc_id").groupBy("file_name").agg(
        _latest(F.col("doc_id")).alias("doc_id"))


def landings(docs: DataFrame) -> DataFrame:
    """One light row for each landed document."""
    meta = F.col("metadata_wilayah")
    return docs.select(
        "file_name", "doc_id", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), meta["kode_kemendagri"].alias("kode_kemendagri"),
        meta["point_id"].alias("point_id"), F.try_to_date(meta["periode_start"]).alias("periode_start"))


def merged_docs(landed: DataFrame) -> DataFrame:
    """One row per file name: its current landing, when it first landed, and how often.

    The aggregates are partial ones (max-by, min, count), so a file landing many
    times never gathers its landings in one place, and their order doesn't matter.
    """
    return landed.groupBy("file_name").agg(
        _latest(F.struct("doc_id", "landed_at", "kode_kemendagri", "point_id", "periode_start")).alias("cur"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("landings"),
    ).select(
        "file_name", "cur.doc_id", "cur.landed_at", "first_landed_at", "landings",
        "cur.kode_kemendagri", "cur.point_id", "cur.periode_start",
    )


def publish_current_docs(state: DataFrame) -> DataFrame:
    """The published current-documents table from a merged state."""
    return state.select(
        "file_name", "doc_id", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.col("first_landed_at").cast("timestamp_ntz").alias("first_landed_at"),
        F.col("landings").cast("long").alias("landings"),
        "kode_kemendagri", "point_id", "periode_start",
    )


def current_docs(docs: DataFrame) -> DataFrame:
    """Full current documents: all but those that a later landing of their file replaced.

    Few are ever replaced, so their ids, written once and therefore of known size, go to
    the documents, and the arrays stay where they are read.  Only if the ids outgrow Spark's broadcast limit are documents shuffled.
    """
    ids = docs.select("doc_id").join(current_doc_ids(docs).select("doc_id"), "doc_id", "left_anti")
    return docs.join(materialize(ids, "replaced-documents"), "doc_id", "left_anti")


def daily_arrays_equal(docs_daily: str = "daily") -> Column:
    """True when all five daily arrays are as long as ``daily.time``."""
    d = F.col(docs_daily)
    n = F.size(d["time"])
    ok = d["time"].isNotNull()
    for v in presets.DAILY_VARIABLES:
        ok = ok & d[v].isNotNull() & (F.size(d[v]) == n)
    return F.coalesce(ok, F.lit(False))


def hourly_usable(hourly: str = "hourly") -> Column:
    """True when the hourly block exists and its two arrays are equally long."""
    h = F.col(hourly)
    return F.coalesce(
        h.isNotNull() & h["time"].isNotNull() & h["soil_moisture_0_to_7cm"].isNotNull()
        & (F.size(h["time"]) == F.size(h["soil_moisture_0_to_7cm"])), F.lit(False))


def hourly_soil_by_day(docs: DataFrame) -> DataFrame:
    """One row per non-null hourly soil reading of a usable block, with its day text.

    Callers group these by document and day: the explode and the partial aggregate
    run in the same task as the scan, so hourly rows never reach a shuffle, only
    per-document-day partial sums do.
    """
    usable = docs.where(hourly_usable()).select(
        "doc_id", F.col("metadata_wilayah.point_id").alias("point_id"),
        F.col("metadata_wilayah.kode_kemendagri").alias("kode_kemendagri"),
        F.inline(F.arrays_zip(F.col("hourly.time").alias("t"), F.col("hourly.soil_moisture_0_to_7cm").alias("v"))),
    )
    return usable.where(F.col("v").isNotNull()).select(
        "doc_id", "point_id", "kode_kemendagri", F.substring("t", 1, 10).alias("day"), "v")


def soil_means(days: str, stamps: str, values: str) -> Column:
    """Mean of the non-null hourly ``values`` on each of ``days``, as an array; null for a day without any.

    ``stamps`` has each reading's day.  Where every day has its 24 hours in order, as archives
    give them, a day's readings are a slice; otherwise they are looked up by day.
    """
    hours = F.flatten(F.transform(days, lambda day: F.array_repeat(day, 24)))
    ordered = (F.col(stamps) == hours) & (F.size(F.array_distinct(days)) == F.size(days))

    def mean(readings: Column) -> Column:
        return F.try_divide(F.aggregate(readings, F.lit(0.0), lambda total, v: total + v), F.size(readings))

    in_order = F.transform(days, lambda day, i: F.when(day.isNotNull(), mean(F.array_compact(F.slice(values, i * 24 + 1, 24)))))
    by_day = F.transform(days, lambda day: mean(F.array_compact(F.filter(values, lambda v, i: F.get(stamps, i) == day))))
    return F.when(ordered, in_order).otherwise(by_day)


def rejected_daily_docs(docs: DataFrame) -> DataFrame:
    """Current documents quarantined because their daily arrays differ in length."""
    bad = docs.where(~daily_arrays_equal()).select("doc_id")
    return bad.join(current_doc_ids(docs).select("doc_id"), "doc_id", "left_semi").select(
        F.lit("weather_docs").alias("table_name"), F.col("doc_id").cast("string").alias("item"),
        F.lit(REJECT_UNEQUAL_DAILY).alias("reason"))


def landed_daily_rows(docs: DataFrame) -> DataFrame:
    """The rows of :func:`daily_rows` with ``landed_at`` of their document and ``pos``, their place in it."""
    measures = [*presets.DAILY_VARIABLES, *presets.HOURLY_VARIABLES]
    hourly = F.when(hourly_usable(), F.col("hourly"))
    compact = current_docs(docs).where(daily_arrays_equal()).select(
        "doc_id", "landed_at",
        F.col("metadata_wilayah.point_id").alias("point_id"),
        F.col("metadata_wilayah.kode_kemendagri").alias("kode_kemendagri"),
        F.col("metadata_wilayah.nama_clean").alias("nama_clean"),
        *[F.col("daily")[c].alias(c) for c in ["time", *presets.DAILY_VARIABLES]],
        F.transform(hourly["time"], lambda t: F.substring(t, 1, 10)).alias("stamps"),
        hourly["soil_moisture_0_to_7cm"].cast("array<double>").alias("readings"),
    ).withColumn("soil_moisture_0_to_7cm", soil_means("time", "stamps", "readings"))
    zipped = F.arrays_zip(*[F.col(c).alias(c) for c in ["time", *measures]])
    days = compact.select("doc_id", "landed_at", "point_id", "kode_kemendagri", "nama_clean", F.posexplode(zipped).alias("pos", "values"))
    return days.select(
        "doc_id", "landed_at", "pos", "point_id", "kode_kemendagri", "nama_clean",
        F.try_to_date("values.time").alias("tanggal"),
        *[F.col("values")[c].cast("double").alias(c) for c in measures],
    )


def daily_rows(docs: DataFrame) -> DataFrame:
    """One row per point and day of each accepted current document.

    The day's soil moisture is the mean of the document's non-null hourly values
    on that date, null when there are none or the hourly block is unusable.
    """
    return landed_daily_rows(docs).drop("landed_at", "pos")


def point_series(days: DataFrame) -> DataFrame:
    """Each grid point's days as one series of parallel arrays without gaps.

    ``days`` are the rows of :func:`landed_daily_rows`.  Where several give a date, the latest
    landing counts.  A date without a row is null in every measure and counts in ``missing_days``.
    ``doc_id`` is the document of the last date.
    """
    measures = [*presets.DAILY_VARIABLES, *presets.HOURLY_VARIABLES]
    latest = F.max_by(F.struct("doc_id", "kode_kemendagri", *measures), F.struct("landed_at", "doc_id", "pos"))
    dated = days.where("point_id is not null and tanggal is not null").groupBy("point_id", "tanggal").agg(latest.alias("day"))
    following = F.lead("tanggal").over(Window.partitionBy("point_id").orderBy("tanggal"))
    until = F.coalesce(F.date_sub(following, 1), F.col("tanggal"))
    filled = dated.withColumn("until", until).select(
        "point_id", "tanggal", "day", F.explode(F.sequence("tanggal", "until", F.expr("interval 1 day"))).alias("date"))
    own = F.when(F.col("date") == F.col("tanggal"), F.col("day"))
    series = filled.groupBy("point_id").agg(
        F.array_sort(F.collect_list(F.struct("date", own.alias("day")))).alias("days"),
        F.count_if(F.col("date") != F.col("tanggal")).alias("missing_days"))
    last, values = F.element_at("days", -1)["day"], F.col("days")["day"]
    return series.select(
        "point_id", last["kode_kemendagri"].alias("kode_kemendagri"), "missing_days",
        F.transform(F.col("days")["date"], lambda d: F.date_format(d, "yyyy-MM-dd")).alias("time"),
        *[values[m].alias(m) for m in measures], last["doc_id"].alias("doc_id"))


def series_documents(series: DataFrame, docs: DataFrame) -> DataFrame:
    """One document per point: its series under ``daily``, and the provenance of its last date over the whole period."""
    period = F.col("metadata_wilayah").withField("periode_start", F.element_at("time", 1)).withField("periode_end", F.element_at("time", -1))
    daily = F.struct("time", *presets.DAILY_VARIABLES, *presets.HOURLY_VARIABLES)
    return series.join(docs.select("doc_id", "metadata_wilayah"), "doc_id").select("point_id", daily.alias("daily"), period.alias("metadata_wilayah"))


def rebuild_provenance(docs: DataFrame, points: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with a provenance block built anew from their grid point and its region, and those that can't have one.

    Point and period stay as the document states them.  The second table has ``file_name``, ``doc_id`` and the ``reason``:
    ``unknown_point`` or ``unknown_region``.
    """
    old = F.col("metadata_wilayah").alias("old")
    payloads = docs.withColumn("point_id", F.col("metadata_wilayah.point_id")).select("*", old)
    nothing = F.lit(None).cast("date")
    built = attach_provenance(payloads, points, regions, nothing, nothing)
    new = F.col("metadata_wilayah").withField("periode_start", F.col("old.periode_start")).withField("periode_end", F.col("old.periode_end"))
    built = built.withColumn("metadata_wilayah", new)
    reason = F.when(F.col("metadata_wilayah.kode_kemendagri").isNull(), "unknown_point").when(F.col("metadata_wilayah.nama_clean").isNull(), "unknown_region")
    return built.where(reason.isNull()).select(docs.columns), built.where(reason.isNotNull()).select("file_name", "doc_id", reason.alias("reason"))


def rain_by_point_day(docs: DataFrame) -> DataFrame:
    """One row per grid point and date of the accepted current documents, with region and rain.

    Where several documents give a date, that of the latest landing counts (ties: larger
    ``doc_id``), and within a document the later element.
    """
    days = current_docs(docs).where(daily_arrays_equal()).select(
        "doc_id", "landed_at", F.col("metadata_wilayah.point_id").alias("point_id"),
        F.col("metadata_wilayah.kode_kemendagri").alias("kode_kemendagri"),
        F.posexplode(F.arrays_zip(F.col("daily.time").alias("time"), F.col("daily.precipitation_sum").alias("rain"))),
    ).withColumn("tanggal", F.try_to_date("col.time"))
    days = days.where("point_id is not null and kode_kemendagri is not null and tanggal is not null")
    latest = F.max_by(F.struct("kode_kemendagri", F.col("col.rain").cast("double").alias("precipitation_sum")),
                      F.struct("landed_at", "doc_id", "pos"))
    return days.groupBy("point_id", "tanggal").agg(latest.alias("day")).select("point_id", "tanggal", "day.*")


def soil_moisture_daily(docs: DataFrame) -> DataFrame:
    """Daily mean topsoil moisture per grid point from the current documents' hourly blocks."""
    per_doc_day = hourly_soil_by_day(docs).groupBy("doc_id", "point_id", "kode_kemendagri", "day").agg(
        F.sum("v").alias("s"), F.count("v").alias("n"))
    cur = per_doc_day.join(current_doc_ids(docs).select("doc_id"), "doc_id", "left_semi")
    readings = cur.withColumn("tanggal", F.try_to_date("day")).where(
        F.col("tanggal").isNotNull() & F.col("point_id").isNotNull())
    return readings.groupBy("point_id", "tanggal").agg(
        F.min("kode_kemendagri").alias("kode_kemendagri"),
        (F.sum("s") / F.sum("n")).alias("soil_moisture_avg"),
        F.sum("n").cast("long").alias("readings"),
    ).select("point_id", "tanggal", "kode_kemendagri", "soil_moisture_avg", "readings")


def late_landings(docs: DataFrame, days: int = 30) -> DataFrame:
    """Landings that arrived more than ``days`` days after the end of the month they cover."""
    end = F.try_to_date(F.col("metadata_wilayah.periode_end"))
    start_next = F.date_add(end, 1).cast("timestamp_ntz")
    late = F.expr("timestampdiff(DAY, start_next, landed_ntz)")
    return docs.select(
        "doc_id", "file_name", F.col("metadata_wilayah.kode_kemendagri").alias("kode_kemendagri"),
        end.alias("periode_end"), F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        start_next.alias("start_next"), F.col("landed_at").cast("timestamp_ntz").alias("landed_ntz"),
    ).where(F.col("periode_end").isNotNull()).withColumn("days_late", late.cast("long")).where(
        F.col("days_late") > days).select("doc_id", "file_name", "kode_kemendagri", "periode_end", "landed_at",
                                          "days_late")


def provenance_mismatches(docs: DataFrame, points: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Current documents whose provenance block disagrees with their grid point."""
    cur = current_docs(docs).select(
        "doc_id", "file_name", F.col("metadata_wilayah.point_id").alias("point_id"),
        F.col("metadata_wilayah.kode_kemendagri").alias("meta_code"),
        F.col("metadata_wilayah.latitude_request").alias("lat_req"),
        F.col("metadata_wilayah.longitude_request").alias("lon_req"))
    gp = points.select("point_id", F.col("kode_kemendagri").alias("gp_code"),
                       F.col("latitude").alias("gp_lat"), F.col("longitude").alias("gp_lon"),
                       F.lit(True).alias("gp_found"))
    j = cur.join(gp, "point_id", "left")

    def far(a: str, b: str) -> Column:
        return F.coalesce(F.abs(F.col(a) - F.col(b)) > tolerance, F.col(a).isNull() | F.col(b).isNull())

    reason = F.when(F.col("gp_found").isNull(), F.lit("unknown_point")) \
        .when(~F.col("meta_code").eqNullSafe(F.col("gp_code")), F.lit("code_differs")) \
        .when(far("lat_req", "gp_lat") | far("lon_req", "gp_lon"), F.lit("location_differs"))
    return j.select("doc_id", "file_name", "point_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def expected_file_name(code: Column, name: Column, point_id: Column, month_start: Column) -> Column:
    """``{code}_{slug}_p{point_id}_{yyyy}-{mm}.json`` for a point and month."""
    return F.concat(code, F.lit("_"), slugify(name), F.lit("_p"), point_id.cast("string"), F.lit("_"),
                    F.date_format(month_start, "yyyy-MM"), F.lit(".json"))


def fetch_worklist(points: DataFrame, regions: DataFrame, listing: DataFrame,
                   first_month: str = presets.FETCH_WINDOW[0], last_month: str = presets.FETCH_WINDOW[1],
                   force: bool = False, prefix: str = presets.WEATHER_LANDING_PREFIX) -> DataFrame:
    """Weather requests still to fetch: each point and month without a non-empty landed file.

    Points whose region is unknown are left out.  With ``force`` every request is listed.
    """
    reg = F.broadcast(regions.select("kode_kemendagri", "nama_clean"))
    months = F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
                        F.expr("interval 1 month"))
    req = points.join(reg, "kode_kemendagri").select(
        "point_id", "kode_kemendagri", "nama_clean", "latitude", "longitude",
        F.explode(months).alias("start_date"))
    req = req.withColumn("end_date", F.last_day("start_date")).withColumn(
        "file_name", expected_file_name(F.col("kode_kemendagri"), F.col("nama_clean"), F.col("point_id"),
                                        F.col("start_date")))
    if not force:
        landed = listing.where(F.col("length") > 0).select(
            F.col("path").alias("landed_path")).distinct()
        req = req.join(landed, F.concat(F.lit(prefix), F.col("file_name")) == F.col("landed_path"), "left_anti")
    return req.select(
        "point_id", "kode_kemendagri", "latitude", "longitude", "start_date", "end_date", "file_name",
        F.array(*[F.lit(v) for v in presets.DAILY_VARIABLES]).alias("daily_variables"),
        F.array(*[F.lit(v) for v in presets.HOURLY_VARIABLES]).alias("hourly_variables"),
    )
