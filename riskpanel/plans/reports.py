"""Published jobs over the raw tables: ingest, clean tables, checks and panel reports.

Each job takes a ``SparkSession`` and the folder holding the raw tables and
returns a lazy ``DataFrame``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.functions.codes import dotted_code, normalize_code, province_of
from riskpanel.functions.measures import nonneg_sum
from riskpanel.operators import coverage, hazard, profile, quality, rollup
from riskpanel.plans.build import PanelBuild
from riskpanel.session import checkpoint_dir
from riskpanel.sources import flood_api, weather
from riskpanel.sources.files import read_weather_documents, write_json_by, write_weather_documents


# Ingest -------------------------------------------------------------------
def flood_api_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated flood records of every accepted source of the landed API pages.

    Also writes the ingest manifest and the rejected sources with their reason.
    """
    b = PanelBuild(spark, root)
    b.flood_manifest, b.flood_rejects
    return b.flood_records


def flood_ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted flood source: page size, pages used, records kept, last fetch, columns."""
    return PanelBuild(spark, root).flood_manifest


def flood_record_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per flood source: where every landed record went, from rejected and stray ones to those in the annual counts."""
    b = PanelBuild(spark, root)
    return flood_api.record_balance(b.flood_summary, rollup.unreadable_flood_records(b.flood_records))


def weather_current_docs(spark: SparkSession, root: str) -> DataFrame:
    """Current weather documents by file name: latest landing, landing count, first landing.

    Maintained by upsert on file name into a persistent table as landings
    arrive (see :func:`riskpanel.streaming.jobs.current_docs_table`).
    """
    from riskpanel.streaming.jobs import current_docs_table

    return current_docs_table(spark, root)


def weather_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per point and day of the accepted current weather documents; also writes the rejected ones."""
    b = PanelBuild(spark, root)
    b.weather_rejects
    return b.weather_daily


def soil_moisture_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean topsoil moisture per grid point from current documents' hourly blocks."""
    return weather.soil_moisture_daily(PanelBuild(spark, root).weather_docs)


def late_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weather landings that arrived more than 30 days after the month they cover."""
    return weather.late_landings(PanelBuild(spark, root).weather_docs)


def provenance_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Current weather documents whose provenance disagrees with their grid point."""
    b = PanelBuild(spark, root)
    return weather.provenance_mismatches(b.weather_docs, b.grid_points)


def weather_fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Weather requests (point and month, 2012-2025) still without a non-empty landed file."""
    b = PanelBuild(spark, root)
    return weather.fetch_worklist(b.grid_points, b.regions, b.landed_files)


def rejected_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every raw item rejected by ingest or cleaning, with a fixed reason."""
    b = PanelBuild(spark, root)
    return b.flood_rejects.unionByName(b.weather_rejects).unionByName(b.waste_rejects)


# Clean tables -------------------------------------------------------------
def flood_annual(spark: SparkSession, root: str) -> DataFrame:
    """Flood events per region and year with region name and type."""
    return PanelBuild(spark, root).flood_annual


def waste_annual(spark: SparkSession, root: str) -> DataFrame:
    """Waste volume per region, year and stated unit with region name and type."""
    return PanelBuild(spark, root).waste_annual


def impact_annual(spark: SparkSession, root: str) -> DataFrame:
    """Flood impact per region and year: event count and 13 casualty and damage counts."""
    return PanelBuild(spark, root).impact_annual


def weather_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Weather per region and calendar month."""
    return PanelBuild(spark, root).weather_monthly


def weather_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Weather per region and year from monthly rows."""
    return PanelBuild(spark, root).weather_yearly


def master_panel(spark: SparkSession, root: str) -> DataFrame:
    """The 35-column region-by-year master panel."""
    return PanelBuild(spark, root).master_panel


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """The 43-column feature panel."""
    return PanelBuild(spark, root).feature_panel


def waste_unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Region-years whose waste is reported under more than one unit."""
    return rollup.waste_unit_conflicts(PanelBuild(spark, root).waste_annual)


def monthly_rain_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Per region and calendar month: typical rainfall, wettest day and mean heavy-rain days."""
    return rollup.monthly_rain_climatology(PanelBuild(spark, root).weather_monthly)


def weather_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per region: months of 2012-2023 with weather, points seen and months missing."""
    b = PanelBuild(spark, root)
    return rollup.weather_month_coverage(b.weather_daily, b.regions)


def wettest_days_top10(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the ten wettest point-days on record."""
    return rollup.wettest_days(PanelBuild(spark, root).weather_daily, 10)


def multiday_rain_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year, the heaviest rain over one, three and five consecutive days at any grid point."""
    return rollup.multiday_rain_maxima(weather.rain_by_point_day(PanelBuild(spark, root).weather_docs))


def rain_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Rain within one, three and five days that a region sees once in 2 to 100 years."""
    return hazard.return_levels(multiday_rain_maxima(spark, root))


def region_rain_complete(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rain of every region, estimated from the nearest grid points where it has none of its own."""
    b = PanelBuild(spark, root)
    return hazard.complete_rain(weather.rain_by_point_day(b.weather_docs), b.grid_points, b.regions)


def flood_trends(spark: SparkSession, root: str) -> DataFrame:
    """Whether yearly floods rise or fall in each region, and by how many a year."""
    b = PanelBuild(spark, root)
    known = rollup.flood_rows_with_code(b.flood_records).where("jumlah_banjir is not null").select("kode_kemendagri", F.col("tahun").cast("int").alias("tahun")).distinct()
    return hazard.count_trends(b.flood_annual.join(known, ["kode_kemendagri", "tahun"], "left_semi"))


def daily_rain_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily precipitation per region and year."""
    return rollup.daily_rain_quantiles_approx(PanelBuild(spark, root).weather_daily)


def weather_revisions(spark: SparkSession, root: str, freeze: str = presets.WEATHER_FREEZE) -> DataFrame:
    """Region-months of 2012-2023 whose weather changed through landings from ``freeze`` on."""
    b = PanelBuild(spark, root)
    early = b.weather_docs.where(F.col("landed_at").cast("timestamp_ntz") < F.lit(freeze).cast("timestamp_ntz"))
    return coverage.monthly_revisions(rollup.weather_monthly(weather.daily_rows(early)), b.weather_monthly)


def weather_series_archive(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each grid point's daily weather as one series without gaps; also writes one JSON document per point."""
    b = PanelBuild(spark, root)
    series = b.stage("weather_series", lambda: weather.point_series(weather.landed_daily_rows(b.weather_docs)), ["weather_docs"])
    folder = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/weather_series/{uuid.uuid4().hex}"
    write_json_by(weather.series_documents(series, b.weather_docs), folder, "point_id")
    return series.drop("doc_id")


def weather_folder_rebuild(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the current weather documents as JSON with provenance built anew, and lists them as read back.

    Documents of an unknown point or region lie beside them, under ``quarantine``, with the reason.
    """
    b = PanelBuild(spark, root)
    folder = (out_dir or f"{checkpoint_dir(spark).rstrip('/')}/weather_documents/{uuid.uuid4().hex}").rstrip("/")
    rebuilt, unknown = weather.rebuild_provenance(weather.current_docs(b.weather_docs), b.grid_points, b.regions)
    write_weather_documents(rebuilt, f"{folder}/documents")
    unknown.write.parquet(f"{folder}/quarantine")
    rain = F.array_compact("daily.precipitation_sum")
    return read_weather_documents(spark, f"{folder}/documents", lines=True).select(
        "file_name", "metadata_wilayah.point_id", "metadata_wilayah.kode_kemendagri", "metadata_wilayah.nama_clean",
        F.coalesce(F.size("daily.time"), F.lit(0)).alias("days"),
        F.when(F.size(rain) > 0, F.aggregate(rain, F.lit(0.0), lambda total, mm: total + mm)).alias("precipitation_mm"))


def panel_gap_reasons(spark: SparkSession, root: str) -> DataFrame:
    """For every region, year and source: how many figures there are, and why if there are none."""
    b = PanelBuild(spark, root)
    days = b.weather_daily.where("kode_kemendagri is not null and nama_clean is not null")
    impact = b.impact_records.where(F.upper("jenis_bencana") == presets.FLOOD_HAZARD)
    waste = rollup.waste_rows_with_code(b.waste_records).where("satuan is not null")
    counts = [
        coverage.figure_counts("flood", b.flood_records, normalize_code("kode_kabupaten_kota"), "tahun", "jumlah_banjir"),
        coverage.figure_counts("weather", days, "kode_kemendagri", F.year("tanggal"), "precipitation_sum"),
        coverage.figure_counts("impact", impact, dotted_code("kode_kabupaten"), "tahun", "jumlah_kejadian"),
        coverage.figure_counts("waste", waste, "kode_kemendagri", "tahun", "jumlah_sampah"),
    ]
    return coverage.gap_reasons(reduce(DataFrame.unionByName, counts), b.regions)


# Checks -------------------------------------------------------------------
def validation_report(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The panel's data-quality checks, one row each; ``strict`` raises on a failure."""
    b = PanelBuild(spark, root)
    report = quality.validation_report(b.regions, b.master_panel, b.flood_annual, b.waste_annual,
                                       b.weather_monthly, b.feature_panel)
    return quality.enforce(report) if strict else report


def unknown_region_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct master-panel codes absent from the region dimension, with their row counts."""
    b = PanelBuild(spark, root)
    codes = b.master_panel.where(F.col("kode_kemendagri").isNotNull()).groupBy("kode_kemendagri").agg(
        F.count(F.lit(1)).alias("panel_rows"))
    return codes.join(F.broadcast(b.regions.select("kode_kemendagri")), "kode_kemendagri", "left_anti")


def distinct_codes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated and exact distinct region codes of each cleaned source."""
    b = PanelBuild(spark, root)
    parts = [("flood", b.flood_annual), ("weather", b.weather_monthly), ("impact", b.impact_annual),
             ("waste", b.waste_annual)]
    out = None
    for name, df in parts:
        row = df.agg(F.lit(name).alias("source"),
                     F.approx_count_distinct("kode_kemendagri", 0.01).alias("approx_distinct"),
                     F.count_distinct("kode_kemendagri").alias("exact_distinct"))
        out = row if out is None else out.unionByName(row)
    return out


# Panel reports ------------------------------------------------------------
def province_yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Floods and flood impact rolled up to province (two-digit code prefix) and year."""
    b = PanelBuild(spark, root)
    f = b.flood_annual.select("kode_kemendagri", "tahun", "jumlah_banjir", F.lit(None).cast("double").alias("ev"),
                              F.lit(None).cast("long").alias("mg"), F.lit(True).alias("from_flood"),
                              F.lit(False).alias("from_impact"))
    i = b.impact_annual.select("kode_kemendagri", "tahun", F.lit(None).cast("long").alias("jumlah_banjir"),
                               F.col("jumlah_kejadian_bnpb").alias("ev"), F.col("menderita_mengungsi").alias("mg"),
                               F.lit(False).alias("from_flood"), F.lit(True).alias("from_impact"))
    both = f.unionByName(i).withColumn("provinsi", province_of("kode_kemendagri"))
    agg = both.groupBy("provinsi", "tahun").agg(
        F.count_distinct("kode_kemendagri").alias("regions"),
        F.when(F.max("from_flood"), nonneg_sum("jumlah_banjir")).cast("long").alias("jumlah_banjir"),
        F.when(F.max("from_impact"), nonneg_sum("ev")).cast("double").alias("jumlah_kejadian_bnpb"),
        F.when(F.max("from_impact"), nonneg_sum("mg")).cast("long").alias("menderita_mengungsi"),
    )
    return agg.select("provinsi", F.col("tahun").cast("int").alias("tahun"), "regions", "jumlah_banjir",
                      "jumlah_kejadian_bnpb", "menderita_mengungsi")


def rain_flood_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per region, Pearson r of yearly flood counts against yearly extreme-rain days."""
    fp = PanelBuild(spark, root).feature_panel.where(F.col("kode_kemendagri").isNotNull())
    n, r = profile.pearson(F.col("jumlah_banjir").cast("double"), F.col("total_hari_hujan_ekstrem").cast("double"))
    return fp.groupBy("kode_kemendagri").agg(n.cast("long").alias("n_years"), r.alias("corr"))


def flood_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Region-years per flood-frequency band and year."""
    fp = PanelBuild(spark, root).feature_panel
    return fp.groupBy("tahun", "kategori_intensitas_banjir").agg(F.count(F.lit(1)).alias("rows"))


def rain_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Region-years per annual-rainfall band and year."""
    fp = PanelBuild(spark, root).feature_panel.where(F.col("kategori_hujan").isNotNull())
    return fp.groupBy("tahun", "kategori_hujan").agg(F.count(F.lit(1)).alias("rows"))


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total floods, people affected and people displaced per year."""
    fp = PanelBuild(spark, root).feature_panel
    return fp.groupBy("tahun").agg(
        nonneg_sum("jumlah_banjir").cast("long").alias("total_banjir"),
        nonneg_sum("total_terdampak").cast("long").alias("total_terdampak"),
        nonneg_sum("pengungsi").cast("long").alias("total_pengungsi"))


def waste_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per year: count, mean, median and maximum of raw waste values."""
    fp = PanelBuild(spark, root).feature_panel
    v = F.col("jumlah_sampah_tahunan")
    return fp.groupBy("tahun").agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.median(v).alias("median"),
                                   F.max(v).alias("max"))


def top_flood_regions(spark: SparkSession, root: str, top: int = 15) -> DataFrame:
    """The regions (by name) with the most flood events summed over all years."""
    fp = PanelBuild(spark, root).feature_panel.where(F.col("nama_clean").isNotNull())
    totals = fp.groupBy("nama_clean").agg(nonneg_sum("jumlah_banjir").cast("long").alias("total_banjir"))
    order = [F.col("total_banjir").desc(), F.col("nama_clean").asc()]
    # Top-k first (a bounded sort per task), then number the k survivors.
    best = totals.orderBy(*order).limit(top)
    ranked = best.withColumn("rnk", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rnk").cast("int").alias("rnk"), "nama_clean", "total_banjir")


def zero_null_share(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with zero floods and with no flood figure."""
    return profile.zero_null_share(PanelBuild(spark, root).feature_panel, "jumlah_banjir")


def flood_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of annual flood counts, all values and positive values."""
    return profile.histogram(PanelBuild(spark, root).feature_panel, "jumlah_banjir", 30)


def flood_density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of positive annual flood counts on a 200-point grid."""
    return profile.density_curve(PanelBuild(spark, root).feature_panel, "jumlah_banjir", 200)


def impact_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness of affected, displaced and submerged-house counts."""
    return profile.skewness(PanelBuild(spark, root).feature_panel, ["total_terdampak", "pengungsi", "Rumah Terendam"])


def waste_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of raw waste per year and unit era."""
    return profile.waste_box_stats(PanelBuild(spark, root).feature_panel)


def null_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Rows per pattern of missing feature-panel columns."""
    return profile.null_patterns(PanelBuild(spark, root).feature_panel)


def null_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Distance between every two feature-panel columns' missing-value masks."""
    return profile.null_similarity(PanelBuild(spark, root).feature_panel)


def null_cluster_order(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage merge order of feature-panel columns by null-mask distance."""
    return profile.null_cluster_order(PanelBuild(spark, root).feature_panel)


def missing_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Percentage missing per feature-panel column and year, for columns ever missing."""
    return profile.missing_by_group(PanelBuild(spark, root).feature_panel, "tahun")


def impact_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between six flood and impact measures, pairwise-complete."""
    cols = ["jumlah_banjir", "total_terdampak", "pengungsi", "Rumah Terendam", "korban_meninggal", "rusak_berat"]
    return profile.correlation_matrix(PanelBuild(spark, root).feature_panel, cols)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per feature-panel column, non-zero only, largest first."""
    return profile.null_counts(PanelBuild(spark, root).feature_panel)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of numeric feature-panel columns."""
    return profile.describe_numeric(PanelBuild(spark, root).feature_panel)


def panel_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, distinct regions and year range of the feature panel."""
    return profile.table_overview(PanelBuild(spark, root).feature_panel)


# Impact series ------------------------------------------------------------
def yearly_casualties(spark: SparkSession, root: str) -> DataFrame:
    """Yearly flood casualties: injured, dead plus missing, displaced."""
    ia = PanelBuild(spark, root).impact_annual
    return ia.groupBy("tahun").agg(
        F.sum("luka_sakit").cast("long").alias("luka"),
        F.sum(F.col("Meninggal") + F.col("Hilang")).cast("long").alias("meninggal_hilang"),
        F.sum("menderita_mengungsi").cast("long").alias("mengungsi"))


def housing_loss_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Yearly weighted housing-damage estimate from flood impact."""
    ia = PanelBuild(spark, root).impact_annual
    w = presets.HOUSING_LOSS_WEIGHTS
    parts = {"rusak_berat": "Rumah Rusak Berat", "rusak_sedang": "Rumah Rusak Sedang",
             "rusak_ringan": "Rumah Rusak Ringan", "terendam": "Rumah Terendam"}
    agg = ia.groupBy("tahun").agg(*[
        (F.lit(w[src]) * nonneg_sum(F.col(f"`{src}`"))).cast("long").alias(name) for name, src in parts.items()])
    total = sum((F.col(n) for n in parts), F.lit(0))
    return agg.select("tahun", total.cast("long").alias("estimasi_total"), *parts)


def impact_trailing_means(spark: SparkSession, root: str, window_rows: int = 5) -> DataFrame:
    """Trailing moving averages of the yearly casualty series over up to five rows."""
    yc = yearly_casualties(spark, root)
    # One row per year: the series is as long as the year span, so one ordered window is small.
    w = Window.orderBy("tahun").rowsBetween(-(window_rows - 1), 0)
    return yc.select("tahun", F.avg("mengungsi").over(w).alias("ma_mengungsi"),
                     F.avg("luka").over(w).alias("ma_luka"),
                     F.avg("meninggal_hilang").over(w).alias("ma_meninggal_hilang"))
