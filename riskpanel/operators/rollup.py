"""Roll raw facts up to their analytical grain.

Every roll-up aggregates *before* it joins the region dimension, so a hot region
is reduced by Spark's partial (map-side) aggregation before the shuffle, and
the dimension join only sees one row per key.  The region dimension is a fixed
list of regions that does not grow with the facts, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.functions.codes import dotted_code, normalize_code
from riskpanel.functions.measures import nonneg_sum, rate_null_if_zero


def enrich_dimension(facts: DataFrame, regions: DataFrame, columns=("nama_clean", "tipe")) -> DataFrame:
    """Attach region attributes by code; facts with unknown codes keep null attributes."""
    dim = regions.select("kode_kemendagri", *columns)
    return facts.join(F.broadcast(dim), "kode_kemendagri", "left")


def flood_rows_with_code(records: DataFrame) -> DataFrame:
    return records.withColumn("kode_kemendagri", normalize_code("kode_kabupaten_kota"))


def unreadable_flood_records(records: DataFrame) -> DataFrame:
    """Per source: the ``distinct`` records, and those ``unreadable`` for their code or year."""
    unreadable = F.col("kode_kemendagri").isNull() | F.col("tahun").isNull()
    return flood_rows_with_code(records).groupBy("source").agg(F.count("*").alias("distinct"), F.count_if(unreadable).alias("unreadable"))


def flood_annual(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Flood events per region and year from ingested flood records."""
    keyed = flood_rows_with_code(records).where(F.col("kode_kemendagri").isNotNull() & F.col("tahun").isNotNull())
    annual = keyed.groupBy("kode_kemendagri", "tahun").agg(
        nonneg_sum("jumlah_banjir").cast("long").alias("jumlah_banjir"))
    return enrich_dimension(annual, regions).select(
        "kode_kemendagri", "nama_clean", "tipe", F.col("tahun").cast("int").alias("tahun"), "jumlah_banjir")


def waste_rows_with_code(waste: DataFrame) -> DataFrame:
    return waste.withColumn("kode_kemendagri", normalize_code("kode_kabupaten_kota"))


def rejected_waste_rows(waste: DataFrame) -> DataFrame:
    """Waste rows whose code cannot be read as a number, one row per distinct id."""
    return waste_rows_with_code(waste).where(F.col("kode_kemendagri").isNull()).select(
        F.lit("waste_records").alias("table_name"), F.col("id").cast("string").alias("item"),
        F.lit("bad_code").alias("reason")).distinct()


def waste_annual(waste: DataFrame, regions: DataFrame) -> DataFrame:
    """Waste volume per region, year and stated unit; no unit conversion happens here."""
    keyed = waste_rows_with_code(waste).where(
        F.col("kode_kemendagri").isNotNull() & F.col("satuan").isNotNull() & F.col("tahun").isNotNull())
    annual = keyed.groupBy("kode_kemendagri", "tahun", "satuan").agg(
        nonneg_sum(F.col("jumlah_sampah").cast("double")).cast("double").alias("jumlah_sampah_tahunan"))
    return enrich_dimension(annual, regions).select(
        "kode_kemendagri", "nama_clean", "tipe", F.col("tahun").cast("int").alias("tahun"), "satuan",
        "jumlah_sampah_tahunan")


def waste_unit_conflicts(annual_waste: DataFrame) -> DataFrame:
    """Region-years whose waste is reported under more than one unit."""
    return annual_waste.groupBy("kode_kemendagri", "tahun").agg(
        F.count(F.lit(1)).alias("units"), F.sort_array(F.collect_list("satuan")).alias("satuan_list"),
    ).where(F.col("units") >= 2)


def impact_annual(impact: DataFrame, regions: DataFrame, hazard: str = presets.FLOOD_HAZARD) -> DataFrame:
    """Flood impact per region and year: events plus 13 casualty and damage counts.

    Only rows whose upper-cased disaster type is exactly the hazard count (no
    trimming, so ``'BANJIR '`` and mixed types are other hazards); null types drop out.
    """
    raw_event, event = presets.IMPACT_EVENT_COLUMN
    flood = impact.where(F.upper(F.col("jenis_bencana")) == hazard).select(
        dotted_code("kode_kabupaten").alias("kode_kemendagri"), "tahun",
        F.col(raw_event).cast("double").alias(event),
        *[F.col(raw).cast("long").alias(name) for raw, name in presets.IMPACT_COUNT_COLUMNS],
    ).where(F.col("kode_kemendagri").isNotNull() & F.col("tahun").isNotNull())
    sums = [nonneg_sum(F.col(f"`{event}`")).cast("double").alias(event)]
    sums += [nonneg_sum(F.col(f"`{name}`")).cast("long").alias(name) for _, name in presets.IMPACT_COUNT_COLUMNS]
    annual = flood.groupBy("kode_kemendagri", "tahun").agg(*sums)
    return enrich_dimension(annual, regions).select(
        "kode_kemendagri", "nama_clean", "tipe", F.col("tahun").cast("int").alias("tahun"),
        *[F.col(f"`{m}`") for m in presets.IMPACT_MEASURES])


def weather_monthly(daily: DataFrame, heavy_mm: float = presets.HEAVY_RAIN_MM) -> DataFrame:
    """Daily point rows rolled up to one row per region and calendar month.

    Sums are 0 over only nulls; maxima and means are null over only nulls.  Rain
    intensity is the mean of daily precipitation / rain hours over days with hours above 0.
    """
    p = F.col("precipitation_sum")
    keyed = daily.select(
        "kode_kemendagri", "nama_clean",
        F.year("tanggal").alias("tahun"), F.month("tanggal").alias("bulan"),
        *presets.DAILY_VARIABLES, "soil_moisture_0_to_7cm",
        rate_null_if_zero("precipitation_sum", "precipitation_hours").alias("intensity"),
    ).where(F.col("kode_kemendagri").isNotNull() & F.col("nama_clean").isNotNull()
            & F.col("tahun").isNotNull() & F.col("bulan").isNotNull())
    return keyed.groupBy("kode_kemendagri", "nama_clean", "tahun", "bulan").agg(
        nonneg_sum("precipitation_sum").cast("double").alias("precipitation_sum_mm"),
        nonneg_sum("rain_sum").cast("double").alias("rain_sum_mm"),
        nonneg_sum("precipitation_hours").cast("double").alias("precipitation_hours_total"),
        F.count_if(p > 0).cast("long").alias("rainy_days"),
        F.count_if(p >= heavy_mm).cast("long").alias("heavy_rain_days_50mm"),
        F.max(p).alias("max_daily_precipitation_mm"),
        F.max("wind_gusts_10m_max").alias("wind_gusts_10m_max_kmh"),
        F.avg("et0_fao_evapotranspiration").alias("et0_fao_evapotranspiration_mm_avg"),
        F.avg("soil_moisture_0_to_7cm").alias("soil_moisture_0_to_7cm_avg"),
        F.avg("intensity").alias("rain_intensity_mm_per_hour_avg"),
    ).select(
        "kode_kemendagri", "nama_clean", F.col("tahun").cast("int").alias("tahun"),
        F.col("bulan").cast("int").alias("bulan"), *presets.WEATHER_MEASURES)


def weather_yearly(monthly: DataFrame) -> DataFrame:
    """Monthly weather rolled up to region and year; each month weighs the same in means."""
    return monthly.groupBy("kode_kemendagri", "tahun").agg(
        nonneg_sum("precipitation_sum_mm").cast("double").alias("precipitation_sum_mm"),
        nonneg_sum("rain_sum_mm").cast("double").alias("rain_sum_mm"),
        nonneg_sum("precipitation_hours_total").cast("double").alias("precipitation_hours_total"),
        nonneg_sum("rainy_days").cast("long").alias("rainy_days"),
        nonneg_sum("heavy_rain_days_50mm").cast("long").alias("heavy_rain_days_50mm"),
        F.max("max_daily_precipitation_mm").alias("max_daily_precipitation_mm"),
        F.max("wind_gusts_10m_max_kmh").alias("wind_gusts_10m_max_kmh"),
        F.avg("et0_fao_evapotranspiration_mm_avg").alias("et0_fao_evapotranspiration_mm_avg"),
        F.avg("soil_moisture_0_to_7cm_avg").alias("soil_moisture_0_to_7cm_avg"),
        F.avg("rain_intensity_mm_per_hour_avg").alias("rain_intensity_mm_per_hour_avg"),
    ).select("kode_kemendagri", F.col("tahun").cast("int").alias("tahun"), *presets.WEATHER_MEASURES)


def monthly_rain_climatology(monthly: DataFrame) -> DataFrame:
    """Per region and calendar month over all years: typical rainfall, wettest day, heavy days."""
    return monthly.groupBy("kode_kemendagri", "bulan").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("precipitation_sum_mm").alias("mean_precipitation_mm"),
        F.max("max_daily_precipitation_mm").alias("max_daily_precipitation_mm"),
        F.avg("heavy_rain_days_50mm").cast("double").alias("mean_heavy_days"),
    )


def weather_month_coverage(daily: DataFrame, regions: DataFrame, first_year: int = presets.CHECK_YEARS[0],
                           last_year: int = presets.CHECK_YEARS[1]) -> DataFrame:
    """Per region: months of the window with weather, from how many points, and months missing."""
    total = (last_year - first_year + 1) * 12
    in_range = daily.where(F.year("tanggal").between(first_year, last_year)).select(
        "kode_kemendagri", (F.year("tanggal") * 100 + F.month("tanggal")).alias("ym"), "point_id")
    per_code = in_range.groupBy("kode_kemendagri").agg(
        F.count_distinct("ym").alias("months_covered"), F.count_distinct("point_id").alias("points"))
    codes = regions.select("kode_kemendagri").distinct()
    return codes.join(per_code, "kode_kemendagri", "left").select(
        "kode_kemendagri",
        F.coalesce(F.col("months_covered"), F.lit(0)).cast("long").alias("months_covered"),
        (F.lit(total) - F.coalesce(F.col("months_covered"), F.lit(0))).cast("long").alias("missing_months"),
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"),
    )


def wettest_days(daily: DataFrame, top: int = 10) -> DataFrame:
    """Per region, the ``top`` wettest point-days (precipitation desc, date asc, point asc).

    The rank is computed with a window partitioned by region; a hot region's rows
    are first cut to its per-partition top candidates by a partial top-k on the
    scan side (a row that is not in its partition's top ``top`` cannot be in the
    region's top ``top``), so the window never holds a whole hot region.
    """
    from pyspark.sql import Window

    rows = daily.where(F.col("precipitation_sum").isNotNull() & F.col("kode_kemendagri").isNotNull()).select(
        "kode_kemendagri", "tanggal", "point_id", "precipitation_sum")
    order = [F.col("precipitation_sum").desc(), F.col("tanggal").asc_nulls_last(), F.col("point_id").asc_nulls_last()]
    # Partial top-k: rank inside (region, salt) buckets, then rank the survivors per region.
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("tanggal", "point_id"), F.lit(64)))
    local = salted.withColumn("r0", F.row_number().over(Window.partitionBy("kode_kemendagri", "salt").orderBy(*order)))
    cand = local.where(F.col("r0") <= top).drop("r0", "salt")
    ranked = cand.withColumn("rnk", F.row_number().over(Window.partitionBy("kode_kemendagri").orderBy(*order)))
    return ranked.where(F.col("rnk") <= top).select(
        "kode_kemendagri", F.col("rnk").cast("int").alias("rnk"), "tanggal", "point_id", "precipitation_sum")


def multiday_rain_maxima(days: DataFrame, widths=(1, 3, 5)) -> DataFrame:
    """Per region and year, the heaviest rain over consecutive days at any one point.

    ``days`` has one row per ``point_id`` and ``tanggal``.  A window counts only if each of its
    calendar dates has rain figures, and belongs to the region and year of its last date.
    """
    from pyspark.sql import Window

    by_date = Window.partitionBy("point_id").orderBy(F.unix_date("tanggal"))
    rain, totals = F.col("precipitation_sum"), {}
    for width in widths:
        span = by_date.rangeBetween(1 - width, 0)
        totals[f"max_{width}d_mm"] = F.when(F.count(rain).over(span) == width, F.sum(rain).over(span))
    return days.withColumns(totals).where(rain.isNotNull()).groupBy(
        "kode_kemendagri", F.year("tanggal").alias("tahun")).agg(*[F.max(c).alias(c) for c in totals])


def daily_rain_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily precipitation per region and year.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1 / accuracy), so a hot region never holds its values in memory.
    """
    rows = daily.where(F.col("precipitation_sum").isNotNull()).select(
        "kode_kemendagri", F.year("tanggal").cast("int").alias("tahun"), "precipitation_sum")
    q = F.percentile_approx("precipitation_sum", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("kode_kemendagri", "tahun").agg(
        F.count(F.lit(1)).alias("n_days"), q.alias("q")).select(
        "kode_kemendagri", "tahun", "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
