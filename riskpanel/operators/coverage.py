"""Where figures are missing or have changed: gaps by source, and revisions of monthly weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel import presets

MONTH_KEYS = ["kode_kemendagri", "nama_clean", "tahun", "bulan"]


def figure_counts(source: str, rows: DataFrame, code: Column | str, year: Column | str, figure: str) -> DataFrame:
    """Rows and non-null figures of a source by region and year."""
    named = rows.select(F.lit(source).alias("source"), F.col(code).alias("kode_kemendagri") if isinstance(code, str) else code.alias("kode_kemendagri"),
                        (F.col(year) if isinstance(year, str) else year).cast("int").alias("tahun"), F.col(figure).alias("figure"))
    return named.groupBy("source", "kode_kemendagri", "tahun").agg(F.count("*").alias("rows"), F.count("figure").alias("figures"))


def gap_reasons(counts: DataFrame, regions: DataFrame, years: tuple[int, int] = presets.GAP_YEARS, sources=presets.PANEL_SOURCES) -> DataFrame:
    """One row for every region, year and source, with the reason where there are no figures.

    ``figure``: there are some; ``only_nulls``: rows without a figure, whose sum would be
    a false 0; ``region_missing``: other regions have rows for that year; ``year_missing``: none has.
    """
    grid = regions.select("kode_kemendagri", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("tahun")).withColumn(
        "source", F.explode(F.array(*map(F.lit, sources))))
    keys = ["kode_kemendagri", "tahun", "source"]
    # The grid is regions by years by sources, so it doesn't grow with the facts.
    known = grid.join(counts, keys, "left").withColumn("covered", F.count("rows").over(Window.partitionBy("source", "tahun")) > 0)
    status = F.when(F.col("figures") > 0, "figure").when(F.col("rows") > 0, "only_nulls").when(F.col("covered"), "region_missing").otherwise("year_missing")
    return known.select(*keys, F.coalesce("figures", F.lit(0)).alias("figures"), status.alias("status"))


def monthly_revisions(before: DataFrame, after: DataFrame, years: tuple[int, int] = presets.CHECK_YEARS, tolerance: float = 1e-9) -> DataFrame:
    """Region-months that differ between two states of the monthly weather, and how."""
    def state(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("tahun").between(*years)).select(*MONTH_KEYS, F.struct(*presets.WEATHER_MEASURES).alias(name))

    def differs(measure: str) -> Column:
        a, b = F.col("before")[measure], F.col("after")[measure]
        apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))

    changed = F.lit(False)
    for measure in presets.WEATHER_MEASURES:
        changed = changed | differs(measure)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(changed, "changed")
    both = state(before, "before").join(state(after, "after"), MONTH_KEYS, "full").withColumn("change", change)
    return both.where("change is not null").select(
        *MONTH_KEYS, "change",
        F.col("before.precipitation_sum_mm").alias("precipitation_before"), F.col("after.precipitation_sum_mm").alias("precipitation_after"),
        F.col("before.heavy_rain_days_50mm").alias("heavy_days_before"), F.col("after.heavy_rain_days_50mm").alias("heavy_days_after"))
