"""The region-by-year panel and its derived features.

The master panel full-outer-joins annual floods, yearly weather, annual impact
and annual waste on (code, year), keeping gaps as nulls, then attaches the
region dimension.  Floods, weather and impact are each unique on (code, year),
so instead of a chain of full outer joins (one shuffle per side per join) they
are stacked with ``unionByName`` and collapsed by one ``groupBy``; only waste,
which can carry two units for one region-year, is joined afterwards, on the
already hash-partitioned result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.functions.measures import (
    annualize_units, finite_or_null, frequency_band, occurrence_flag, rain_band, row_total,
)

KEYS = ["kode_kemendagri", "tahun"]


def _q(c: str):
    return F.col(f"`{c}`")


def panel_outer_join(flood: DataFrame, weather: DataFrame, impact: DataFrame, waste: DataFrame) -> DataFrame:
    """Full outer join of the four annual sources on (code, year); gaps stay null."""
    parts = [
        flood.select(*KEYS, "jumlah_banjir"),
        weather.select(*KEYS, *presets.WEATHER_MEASURES),
        impact.select(*KEYS, *[_q(m) for m in presets.IMPACT_MEASURES]),
    ]
    value_cols = ["jumlah_banjir", *presets.WEATHER_MEASURES, *presets.IMPACT_MEASURES]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)
    # Each value column comes from exactly one source that is unique on the keys.
    base = stacked.groupBy(*KEYS).agg(*[F.max(_q(c)).alias(c) for c in value_cols])
    w = waste.select(*KEYS, "satuan", "jumlah_sampah_tahunan")
    return base.join(w, KEYS, "full")


def master_panel(regions: DataFrame, flood: DataFrame, weather: DataFrame, impact: DataFrame,
                 waste: DataFrame) -> DataFrame:
    """The 35-column master panel: region attributes, year, floods, weather, impact, waste."""
    base = panel_outer_join(flood, weather, impact, waste)
    dim = F.broadcast(regions.select(*presets.REGION_COLUMNS))
    joined = base.join(dim, "kode_kemendagri", "left")
    order = presets.REGION_COLUMNS + ["tahun", "jumlah_banjir", *presets.WEATHER_MEASURES,
                                      *presets.IMPACT_MEASURES, "satuan", "jumlah_sampah_tahunan"]
    return joined.select(*[_q(c) for c in order])


def feature_panel(master: DataFrame) -> DataFrame:
    """The 43-column feature panel: master panel renamed plus eight derived columns.

    Derived: waste in tonnes per year and its missing flag, floods per mm of rain,
    the rain band, the dense rank of each year's floods within its region, the
    casualty total, the flood flag and the flood-frequency band.
    """
    renamed = master.withColumnsRenamed(
        {k: v for k, v in presets.FEATURE_RENAMES.items() if k in master.columns})
    for c in presets.DAMAGE_COLUMNS:
        if c not in renamed.columns:
            renamed = renamed.withColumn(c, F.lit(0).cast("long"))
    banjir = F.col("jumlah_banjir")
    rank = F.when(banjir.isNotNull() & F.col("kode_kemendagri").isNotNull(), F.dense_rank().over(
        Window.partitionBy("kode_kemendagri").orderBy(banjir.desc_nulls_last())))
    derived = renamed.withColumns({
        "jumlah_sampah_ton_per_tahun": finite_or_null(annualize_units("jumlah_sampah_tahunan", "tahun")),
        "rasio_banjir_per_hujan": F.when(
            banjir.isNotNull() & (F.col("total_hujan_tahunan_mm") > 0),
            finite_or_null(F.try_divide(banjir.cast("double"), F.col("total_hujan_tahunan_mm")))),
        "kategori_hujan": rain_band("total_hujan_tahunan_mm"),
        "rank_banjir_di_wilayah": rank.cast("int"),
        "total_terdampak": row_total(presets.DAMAGE_COLUMNS).cast("long"),
        "is_banjir": occurrence_flag(banjir).cast("int"),
        "kategori_intensitas_banjir": frequency_band(banjir),
    }).withColumn("is_sampah_missing", F.col("jumlah_sampah_ton_per_tahun").isNull())
    preferred = [c for c in presets.FEATURE_PANEL_ORDER if c in derived.columns]
    rest = [c for c in derived.columns if c not in preferred]
    return derived.select(*[_q(c) for c in preferred + rest])
