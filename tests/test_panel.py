import pytest
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.operators import panel, quality


def _master(spark, rows):
    """A small master panel: (code, year, floods, rain mm, waste, dead, displaced)."""
    df = spark.createDataFrame(rows, "kode_kemendagri string, tahun int, jumlah_banjir long, "
                                     "precipitation_sum_mm double, jumlah_sampah_tahunan double, "
                                     "Meninggal long, menderita_mengungsi long")
    cols = presets.REGION_COLUMNS + ["tahun", "jumlah_banjir", *presets.WEATHER_MEASURES, *presets.IMPACT_MEASURES,
                                     "satuan", "jumlah_sampah_tahunan"]
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double" if c not in ("satuan", "nama_clean") else "string"))
    return df.select(*[F.col(f"`{c}`") for c in cols])


def test_feature_panel_derivations(spark):
    rows = [("3201", 2014, 3, 2000.0, 10.0, 1, None), ("3201", 2015, None, 0.0, 10.0, None, 5),
            ("3201", 2016, 3, None, None, None, None), ("3201", 2017, 1, 4000.0, 10.0, 2, 3),
            ("3202", 2020, 0, 1499.9, 10.0, None, None)]
    fp = panel.feature_panel(_master(spark, rows))
    assert fp.columns == presets.FEATURE_PANEL_ORDER
    got = {(r["kode_kemendagri"], r["tahun"]): r for r in fp.collect()}
    # Dense rank within region, highest first; a null count has no rank.
    assert [got[("3201", y)]["rank_banjir_di_wilayah"] for y in (2014, 2015, 2016, 2017)] == [1, None, 1, 2]
    assert got[("3201", 2014)]["jumlah_sampah_ton_per_tahun"] == 3650.0
    assert got[("3201", 2017)]["jumlah_sampah_ton_per_tahun"] == 10.0
    assert got[("3201", 2016)]["is_sampah_missing"] is True
    assert got[("3201", 2014)]["rasio_banjir_per_hujan"] == 3 / 2000.0
    assert got[("3201", 2015)]["rasio_banjir_per_hujan"] is None
    assert got[("3201", 2017)]["kategori_hujan"] == "Sangat Tinggi (>4000mm)"
    assert got[("3202", 2020)]["kategori_hujan"] == "Rendah (<1500mm)"
    assert got[("3201", 2015)]["kategori_intensitas_banjir"] == "Data Null"
    assert got[("3202", 2020)]["kategori_intensitas_banjir"] == "1 - Tidak Ada Banjir"
    assert [got[("3201", y)]["total_terdampak"] for y in (2014, 2015, 2016, 2017)] == [1, 5, 0, 5]
    assert [got[k]["is_banjir"] for k in sorted(got)] == [1, 0, 1, 1, 0]


def test_outer_join_keeps_gaps_and_both_waste_units(spark):
    flood = spark.createDataFrame([("3201", 2020, 4)], "kode_kemendagri string, tahun int, jumlah_banjir long")
    weather = spark.createDataFrame([("3202", 2020)], "kode_kemendagri string, tahun int")
    for c in presets.WEATHER_MEASURES:
        weather = weather.withColumn(c, F.lit(1.0))
    impact = spark.createDataFrame([("3201", 2021)], "kode_kemendagri string, tahun int")
    for c in presets.IMPACT_MEASURES:
        impact = impact.withColumn(c, F.lit(2).cast("long"))
    waste = spark.createDataFrame([("3201", 2020, "A", 1.0), ("3201", 2020, "B", 2.0)],
                                  "kode_kemendagri string, tahun int, satuan string, jumlah_sampah_tahunan double")
    out = panel.panel_outer_join(flood, weather, impact, waste).collect()
    keys = sorted((r["kode_kemendagri"], r["tahun"], r["satuan"]) for r in out)
    assert keys == [("3201", 2020, "A"), ("3201", 2020, "B"), ("3201", 2021, None), ("3202", 2020, None)]
    row = [r for r in out if r["tahun"] == 2021][0]
    assert row["jumlah_banjir"] is None and row["Meninggal"] == 2


def test_quality_checks_pass_and_fail(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", None), (None, 2)], "k string, y int")
    dup = quality.unique_check(df, ["k", "y"], "u", "t").first()
    assert (dup["observed"], dup["passed"]) == (2, False)
    ok = quality.unique_check(df.dropDuplicates(), ["k", "y"], "u", "t").first()
    assert (ok["observed"], ok["passed"]) == (0, True)
    dim = spark.createDataFrame([("a",)], "k string")
    fk = quality.foreign_key_check(df, dim, "k", "fk", "t").first()
    assert (fk["observed"], fk["passed"]) == (1, False)
    nn = quality.not_null_check(df, ["k", "y"], "nn", "t").first()
    assert (nn["observed"], nn["passed"]) == (2, False)
    present = quality.column_present_check(df, "y", "p", "t").first()
    assert present["passed"] and not quality.column_present_check(df, "z", "p", "t").first()["passed"]


def test_strict_mode_raises_on_a_failed_check(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1)], "k string, y int")
    with pytest.raises(quality.ValidationError, match="u=1"):
        quality.enforce(quality.unique_check(df, ["k", "y"], "u", "t"))
