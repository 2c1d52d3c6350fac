import math

import numpy as np
from pyspark.sql import functions as F

from riskpanel import presets
from riskpanel.operators import  model


def _frame(spark):
    rows = []
    for year in range(2014, 2024):
        rows.append((3201, "KABUPATEN BOGOR", year, -6.5, 106.8, year - 2014, float(year - 2013), 0.01,
                     2500.0 + year, 200, 3, 100.0, 0.8, 0.45, 3.5, 1000.0 + year))
    cols = presets.IDENTITY_COLUMNS + presets.FEATURE_COLUMNS
    return spark.createDataFrame(rows, cols)


def test_model_frame_keeps_window_and_pads_code(spark):
    mf = model.model_frame(_frame(spark)).collect()
    assert sorted(r["tahun"] for r in mf) == list(range(2015, 2024))
    assert {r["kode_kemendagri"] for r in mf} == {"3201"}


def test_model_frame_names_missing_columns(spark):
    import pytest
    with pytest.raises(ValueError, match="rainy_days"):
        model.model_frame(_frame(spark).drop("rainy_days"))


def test_standardize_median_fill_and_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    stats = model.feature_stats(df, ["x"])
    assert stats["x"]["median"] == 3.0
    vals = np.array([1, 2, 4, 10, 3.0])
    assert math.isclose(stats["x"]["std"], vals.std(), rel_tol=1e-12)
    z = [r[0] for r in model.standardize(df, stats, ["x"]).select("z_x").collect()]
    assert math.isclose(sum(z), 0.0, abs_tol=1e-12)


def test_constant_feature_gives_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    stats = model.feature_stats(df, ["x"])
    assert [r[0] for r in model.standardize(df, stats, ["x"]).select("z_x").collect()] == [0.0, 0.0]


def test_score_is_plus_one_and_minus_one(spark):
    up = [1.0] * 11
    up[presets.FEATURE_COLUMNS.index("et0_fao_evapotranspiration_mm_avg")] = -1.0
    down = [-v for v in up]
    df = spark.createDataFrame([tuple(up), tuple(down)], [model.zcol(f) for f in presets.FEATURE_COLUMNS])
    got = [r[0] for r in df.select(model.vulnerability_score()).collect()]
    assert got == [1.0, -1.0]


def test_region_summary_tie_goes_to_lower_tier(spark):
    rows = [("3201", "KABUPATEN BOGOR", -6.5, 106.8, 2021, "Tinggi", 2, 2.0, 10.0, 5.0, 1000.0),
            ("3201", "KABUPATEN BOGOR", -6.5, 106.8, 2022, "Sedang", 1, 1.0, 8.0, 4.0, 1100.0),
            ("3273", "KOTA BANDUNG", -6.9, 107.6, 2022, "Rendah", 0, -1.0, 1.0, 1.0, 300.0),
            (None, None, None, None, 2022, "Tinggi", 2, 5.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "kode_kemendagri string, nama_clean string, lat double, lon double, tahun int, "
                                     "cluster_label string, cluster_id_raw int, skor_kerentanan double, "
                                     "jumlah_banjir double, total_hari_hujan_ekstrem double, "
                                     "jumlah_sampah_ton_per_tahun double")
    out = model.region_summary(df).collect()
    assert [r["kode_kemendagri"] for r in out] == ["3201", "3273"]
    bogor = out[0]
    assert (bogor["cluster_label"], bogor["cluster_dominan"], bogor["cluster_color"]) == ("Sedang", "Sedang", "#FDBB84")
    assert (bogor["skor_kerentanan_rata2"], bogor["avg_jumlah_banjir"], bogor["avg_total_hari_hujan_ekstrem"],
            bogor["avg_jumlah_sampah_ton_per_tahun"]) == (1.5, 9.0, 4.5, 1050.0)


NINE = [(0, 0), (0, 1), (1, 0), (5, 5), (5, 6), (7, 5), (10, 0), (11, 1), (10, 2)]


def _nine(spark):
    rows = [(i, float(x), float(y), i // 3) for i, (x, y) in enumerate(NINE)]
    return spark.createDataFrame(rows, "row_id long, a double, b double, g int")


def test_pca_centres_and_orders_components(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) * np.array([3.0, 1.0, 0.2])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "z_a double, z_b double, z_c double")
    comps, vals, trace = model.pca(df, ["z_a", "z_b", "z_c"], 2)
    cov = np.cov(x.T)
    ev = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(vals, ev[:2]) and math.isclose(trace, np.trace(cov))
    proj = model.pca_projection(df, ["z_a", "z_b", "z_c"], comps).agg(F.avg("pc1"), F.var_samp("pc1")).first()
    assert abs(proj[0]) < 1e-9 and math.isclose(proj[1], ev[0], rel_tol=1e-9)
    assert all(c[np.argmax(np.abs(c))] > 0 for c in comps)
