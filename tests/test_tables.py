"""Jobs over the sf0.01 tables against their reference SQL and their stated laws."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from riskpanel.plans import modeling, reports, sql_checks
from riskpanel.sources.tables import RAW_TABLES, table_path


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(root):
    c = duckdb.connect()
    for t in RAW_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return c


def _key(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same(spark_df, con, sql):
    """Same rows in any order; doubles equal to a relative 1e-9."""
    got = sorted((tuple(r) for r in spark_df.collect()), key=lambda r: repr(_key(r)))
    exp = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=lambda r: repr(_key(r)))
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, bad[:3]


@pytest.mark.parametrize("name", sorted(sql_checks.ORACLE_SQL))
def test_job_matches_reference_sql(spark, con, root, name):
    from riskpanel.plans import bundle
    from riskpanel.streaming import jobs

    module = next(m for m in (reports, modeling, jobs, bundle) if hasattr(m, name))
    _same(getattr(module, name)(spark, root), con, sql_checks.ORACLE_SQL[name])


def test_panel_keys_and_columns(spark, root):
    fp = reports.feature_panel(spark, root)
    assert len(fp.columns) == 43 and len(reports.master_panel(spark, root).columns) == 35
    # Only two waste units can repeat a region-year.
    dup = fp.groupBy("kode_kemendagri", "tahun").count().where("count > 1").join(
        reports.waste_unit_conflicts(spark, root), ["kode_kemendagri", "tahun"], "left_anti")
    assert dup.count() == 0


def test_flood_totals_are_conserved(spark, root):
    from riskpanel.functions import normalize_code
    rec = reports.flood_api_ingest(spark, root).where(
        normalize_code("kode_kabupaten_kota").isNotNull() & F.col("tahun").isNotNull())
    annual = reports.flood_annual(spark, root)
    assert annual.agg(F.sum("jumlah_banjir")).first()[0] == rec.agg(F.sum("jumlah_banjir")).first()[0]
    assert annual.groupBy("kode_kemendagri", "tahun").count().where("count > 1").count() == 0


def test_z_scores_have_mean_zero_and_unit_deviation(spark, root):
    z = modeling.standardized_features(spark, root)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in z.columns[2:]],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in z.columns[2:]]).first()
    for c in z.columns[2:]:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or abs(stats[f"s_{c}"]) < 1e-12


def test_tiers_are_a_fixed_point_and_ordered(spark, root):
    tiers = modeling.vulnerability_tiers(spark, root)
    prof = modeling.tier_profile(spark, root).collect()
    assert sum(r["jumlah_observasi"] for r in prof) == tiers.count()
    scores = [r["avg_skor_kerentanan"] for r in prof]
    assert scores == sorted(scores)
    cents = modeling.kmeans_centroids(spark, root).collect()
    assert len(cents) == 3 and all(r["size"] > 0 for r in cents)
    # The size-weighted mean of the centroids is the zero vector.
    dims = len(cents[0]["centroid"])
    for d in range(dims):
        assert abs(sum(r["size"] * r["centroid"][d] for r in cents)) < 1e-6 * tiers.count()


def test_stream_equals_batch(spark, root):
    from riskpanel.streaming import jobs
    a = jobs.flood_annual_stream(spark, root)
    b = reports.flood_annual(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    m = jobs.weather_monthly_stream(spark, root)
    bm = reports.weather_monthly(spark, root)
    keys = ["kode_kemendagri", "nama_clean", "tahun", "bulan"]
    j = m.alias("s").join(bm.alias("b"), keys, "full")
    assert j.where(F.col("s.rainy_days").isNull() | F.col("b.rainy_days").isNull()).count() == 0
    diff = j.select(F.max(F.abs(F.col("s.precipitation_sum_mm") - F.col("b.precipitation_sum_mm")))).first()[0]
    assert diff is None or diff < 1e-6


def test_validation_report_has_every_check(spark, root):
    rep = {r["check"]: r for r in reports.validation_report(spark, root).collect()}
    assert set(rep) == {"region_count", "foreign_key", "unique_panel", "unique_flood", "unique_waste",
                        "unique_weather", "weather_coverage", "lat_lon_present", "waste_flag_present", "rain_present"}
    assert rep["region_count"]["observed"] == 514 and rep["waste_flag_present"]["passed"]
    assert rep["unique_flood"]["observed"] == 0 and rep["unique_weather"]["observed"] == 0
    unknown = reports.unknown_region_codes(spark, root).count()
    assert rep["foreign_key"]["observed"] == unknown


def test_band_silhouette_estimate_is_close(spark, root):
    exact = modeling.band_cluster_quality(spark, root).first()["silhouette"]
    approx = modeling.band_silhouette_approx(spark, root).first()
    assert math.isclose(approx["silhouette"], exact, abs_tol=max(0.02, 0.1 * abs(exact)))


def test_tier_partition_is_a_fixed_point(spark, root):
    tiers, _, zf = modeling._tier_rows(spark, root)
    cents = {r["cluster_id"]: r["centroid"] for r in modeling.kmeans_centroids(spark, root).collect()}
    assert sorted(cents) == [0, 1, 2]

    def sq(c):
        return sum((F.col(z) - F.lit(float(v))) ** 2 for z, v in zip(zf, c))

    own = F.when(F.col("cluster_id_raw") == 0, sq(cents[0])).when(F.col("cluster_id_raw") == 1, sq(cents[1])) \
        .otherwise(sq(cents[2]))
    nearest = F.least(*[sq(cents[k]) for k in range(3)])
    bad = tiers.where(own > nearest + 1e-9).count()
    assert bad == 0


def test_rain_quantiles_are_within_the_rank_tolerance(spark, con, root):
    got = reports.daily_rain_quantiles_approx(spark, root).collect()
    values = con.execute(f"""
        WITH d AS ({sql_checks.WEATHER_DAILY_ROWS_SQL})
        SELECT kode_kemendagri, CAST(year(tanggal) AS INTEGER), list_sort(list(precipitation_sum))
        FROM d WHERE precipitation_sum IS NOT NULL GROUP BY ALL""").fetchall()
    sorted_vals = {(k, y): v for k, y, v in values}
    assert len(got) == len(sorted_vals)
    for r in got:
        vals = sorted_vals[(r["kode_kemendagri"], r["tahun"])]
        n = len(vals)
        assert r["n_days"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, math.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approximate_distinct_codes_are_within_five_percent(spark, root):
    for r in reports.distinct_codes_approx(spark, root).collect():
        assert abs(r["approx_distinct"] - r["exact_distinct"]) <= max(0.05 * r["exact_distinct"], 0.5)
