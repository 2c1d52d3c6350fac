from datetime import date, datetime

from riskpanel import presets
from riskpanel.operators.coverage import figure_counts, gap_reasons, monthly_revisions
from riskpanel.operators.model import place_in_tiers
from riskpanel.plans import modeling
from riskpanel.plans.build import PanelBuild
from riskpanel.plans.release import write_release_file
from riskpanel.sources.weather import point_series


def test_each_gap_has_its_reason(spark):
    regions = spark.createDataFrame([("3201",), ("3202",), ("3203",)], "kode_kemendagri string")
    rows = spark.createDataFrame([("3201", 2020, 0), ("3201", 2020, None), ("3202", 2020, None), ("9999", 2021, 5)], "code string, year int, n int")
    found = gap_reasons(figure_counts("flood", rows, "code", "year", "n"), regions, (2020, 2021), ["flood", "waste"])
    flood = {(r.kode_kemendagri, r.tahun): (r.figures, r.status) for r in found.where("source = 'flood'").collect()}
    assert flood == {
        ("3201", 2020): (1, "figure"), ("3202", 2020): (0, "only_nulls"), ("3203", 2020): (0, "region_missing"),
        ("3201", 2021): (0, "year_missing"), ("3202", 2021): (0, "year_missing"), ("3203", 2021): (0, "year_missing"),
    }
    assert {r.status for r in found.where("source = 'waste'").collect()} == {"year_missing"}


def test_revisions_name_what_changed(spark):
    measures = ", ".join(f"{m} double" for m in presets.WEATHER_MEASURES)
    schema = f"kode_kemendagri string, nama_clean string, tahun int, bulan int, {measures}"

    def month(code, year, rain, wind=1.0):
        values = {m: 1.0 for m in presets.WEATHER_MEASURES} | {"precipitation_sum_mm": rain, "wind_gusts_10m_max_kmh": wind}
        return (code, "A", year, 1, *values.values())

    before = [month("1", 2020, 5.0), month("2", 2020, 5.0), month("3", 2020, 5.0), month("4", 2020, 5.0), month("5", 2020, 0.0)]
    after = [month("1", 2020, 5.0 + 1e-12), month("2", 2020, 6.0), month("3", 2020, 5.0, None), month("5", 2020, 0.0), month("6", 2020, 1.0), month("6", 2024, 1.0)]
    found = monthly_revisions(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {r.kode_kemendagri: (r.change, r.precipitation_before, r.precipitation_after) for r in found} == {
        "2": ("changed", 5.0, 6.0), "3": ("changed", 5.0, 5.0), "4": ("removed", 5.0, None), "6": ("added", None, 1.0),
    }


def test_series_have_every_date_once(spark):
    measures = [*presets.DAILY_VARIABLES, *presets.HOURLY_VARIABLES]
    schema = "point_id long, tanggal date, kode_kemendagri string, landed_at timestamp, doc_id long, pos int, " + ", ".join(f"{m} double" for m in measures)

    def day(point, number, landed, doc, pos, rain):
        return (point, date(2020, 2, number), "3201", datetime(2020, 3, landed), doc, pos, rain, *[1.0] * (len(measures) - 1))

    rows = [day(1, 27, 1, 1, 0, 7.0), day(1, 27, 2, 2, 0, 8.0), day(1, 27, 2, 2, 1, None), day(1, 29, 1, 1, 2, 9.0), day(2, 1, 1, 3, 0, 0.0), day(None, 1, 1, 3, 0, 0.0)]
    found = {r.point_id: r for r in point_series(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {1, 2}
    assert found[1].time == ["2020-02-27", "2020-02-28", "2020-02-29"] and found[1].missing_days == 1
    assert found[1].precipitation_sum == [None, None, 9.0] and found[1].rain_sum == [1.0, None, 1.0]
    assert found[2].precipitation_sum == [0.0] and found[2].missing_days == 0


def test_model_rows_keep_score_and_tier_when_placed_anew(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fit, panel = modeling.tier_fit(spark, root), modeling.model_frame(spark, root)
    key = ["kode_kemendagri", "tahun", "jumlah_sampah_ton_per_tahun"]
    placed = sorted((r.kode_kemendagri or "", r.tahun, round(r.skor_kerentanan, 9), r.cluster_label) for r in place_in_tiers(panel, fit).collect())
    tiers = modeling.vulnerability_tiers(spark, root).select(*key, "skor_kerentanan", "cluster_label").collect()
    assert placed == sorted((r.kode_kemendagri or "", r.tahun, round(r.skor_kerentanan, 9), r.cluster_label) for r in tiers)
    later = modeling.tier_new_years(spark, root)
    assert later.count() == PanelBuild(spark, root).feature_panel.where("tahun > 2023").count() > 0


def test_release_files_keep_text_and_order(spark, tmp_path):
    rows = [("0102", 2021, ' a, "b" \\ ', 0.1), ("0101", 2022, "", None), ("0101", 2020, None, 1e-17), (None, 2020, "x", 3.0)]
    df = spark.createDataFrame(rows, "kode_kemendagri string, tahun int, name string, value double")
    found = write_release_file(df, f"{tmp_path}/release.csv", ["kode_kemendagri", "tahun"]).collect()
    assert [tuple(r) for r in found] == sorted(rows, key=lambda r: (r[0] or "", r[1]))
