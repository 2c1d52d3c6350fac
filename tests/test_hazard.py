import datetime
import math
import random

import pytest

from riskpanel.operators import hazard, model, rollup
from riskpanel.operators.spatial import EARTH_KM, nearest_points
from riskpanel.plans import modeling, reports
from riskpanel.sources import files, flood_api, weather


def km(a, b):
    (lat, lon), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(half, 1)))


def test_nearest_points_match_comparing_all(spark):
    rng = random.Random(2)
    crowd = [(rng.uniform(-8, -5), rng.uniform(105, 108)) for _ in range(60)]
    spots = crowd + [(0.0, 179.9), (0.0, -179.9), (89.5, 10.0), (89.0, -170.0), (-90.0, 0.0), crowd[0], (40.0, -100.0)]
    points = spark.createDataFrame([(i, *p, i % 2) for i, p in enumerate(spots)], "point long, lat double, lon double, kind int")
    found = nearest_points(points.withColumnRenamed("point", "place"), points, 3, ["kind"], apart=True).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.km, r.point)):
        got.setdefault(r.place, []).append(r.point)
    for i, p in enumerate(spots):
        others = sorted((km(p, q), j) for j, q in enumerate(spots) if j != i and j % 2 == i % 2)[:3]
        assert got[i] == [j for _, j in others]


def test_return_levels_by_hand(spark):
    rows = [("3201", y, x, None, 7.0) for y, x in ((2012, 70.0), (2013, 50.0), (2014, 120.0))] + [("3202", 2012, 9.0, None, None)]
    maxima = spark.createDataFrame(rows, "kode_kemendagri string, tahun int, max_1d_mm double, max_3d_mm double, max_5d_mm double")
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in hazard.return_levels(maxima).collect()}
    assert found["3201", 1, 10] == (3, pytest.approx(136.3231, abs=1e-4))
    assert [v for (_, d, _), v in found.items() if d == 5] == [(3, pytest.approx(7.0))] * 6
    assert len(found) == 12


def test_trends_by_hand(spark):
    rows = [("3201", "X", y, x) for y, x in ((2012, 1), (2013, 3), (2015, 3), (2016, 6))] + [("3202", None, 2012, 5), ("3203", None, 2012, 5), ("3203", None, 2013, 5)]
    found = {r[0]: tuple(r[1:]) for r in hazard.count_trends(spark.createDataFrame(rows, "kode_kemendagri string, nama_clean string, tahun int, jumlah_banjir long")).collect()}
    assert found == {"3201": ("X", 4, 1.125, 5, pytest.approx(0.148562, abs=1e-6)), "3203": (None, 2, 0.0, 0, 1.0)}


def test_rain_comes_from_own_points_or_the_nearest(spark):
    day = datetime.date
    days = spark.createDataFrame(
        [(1, day(2020, 1, 1), "old", 4.0), (1, day(2020, 1, 2), "old", 8.0), (2, day(2020, 1, 1), "x", 1.0), (3, day(2020, 3, 1), "x", 5.0), (3, day(2020, 2, 1), "x", None), (9, day(2019, 1, 1), "x", 7.0)],
        "point_id long, tanggal date, kode_kemendagri string, precipitation_sum double")
    points = spark.createDataFrame([(1, "A", 0.0, 100.0), (2, "B", 0.0, 101.0), (3, "B", 0.0, 103.0)], "point_id long, kode_kemendagri string, latitude double, longitude double")
    regions = spark.createDataFrame([("A", 0.0, 100.0), ("C", 0.0, 100.5)], "kode_kemendagri string, latitude double, longitude double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in hazard.complete_rain(days, points, regions).collect()}
    half, far = km((0, 0), (0, 0.5)), km((0, 0), (0, 3))
    assert found == {
        ("A", 2020, 1): ("own", 1, 0.0, 6.0), ("C", 2020, 1): ("near", 2, pytest.approx(half), pytest.approx(3.5)),
        ("A", 2020, 3): ("near", 1, pytest.approx(far), 5.0), ("C", 2020, 3): ("near", 1, pytest.approx(km((0, 0), (0, 2.5))), 5.0),
    }


def test_hotspots_compare_regions_with_their_neighbours(spark):
    rows = [(f"{i}", "n", 0.0, float(i), 10.0 if i < 7 else 0.0) for i in range(14)]
    found = {r.kode_kemendagri: r for r in hazard.hotspots(spark.createDataFrame(rows, "kode_kemendagri string, nama_clean string, lat double, lon double, skor_kerentanan_rata2 double")).collect()}
    assert found["0"].pattern == "high-high" and found["13"].pattern == "low-low" and found["0"].local_i == pytest.approx(1)
    alone = hazard.hotspots(spark.createDataFrame(rows[:1], "kode_kemendagri string, nama_clean string, lat double, lon double, skor_kerentanan_rata2 double")).first()
    assert tuple(alone) == ("0", "n", 0.0, None, None, None)


def test_gap_sensitivity_laws(spark, data_dir):
    rows = modeling._model_rows(reports.PanelBuild(spark, f"{data_dir}/sf0.001"))
    found = model.gap_sensitivity(rows).collect()
    assert sum(r.years for r in found) == rows.count()
    for kind in ("score_median", "score_zero"):
        assert abs(sum(r.years * r[kind] for r in found)) < 1e-6
    assert all(r.rank_zero == 1 + sum(o.score_zero > r.score_zero + 1e-9 for o in found) for r in found)
    full = model.gap_sensitivity(rows.fillna(3.0, ["jumlah_kejadian_bnpb"])).collect()
    assert all(abs(r.score_median - r.score_zero) < 1e-12 and r.rank_median == r.rank_zero for r in full)


def test_every_flood_record_is_accounted_for(spark):
    def page(number, source, offset, records):
        return (number, source, offset, 2, datetime.datetime(2020, 1, 1), None if records is None else 0, None if records is None else len(records), records)

    def record(code, year, count="1"):
        return ("1", "32", "P", code, "N", count, "K", year)

    a, b, bad, none = record("3201", "2020"), record("3202", "2020", None), record("3201D", "2020"), record("3203", None)
    pages = [page(1, "s", 0, [a, b]), page(1, "s", 0, [a, b]), page(2, "s", 0, [a, b]), page(3, "s", 2, [bad, none]), page(4, "s", 4, [a]), page(5, "s", 6, [a, b]),
             page(6, "t", 0, [a, b]), page(7, "t", 2, None)]
    schema = "page_id long, source string, page_offset long, page_limit int, fetched_at timestamp, array_path int, n_records int, records array<struct<" + ", ".join(f"{c}: string" for c in flood_api.presets.FLOOD_RECORD_COLUMNS) + ">>"
    summary = spark.createDataFrame(pages, schema)
    found = flood_api.record_balance(summary, rollup.unreadable_flood_records(flood_api.flood_records(summary)))
    assert sorted(map(tuple, found.collect())) == [("s", 9, 0, 2, 3, 2, 2), ("t", 2, 2, 0, 0, 0, 0)]


def test_documents_come_back_from_their_folder(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    b = reports.PanelBuild(spark, root)
    found = reports.weather_folder_rebuild(spark, root, str(tmp_path / "out"))
    current = weather.current_docs(b.weather_docs)
    assert found.count() + spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == current.count()
    back = files.read_weather_documents(spark, str(tmp_path / "out" / "documents"), lines=True)
    known = back.select("file_name").collect()
    want = current.join(back.select("file_name"), "file_name", "left_semi")
    for column in ("daily", "hourly", "latitude", "elevation"):
        assert sorted(map(str, back.select("file_name", column).collect())) == sorted(map(str, want.select("file_name", column).collect()))
    assert len(known) == len({r[0] for r in known})


def test_preview_of_the_tiers(spark, data_dir):
    found = modeling.tier_preview(spark, f"{data_dir}/sf0.001").collect()
    rows = modeling.vulnerability_tiers(spark, f"{data_dir}/sf0.001").collect()
    assert [(r.kode_kemendagri, r.tahun) for r in found] == sorted((r.kode_kemendagri, r.tahun) for r in rows)[:5]


def test_numbers_with_letters_are_rejected_codes(spark):
    waste = spark.createDataFrame([(1, "3201D"), (2, "3201f"), (3, " 3201.0"), (4, "x"), (4, "x"), (5, "12345678901234567890"), (6, "NaN")], "id long, kode_kabupaten_kota string")
    assert sorted(r.item for r in rollup.rejected_waste_rows(waste).collect()) == ["1", "2", "4", "6"]
    assert waste.where("id = 5").select(rollup.normalize_code("kode_kabupaten_kota")).first()[0] == "12345678901234567890"


def test_daily_arrays_do_not_cross_the_network(spark, data_dir):
    plan = weather.daily_rows(spark.read.parquet(f"{data_dir}/sf0.001/weather_docs.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
