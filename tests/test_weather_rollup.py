import datetime

import pytest

from riskpanel.operators import rollup
from riskpanel.sources import weather

META = ("kode_kemendagri string, nama_clean string, nama_singkat string, tipe string, latitude_request double, "
        "longitude_request double, periode_start string, periode_end string, daily_variables_requested array<string>, "
        "hourly_variables_requested array<string>, point_id bigint")
DOC_SCHEMA = (f"doc_id bigint, file_name string, landed_at timestamp, "
              f"daily struct<time: array<string>, precipitation_sum: array<double>, rain_sum: array<double>, "
              f"precipitation_hours: array<double>, wind_gusts_10m_max: array<double>, "
              f"et0_fao_evapotranspiration: array<double>>, "
              f"hourly struct<time: array<string>, soil_moisture_0_to_7cm: array<double>>, "
              f"metadata_wilayah struct<{META.replace(' string', ': string').replace(' double', ': double').replace(' bigint', ': bigint').replace(' array<string>', ': array<string>')}>")


def _meta(code="3201", point=1, start="2020-01-01", end="2020-01-31"):
    return (code, "KAB X", "X", "KAB", -6.5, 106.8, start, end, [], [], point)


def _doc(doc_id, fname, landed, days, precip, hours, hourly=None, meta=None, short=False):
    n = len(days)
    daily = (days, precip, precip, hours[: n - 1] if short else hours, [10.0] * n, [3.0] * n)
    return (doc_id, fname, landed, daily, hourly, meta or _meta())


@pytest.fixture()
def docs(spark):
    t0 = datetime.datetime(2020, 2, 1)
    rows = [
        # Landed twice: the later landing replaces the first.
        _doc(1, "f1", t0, ["2020-01-01", "2020-01-02"], [100.0, 100.0], [1.0, 1.0]),
        _doc(2, "f1", t0 + datetime.timedelta(days=1), ["2020-01-01", "2020-01-02"], [0.0, 60.0], [0.0, 4.0],
             hourly=(["2020-01-01T00:00", "2020-01-01T01:00", "2020-01-02T00:00"], [0.2, None, 0.4])),
        # Unequal daily arrays: quarantined.
        _doc(3, "f2", t0, ["2020-01-03", "2020-01-04"], [5.0, 5.0], [1.0, 1.0], short=True),
        # A month of missing precipitation.
        _doc(4, "f3", t0, ["2020-02-01"], [None], [None], meta=_meta(start="2020-02-01", end="2020-02-29")),
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_current_documents_and_quarantine(spark, docs):
    state = weather.publish_current_docs(weather.merged_docs(weather.landings(docs))).collect()
    cur = {r["file_name"]: (r["doc_id"], r["landings"]) for r in state}
    assert cur == {"f1": (2, 2), "f2": (3, 1), "f3": (4, 1)}
    rej = [(r["item"], r["reason"]) for r in weather.rejected_daily_docs(docs).collect()]
    assert rej == [("3", "unequal_daily_arrays")]


def test_daily_rows_take_current_document_and_soil_mean(spark, docs):
    rows = sorted(weather.daily_rows(docs).collect(), key=lambda r: r["tanggal"])
    assert [(r["doc_id"], str(r["tanggal"]), r["soil_moisture_0_to_7cm"]) for r in rows] == [
        (2, "2020-01-01", 0.2), (2, "2020-01-02", 0.4), (4, "2020-02-01", None)]


def test_monthly_rollup_nulls_thresholds_and_intensity(spark, docs):
    m = {(r["tahun"], r["bulan"]): r for r in rollup.weather_monthly(weather.daily_rows(docs)).collect()}
    jan, feb = m[(2020, 1)], m[(2020, 2)]
    assert (jan["precipitation_sum_mm"], jan["rainy_days"], jan["heavy_rain_days_50mm"]) == (60.0, 1, 1)
    # Day with 0 rain hours is left out of mean intensity.
    assert jan["rain_intensity_mm_per_hour_avg"] == 15.0
    assert (feb["precipitation_sum_mm"], feb["rainy_days"], feb["max_daily_precipitation_mm"]) == (0.0, 0, None)


def test_yearly_means_are_means_of_monthly_means(spark):
    monthly = spark.createDataFrame(
        [("3201", "X", 2020, 1, 1.0), ("3201", "X", 2020, 2, 3.0)],
        "kode_kemendagri string, nama_clean string, tahun int, bulan int, et0_fao_evapotranspiration_mm_avg double")
    from pyspark.sql import functions as F
    from riskpanel import presets
    for c in presets.WEATHER_MEASURES:
        if c not in monthly.columns:
            monthly = monthly.withColumn(c, F.lit(None).cast("double"))
    y = rollup.weather_yearly(monthly).collect()[0]
    assert y["et0_fao_evapotranspiration_mm_avg"] == 2.0
    assert y["precipitation_sum_mm"] == 0.0 and y["max_daily_precipitation_mm"] is None


def test_wettest_days_keeps_ten_per_region_in_order(spark):
    rows = [("3201", datetime.date(2020, 1, d), 1, float(d % 7)) for d in range(1, 31)]
    rows += [("3202", datetime.date(2020, 1, 1), 2, 5.0)]
    daily = spark.createDataFrame(rows, "kode_kemendagri string, tanggal date, point_id bigint, precipitation_sum double")
    got = rollup.wettest_days(daily, 10).collect()
    r3201 = sorted((r["rnk"], r["precipitation_sum"], r["tanggal"]) for r in got if r["kode_kemendagri"] == "3201")
    expected = sorted(rows[:30], key=lambda t: (-t[3], t[1]))[:10]
    assert [(v, d) for _, v, d in r3201] == [(t[3], t[1]) for t in expected]
    assert [r["rnk"] for r in got if r["kode_kemendagri"] == "3202"] == [1]


def test_landings_in_any_order_give_the_same_table(spark, docs):
    a, b = (weather.landings(docs.where(f"doc_id in {ids}")) for ids in ("(1, 3)", "(2, 4)"))
    rows = [sorted(tuple(r) for r in weather.publish_current_docs(weather.merged_docs(x)).collect()) for x in (weather.landings(docs), a.unionByName(b), b.unionByName(a))]
    assert rows[0] == rows[1] == rows[2]


def test_soil_means_with_hours_in_any_order(spark):
    days = ["2020-01-01", "2020-01-02", None]
    hours = [f"{day}T{h:02d}:00" for day in days[:2] for h in range(24)]
    values = [float(h) if h % 5 else None for h in range(48)]
    want = [sum(v for v in values[i:i + 24] if v is not None) / sum(v is not None for v in values[i:i + 24]) for i in (0, 24)]
    t0 = datetime.datetime(2020, 2, 1)
    rows = [
        _doc(1, "ordered", t0, days[:2], [1.0] * 2, [1.0] * 2, hourly=(hours, values)),
        _doc(2, "reversed", t0, days, [1.0] * 3, [1.0] * 3, hourly=(hours[::-1], values[::-1])),
        _doc(3, "day twice", t0, [days[0], days[0]], [1.0] * 2, [1.0] * 2, hourly=([f"{days[0]}T00:00"] * 48, values)),
        _doc(4, "unequal", t0, days[:1], [1.0], [1.0], hourly=(hours, values[:5])),
        _doc(5, "no readings", t0, days[:1], [1.0], [1.0], hourly=(hours[:24], [None] * 24)),
    ]
    found = weather.landed_daily_rows(spark.createDataFrame(rows, DOC_SCHEMA)).orderBy("doc_id", "pos").collect()
    whole = sum(v for v in values if v is not None) / sum(v is not None for v in values)
    got = [r["soil_moisture_0_to_7cm"] for r in found]
    assert got == pytest.approx([*want, *want, None, whole, whole, None, None])


def test_a_good_landing_takes_its_file_out_of_quarantine(spark, tmp_path, docs):
    from riskpanel.streaming import jobs

    def land(batch):
        batch.coalesce(1).write.mode("append").parquet(str(tmp_path / "weather_docs.parquet"))
        return jobs.weather_tables(spark, str(tmp_path))

    land(docs.where("doc_id in (1, 4)"))
    assert [r["item"] for r in land(docs.where("doc_id in (2, 3)"))[1].collect()] == ["3"]
    good = _doc(9, "f2", datetime.datetime(2020, 3, 1), ["2020-01-03"], [7.0], [1.0])
    monthly, rejected = land(spark.createDataFrame([good], DOC_SCHEMA))
    assert rejected.isEmpty()
    assert {r["bulan"]: r["precipitation_sum_mm"] for r in monthly.collect()} == {1: 67.0, 2: 0.0}
