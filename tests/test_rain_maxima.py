from datetime import date, timedelta

from riskpanel.operators.rollup import multiday_rain_maxima
from riskpanel.plans import reports
from riskpanel.plans.build import PanelBuild
from riskpanel.sources.weather import rain_by_point_day

DAYS = "point_id long, tanggal date, kode_kemendagri string, precipitation_sum double"


def test_windows_need_every_day_and_never_join_points(spark):
    rows = [(1, date(2019, 12, 30), "3201", 10.0), (1, date(2019, 12, 31), "3201", 20.0), (1, date(2020, 1, 1), "3201", 30.0),
            (1, date(2020, 1, 2), "3201", None), (1, date(2020, 1, 3), "3201", 5.0), (1, date(2020, 1, 5), "3201", 6.0),
            (2, date(2020, 1, 2), "3201", 50.0), (3, date(2020, 1, 1), "3202", None)]
    rows += [(4, date(2021, 3, i), "3203", float(i)) for i in range(1, 7)]
    found = {(r[0], r[1]): tuple(r[2:]) for r in multiday_rain_maxima(spark.createDataFrame(rows, DAYS)).collect()}
    assert found == {("3201", 2019): (20.0, None, None), ("3201", 2020): (50.0, 60.0, None), ("3203", 2021): (6.0, 15.0, 20.0)}


def test_maxima_match_a_plain_walk_over_the_days(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    days = rain_by_point_day(PanelBuild(spark, root).weather_docs).collect()
    rain = {(r.point_id, r.tanggal): r.precipitation_sum for r in days}
    assert len(rain) == len(days)
    want = {}
    for r in days:
        for at, width in enumerate((1, 3, 5)):
            span = [rain.get((r.point_id, r.tanggal - timedelta(i))) for i in range(width)]
            if None not in span:
                best = want.setdefault((r.kode_kemendagri, r.tanggal.year), [None] * 3)
                best[at] = max(best[at] or 0, sum(span))
    found = {(r[0], r[1]): r[2:] for r in reports.multiday_rain_maxima(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all((a is None) == (b is None) and abs((a or 0) - (b or 0)) < 1e-6 for k in want for a, b in zip(found[k], want[k]))
