import math

from riskpanel.operators import profile


def test_skewness_bias_corrected(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (10.0, 5.0)], "a double, b double")
    got = {r["column_name"]: r["skewness"] for r in profile.skewness(df, ["a", "b", "missing"]).collect()}
    assert math.isclose(got["a"], 1.469335, rel_tol=1e-6)
    assert got["b"] == 0.0 and "missing" not in got


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (4.0, 5.0)], "a double, b double")
    cells = {(r["column_a"], r["column_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert math.isclose(cells[("a", "b")], 0.891042, rel_tol=1e-6)
    assert math.isclose(cells[("a", "b")], cells[("b", "a")], rel_tol=1e-12) and cells[("a", "a")] == 1.0


def test_histogram_counts_sum_and_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 1, 2, 5, 7, 30]] + [(None,)], "x double")
    h = profile.histogram(df, "x", 30).collect()
    allc = [r for r in h if r["subset"] == "all"]
    pos = [r for r in h if r["subset"] == "positive"]
    assert len(allc) == 30 and sum(r["count"] for r in allc) == 7
    assert sum(r["count"] for r in pos) == 5
    assert [r["count"] for r in sorted(allc, key=lambda r: r["bin"])][-1] == 1


def test_histogram_single_value_widens_range(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = sorted(profile.histogram(df, "x", 30).where("subset = 'all'").collect(), key=lambda r: r["bin"])
    assert h[0]["lower"] == 2.5 and math.isclose(h[-1]["upper"], 3.5)
    assert sum(r["count"] for r in h) == 2


def test_null_similarity_and_patterns(spark):
    df = spark.createDataFrame([(1, None, None), (2, 3, None), (None, 4, 5)], "a int, b int, c int")
    pats = {r["pattern"]: r["rows"] for r in profile.null_patterns(df).collect()}
    assert pats == {"011": 1, "001": 1, "100": 1}
    sim = {(r["column_a"], r["column_b"]): r["mismatches"] for r in profile.null_similarity(df).collect()}
    assert sim == {("a", "b"): 2, ("a", "c"): 3, ("b", "c"): 1}


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    r = profile.box_stats(df, "v", ["g"]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.0, 1)


def test_density_curve_integrates_to_about_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4, 8, 0]], "x double")
    rows = sorted(profile.density_curve(df, "x", 200).collect(), key=lambda r: r["point"])
    assert len(rows) == 200 and rows[0]["x"] == 1.0 and rows[-1]["x"] == 8.0
    step = rows[1]["x"] - rows[0]["x"]
    assert 0.5 < sum(r["density"] for r in rows) * step < 1.0


def test_average_linkage_order(spark):
    steps = profile.average_linkage_order(["a", "b", "c"], {("a", "b"): 1.0, ("a", "c"): 4.0, ("b", "c"): 2.0})
    assert [(s["columns"], s["distance"]) for s in steps] == [(["a", "b"], 1.0), (["c", "a", "b"], 3.0)]


def test_density_curve_matches_direct_computation(spark):
    import numpy as np

    vals = np.array([1.0, 2.0, 2.0, 3.0, 5.0, 8.0, 13.0])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(0.0,), (None,), (-4.0,)], "x double")
    got = sorted(profile.density_curve(df, "x", 200).collect(), key=lambda r: r["point"])
    n = len(vals)
    h = vals.std(ddof=1) * n ** (-0.2)
    grid = np.linspace(vals.min(), vals.max(), 200)
    dens = np.exp(-((grid[:, None] - vals[None, :]) ** 2) / (2 * h * h)).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["point"] for r in got] == list(range(1, 201))
    assert all(math.isclose(r["x"], g, rel_tol=1e-12, abs_tol=1e-12) for r, g in zip(got, grid))
    assert all(math.isclose(r["density"], d, rel_tol=1e-9) for r, d in zip(got, dens))


def test_density_curve_is_empty_below_two_values(spark):
    df = spark.createDataFrame([(4.0,), (0.0,), (None,)], "x double")
    assert profile.density_curve(df, "x", 200).count() == 0


def test_histogram_matches_direct_binning(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 40, 200).astype(float), [0.0, 39.0, 39.0]])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = {(r["subset"], r["bin"]): r["count"] for r in profile.histogram(df, "x", 30).collect()}
    for subset, v in (("all", vals), ("positive", vals[vals > 0])):
        lo, hi = v.min(), v.max()
        w = (hi - lo) / 30
        # Values that sit exactly on an edge belong to the bin that starts there.
        edges = lo + np.arange(31) * w
        idx = np.array([min(29, max(0, int(np.searchsorted(edges, x, side="right")) - 1)) for x in v])
        expected = np.bincount(idx, minlength=30)
        assert [got[(subset, b)] for b in range(1, 31)] == expected.tolist()


def test_preview_rows_in_key_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (None, "z"), (2, "b")], "k int, v string")
    assert [r["v"] for r in profile.preview_rows(df, ["k"], 3).collect()] == ["a", "b", "c"]
