import pytest
from pyspark.sql import functions as F

from riskpanel.functions import (
    annualize_units, dotted_code, frequency_band, normalize_code, occurrence_flag, pad_code, rain_band,
    rate_null_if_zero, slugify,
)


def _one(spark, expr, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_code_text_and_numbers(spark):
    got = _one(spark, normalize_code, ["3201.0", " 3201", "3201", "7", "12345", None, "abc", "3201.9"], "x string")
    assert got == ["3201", "3201", "3201", "0007", "12345", None, None, "3201"]


def test_dotted_code_rounds_half_even_before_truncating(spark):
    assert _one(spark, dotted_code, [32.05, 32.1, 32.04999999, None], "x double") == ["3205", "3210", "3205", None]


def test_pad_code_never_shortens(spark):
    assert _one(spark, pad_code, ["7", "3201", "12345"], "x string") == ["0007", "3201", "12345"]


def test_slugify(spark):
    assert _one(spark, slugify, ["KOTA BANDUNG/BARAT"], "x string") == ["kota_bandung_barat"]


def test_rain_band_boundaries(spark):
    got = _one(spark, rain_band, [1499.9, 1500.0, 2500.0, 4000.0, None], "x double")
    assert got == ["Rendah (<1500mm)", "Sedang (1500-2500mm)", "Tinggi (2500-4000mm)",
                   "Sangat Tinggi (>4000mm)", None]


def test_frequency_band_and_flag(spark):
    vals = [None, 0, 3, 4, 10, 11, -1]
    bands = _one(spark, frequency_band, vals, "x long")
    assert bands == ["Data Null", "1 - Tidak Ada Banjir", "2 - Frekuensi Rendah (1-3x)",
                     "3 - Frekuensi Sedang (4-10x)", "3 - Frekuensi Sedang (4-10x)",
                     "4 - Frekuensi Tinggi (>10x)", "2 - Frekuensi Rendah (1-3x)"]
    assert _one(spark, occurrence_flag, vals, "x long") == [0, 0, 1, 1, 1, 1, 0]


def test_annualize_units(spark):
    df = spark.createDataFrame([(10.0, 2014), (10.0, 2017), (10.0, 2020), (None, 2020)], "v double, y int")
    got = [r[0] for r in df.select(annualize_units("v", "y")).collect()]
    assert got == [3650.0, 10.0, 3650.0, None]


def test_rate_null_if_zero(spark):
    df = spark.createDataFrame([(10.0, 2.0), (10.0, 0.0), (None, 2.0), (1.0, None)], "n double, d double")
    assert [r[0] for r in df.select(rate_null_if_zero("n", "d")).collect()] == [5.0, None, None, None]


@pytest.mark.parametrize("value", ["1e3", "NaN"])
def test_normalize_code_odd_numbers(spark, value):
    got = _one(spark, normalize_code, [value], "x string")[0]
    assert got in ("1000", None)
