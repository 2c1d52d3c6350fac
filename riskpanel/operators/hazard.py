"""What a region should reckon with: rare rainfall, trends in floods, gaps in rain, clusters of vulnerable neighbours."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskpanel.operators.spatial import great_circle_km, nearest_points

EULER_GAMMA = 0.5772156649
RETURN_PERIODS = (2, 5, 10, 25, 50, 100)


def return_levels(maxima: DataFrame, periods=RETURN_PERIODS, widths=(1, 3, 5)) -> DataFrame:
    """Rain exceeded once in so many years, per region and number of days.

    ``maxima`` has one row for each region and year.  A Gumbel distribution is fitted through the first two
    L-moments of at least two yearly maxima; equal maxima give themselves for every period.
    """
    long = maxima.select("kode_kemendagri", F.inline(F.array(*(F.struct(F.lit(w).alias("duration_days"), F.col(f"max_{w}d_mm").cast("double").alias("x")) for w in widths)))).where("x is not null")
    keys = ["kode_kemendagri", "duration_days"]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("x")) - 1
    n = F.col("n_years")
    fitted = long.withColumn("below", place).groupBy(*keys).agg(F.count("*").alias("n_years"), F.avg("x").alias("mean"), F.sum(F.col("below") * F.col("x")).alias("weighted")).where("n_years > 1")
    scale = (2 * F.col("weighted") / (n * (n - 1)) - F.col("mean")) / math.log(2)
    fitted = fitted.withColumn("scale", scale).withColumn("location", F.col("mean") - EULER_GAMMA * F.col("scale"))
    reduced = [F.struct(F.lit(t).alias("return_period"), F.lit(-math.log(-math.log(1 - 1 / t))).alias("reduced")) for t in periods]
    levels = fitted.select(*keys, "n_years", "scale", "location", F.inline(F.array(*reduced)))
    return levels.select(*keys, "return_period", "n_years", (F.col("location") + F.col("scale") * F.col("reduced")).alias("level_mm"))


@F.pandas_udf(DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value lies at least ``z`` from 0."""
    return z.map(lambda v: math.erfc(v / math.sqrt(2)), na_action="ignore")


def count_trends(annual: DataFrame, value: str = "jumlah_banjir") -> DataFrame:
    """Mann-Kendall test and Theil-Sen slope of each region's yearly counts.

    ``annual`` has one row for each region and year; regions with a single year are left out.  Every pair of a region's years is
    compared, of which there are as many as calendar years allow, so no single extreme year decides.
    """
    rows = annual.select("kode_kemendagri", "nama_clean", "tahun", F.col(value).alias("x")).where("x is not null and tahun is not null")
    earlier = rows.select("kode_kemendagri", F.col("tahun").alias("tahun0"), F.col("x").alias("x0"))
    rise = F.col("x") - F.col("x0")
    pairs = rows.join(earlier, "kode_kemendagri").where("tahun > tahun0").groupBy("kode_kemendagri").agg(
        F.median(rise / (F.col("tahun") - F.col("tahun0"))).alias("slope"), F.sum(F.signum(rise.cast("double"))).cast("long").alias("s"))
    t, n, s = F.col("t"), F.col("n_years"), F.col("s")
    ties = rows.groupBy("kode_kemendagri", "x").agg(F.count("*").alias("t"), F.max("nama_clean").alias("nama_clean"))
    spread = ties.groupBy("kode_kemendagri").agg(F.max("nama_clean").alias("nama_clean"), F.sum("t").alias("n_years"), F.sum(t * (t - 1) * (2 * t + 5)).alias("tied"))
    variance = (n * (n - 1) * (2 * n + 5) - F.col("tied")) / 18
    z = F.when(s == 0, 0.0).otherwise((F.abs(s) - 1) / F.sqrt(variance))
    return pairs.join(spread, "kode_kemendagri").select("kode_kemendagri", "nama_clean", "n_years", "slope", "s", two_sided(z).alias("p_value"))


def complete_rain(days: DataFrame, points: DataFrame, regions: DataFrame, count: int = 3) -> DataFrame:
    """Mean daily rain for every region and month, from its own grid points or else from the ``count`` nearest ones.

    Nearest points weigh by the inverse square of their distance, of at least 1 km.  Months in which no point has a
    figure don't appear.
    """
    where = points.select("point_id", F.col("kode_kemendagri").alias("code"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    months = ["tahun", "bulan"]
    monthly = days.where("precipitation_sum is not null").groupBy("point_id", F.year("tanggal").alias("tahun"), F.month("tanggal").alias("bulan")).agg(F.avg("precipitation_sum").alias("mm"))
    monthly = monthly.join(where, "point_id")
    places = regions.select(F.col("kode_kemendagri").alias("place"), F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"))
    own = monthly.join(places, F.col("code") == F.col("place")).select("place", *months, F.col("point_id").alias("point"), "mm", "lat", "lon", "lat0", "lon0")
    own = own.withColumn("km", great_circle_km("lat0", "lon0", "lat", "lon")).groupBy("place", *months).agg(
        F.lit("own").alias("source"), F.count("*").cast("int").alias("points"), F.min("km").alias("nearest_km"), F.avg("mm").alias("rain_mm_per_day"))
    first, last = monthly.agg(*(f(F.make_date("tahun", "bulan", F.lit(1))) for f in (F.min, F.max))).first()
    month = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month")
    wanted = places.select("place", F.col("lat0").alias("lat"), F.col("lon0").alias("lon"), month).select("place", "lat", "lon", F.year("month").alias("tahun"), F.month("month").alias("bulan"))
    wanted = wanted.join(monthly.select(*months).distinct(), months, "left_semi").join(own.select("place", *months), ["place", *months], "left_anti")
    near = nearest_points(wanted, monthly.select(F.col("point_id").alias("point"), "mm", "lat", "lon", *months), count, months)
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    near = near.groupBy("place", *months).agg(
        F.lit("near").alias("source"), F.count("*").cast("int").alias("points"), F.min("km").alias("nearest_km"), (F.sum(weight * F.col("mm")) / F.sum(weight)).alias("rain_mm_per_day"))
    return own.unionByName(near).withColumnRenamed("place", "kode_kemendagri")


def hotspots(summary: DataFrame, value: str = "skor_kerentanan_rata2", count: int = 5) -> DataFrame:
    """Local Moran statistic of each region's value against its ``count`` nearest neighbours."""
    mean, spread = summary.agg(F.avg(value), F.stddev_pop(value)).first()
    z = (F.col(value) - mean) / spread if spread else F.lit(0.0)
    rows = summary.select("kode_kemendagri", "nama_clean", "lat", "lon", z.alias("z"))
    points = rows.select(F.col("kode_kemendagri").alias("point"), "lat", "lon", F.col("z").alias("other_z"))
    near = nearest_points(rows.withColumnRenamed("kode_kemendagri", "place"), points, count, [], apart=True)
    around = near.groupBy(F.col("place").alias("kode_kemendagri")).agg(F.avg("other_z").alias("neighbour_z"))
    side = [F.when(F.col(c) > 0, "high").otherwise("low") for c in ("z", "neighbour_z")]
    return rows.join(around, "kode_kemendagri", "left").select(
        "kode_kemendagri", "nama_clean", "z", "neighbour_z", (F.col("z") * F.col("neighbour_z")).alias("local_i"),
        F.when(F.col("neighbour_z").isNotNull(), F.concat_ws("-", *side)).alias("pattern"))
