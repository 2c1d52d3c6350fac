"""Distances on the globe and the search for the nearest points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.session import materialize

EARTH_KM = 6371.0
# Cells around the equator at each turn of the search; the last turn has all points in one cell.
RINGS = [512, 128, 32, 8, 1]


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Distance in km between two points given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cell(lat: str, lon: str, cells: int, north: int | Column = 0, east: int | Column = 0) -> Column:
    """The cell of a point, or one some steps north and east of it; longitudes meet at the date line."""
    row, column = F.floor((F.col(lat) + 90) / (360 / cells)), F.floor((F.col(lon) + 180) / (360 / cells))
    return F.struct((row + north).alias("row"), F.pmod(column + east, F.lit(cells)).alias("column")) if cells > 1 else F.struct(F.lit(0).alias("row"), F.lit(0).alias("column"))


def surely_searched_km(lat: str, cells: int) -> Column:
    """No point outside a place's cell and the eight around it is nearer than this."""
    width = 360 / cells
    edge = F.least(F.abs(F.col(lat)) + width, F.lit(90.0))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.cos(F.radians(lat)) * F.cos(F.radians(edge))) * F.sin(F.radians(F.lit(width / 2))))


def nearest_points(places: DataFrame, points: DataFrame, count: int, within: list[str], apart: bool = False) -> DataFrame:
    """The ``count`` points nearest to each place, by great-circle distance, ties by the smaller ``point``.

    ``places`` has ``place`` and ``points`` has ``point``, both have ``lat``, ``lon`` and the columns ``within``, in which
    place and point must agree; with ``apart``, a point of the place's own name doesn't count.  Points meet places by
    grid cell.  A place whose neighbouring cells can't be shown to hold its nearest points looks again in larger
    cells, so dense areas never compare all pairs.  Returns ``place``, ``within``, ``point``, ``km`` and the points' other columns.
    """
    others = [c for c in points.columns if c not in ("lat", "lon", *within)]
    order = Window.partitionBy("place", *within).orderBy("km", "point")
    rest, found = places.select("place", "lat", "lon", *within), []
    for cells in RINGS:
        steps = [(n, e) for n in (-1, 0, 1) for e in (-1, 0, 1)] if cells > 1 else [(0, 0)]
        around = rest.withColumn("cell", F.explode(F.array(*(cell("lat", "lon", cells, n, e) for n, e in steps))))
        known = points.select(*others, *within, F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon"), cell("lat", "lon", cells).alias("cell"))
        met = around.join(known, ["cell", *within])
        if apart:
            met = met.where("place != point")
        near = met.withColumn("km", great_circle_km("lat", "lon", "point_lat", "point_lon")).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= count)
        if cells > 1:
            near = near.where(F.col("km") < surely_searched_km("lat", cells))
            near = materialize(near.withColumn("sure", F.count("*").over(Window.partitionBy("place", *within))).where(F.col("sure") == count), "nearest")
            rest = rest.join(near.select("place", *within).distinct(), ["place", *within], "left_anti")
        found.append(near.select("place", *within, *others, "km"))
    return reduce(DataFrame.unionByName, found)
