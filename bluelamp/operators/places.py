"""Links between crimes, and between crimes and stops, by distance.

Crimes and stops are published at shared street points, so distances are taken between distinct points. Points
meet in a grid of cubes through the Earth: what lies within a cube's width is in the same or an adjoining one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.functions.geo import EARTH_RADIUS_M, coordinate, haversine_m, join_near, space_cell
from bluelamp.functions.months import month_index
from bluelamp.operators.crimes import is_placed
from bluelamp.operators.graph import connected_components

CUBE = ("x", "y", "z")


def _located(rows: DataFrame, *columns: str) -> DataFrame:
    """The placed rows with ``lat`` and ``lng`` as numbers."""
    return rows.where(is_placed()).select(*columns, coordinate(F.col("latitude")).alias("lat"), coordinate(F.col("longitude")).alias("lng"))


def _distance() -> Column:
    return haversine_m(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))


def _grouped(points: DataFrame, radius_m: float) -> DataFrame:
    """``points`` with the ``node`` they belong to: the least id of all in a cube that is nowhere wider than the radius.

    These are linked with each other, so only links between nodes are left to follow.
    """
    across = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2)) * 0.999999
    place = space_cell(F.col("lat"), F.col("lng"), across / math.sqrt(3)) if radius_m >= 1 else [F.col("lat"), F.col("lng")]
    least = F.min("first_id").over(Window.partitionBy("category", "m", *place))
    return points.withColumn("node", F.when(F.col("m").isNull(), F.col("first_id")).otherwise(least))


def crime_series(crimes: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """The series of every placed crime: crimes of one category linked over any number of steps.

    A step leads at most ``radius_m`` metres away, within a month or to the next. ``series_id`` is the least id.
    """
    located = _located(crimes, "id", "category", "month")
    points = located.groupBy("category", "month", "lat", "lng").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("crimes"))
    points = _grouped(points.withColumn("m", month_index(F.col("month"))), radius_m).checkpoint()
    others = points.select("category", F.explode(F.array("m", F.col("m") + 1)).alias("m"), F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), F.col("node").alias("b"))
    near = join_near(points.select("category", "m", "lat", "lng", F.col("node").alias("a")), others, ["category", "m"], radius_m)
    found = connected_components(near.where("a <> b").select("a", "b").distinct().checkpoint())
    joined = points.join(found, "node", "left").withColumn("series_id", F.coalesce("component", "node"))
    series = joined.groupBy("series_id").agg(
        F.sum("crimes").alias("crimes"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    of_point = joined.select("category", "month", "lat", "lng", "series_id").join(series, "series_id")
    return located.join(of_point, ["category", "month", "lat", "lng"]).select("id", "series_id", "crimes", "first_month", "last_month")


#: The width of the smallest cubes of a search, and how often cubes four times as wide hold the whole Earth.
FINEST_M, LEVELS = 500.0, 8


def _nested_cubes(points: DataFrame) -> DataFrame:
    """``points`` with the cube that holds them as ``cube``, counted from a corner outside the Earth."""
    offset = int(EARTH_RADIUS_M / FINEST_M) + 1
    return points.withColumn("cube", F.struct(*[(axis + offset).alias(name) for name, axis in zip(CUBE, space_cell(F.col("lat"), F.col("lng"), FINEST_M), strict=True)]))


def _wider(cube: Column, level: int) -> Column:
    """The cube ``level`` steps wider, each four times as wide, that holds ``cube``."""
    return F.struct(*[F.shiftright(cube[name], 2 * level).alias(name) for name in CUBE])


def _near_cubes(points: DataFrame, sites: DataFrame) -> DataFrame:
    """For the cube of every point, the cubes that may hold its nearest site (``cube``, ``other``).

    From one cube for the whole Earth down to the finest, cubes are left out that lie farther away than all of
    a nearer one.
    """
    own, others = points.select("cube").distinct().checkpoint(), sites.select("cube").distinct().checkpoint()
    pairs = None
    for level in range(LEVELS - 1, -1, -1):
        inner, outer = (cubes.select(_wider(F.col("cube"), level).alias(name)).distinct() for cubes, name in ((own, "cube"), (others, "other")))
        inner, outer = (cubes.withColumn(f"wide_{name}", _wider(F.col(name), 1)) for cubes, name in ((inner, "cube"), (outer, "other")))
        if pairs is None:
            met = inner.join(outer, F.col("wide_cube") == F.col("wide_other"))
        else:
            met = pairs.withColumnsRenamed({"cube": "wide_cube", "other": "wide_other"}).join(inner, "wide_cube").join(outer, "wide_other")
        apart = [F.abs(F.col("cube")[name] - F.col("other")[name]) for name in CUBE]
        least, most = (sum(F.pow(F.greatest(steps + more, F.lit(0)), F.lit(2)) for steps in apart) for more in (-1, 1))
        bound = F.min(most).over(Window.partitionBy("cube"))
        pairs = met.withColumn("bound", bound).where(least <= F.col("bound")).select("cube", "other").checkpoint()
    return pairs


def nearest_force(crimes: DataFrame, stops: DataFrame) -> DataFrame:
    """For every crime the ``force_id`` of the nearest placed stop (``force_id``, ``latitude``, ``longitude``).

    Both results are null for unplaced crimes, and for all if no stop is placed. Where stops of several forces
    share the nearest point, the least id counts.
    """
    sites = _nested_cubes(_located(stops, "force_id").groupBy("lat", "lng").agg(F.min("force_id").alias("force_id"))).checkpoint()
    points = _nested_cubes(_located(crimes).distinct()).checkpoint()
    others = sites.select(F.col("cube").alias("other"), F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"), "force_id")
    met = points.join(_near_cubes(points, sites), "cube").join(others, "other")
    nearest = met.groupBy("lat", "lng").agg(F.min(F.struct(_distance().alias("distance_m"), "force_id")).alias("nearest"))
    placed = _located(crimes, "id").join(nearest, ["lat", "lng"], "left")
    answered = placed.select("id", "nearest.force_id", "nearest.distance_m")
    return answered.unionByName(crimes.where(~is_placed()).select("id"), allowMissingColumns=True)
