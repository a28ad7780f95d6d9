"""Spatial hotspot clusters of placed crimes, per month, by k-means (Lloyd's iterations).

Each iteration is one distributed pass: every crime picks the nearest of its month's centres
(the centres of all months form a table of ``k x months`` rows, broadcast as one array per
month), then a ``groupBy(month, cluster)`` averages the members. Centres start at the ``k``
densest 0.01-degree cells of each month and are checkpointed after every iteration, so the
lineage stays one iteration long; the points themselves stay cached across iterations.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.functions.geo import coordinate, placed


def placed_points(crimes: DataFrame) -> DataFrame:
    """Month and numeric coordinates of every crime with decimal latitude and longitude."""
    return crimes.where(placed(F.col("latitude"), F.col("longitude"))).select(
        "month", coordinate(F.col("latitude")).alias("lat"), coordinate(F.col("longitude")).alias("lng")
    )


def seed_centres(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` densest grid cells of each month (ties by cell), as starting centres."""
    cells = points.groupBy(
        "month", F.floor(F.col("lat") * 100).alias("cy"), F.floor(F.col("lng") * 100).alias("cx")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    order = [F.col("n").desc(), F.col("cy"), F.col("cx")]
    ranked = cells.withColumn("cluster", F.row_number().over(Window.partitionBy("month").orderBy(*order)) - 1)
    return ranked.where(F.col("cluster") < k).select("month", F.col("cluster").cast("int"), "lat", "lng")


def _nearest(lat: Column, lng: Column, centres: Column) -> Column:
    """Index of the nearest centre, using longitudes scaled by the cosine of the latitude."""
    scale = F.cos(F.radians(lat))
    scored = F.transform(
        centres,
        lambda c: F.struct(
            (F.pow(lat - c["lat"], 2) + F.pow((lng - c["lng"]) * scale, 2)).alias("d"), c["cluster"].alias("cluster")
        ),
    )
    return F.array_min(scored)["cluster"]


def assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Each point with the index of its month's nearest centre."""
    per_month = centres.groupBy("month").agg(F.collect_list(F.struct("cluster", "lat", "lng")).alias("cs"))
    return points.join(F.broadcast(per_month), on="month").withColumn(
        "cluster", _nearest(F.col("lat"), F.col("lng"), F.col("cs"))
    ).drop("cs")


def crime_hotspot_clusters(
    crimes: DataFrame, k: int = 5, iterations: int = 10, tolerance: float = 1e-7, check_every: int = 3
) -> DataFrame:
    """Per month: cluster id, centre and number of crimes for ``k`` spatial hotspots.

    ``iterations`` and ``converged`` tell how many rounds ran and whether the last one moved no centre by
    more than ``tolerance`` degrees. That is looked up every ``check_every`` rounds and after the last.
    """
    # Crimes are published at shared street points, so the rounds work on distinct points with their
    # counts. They stay cached (a lost block is recomputed); the small centre table is checkpointed.
    crimes_at = placed_points(crimes)
    points = crimes_at.groupBy("month", "lat", "lng").agg(F.count(F.lit(1)).alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    centres = seed_centres(crimes_at, k).checkpoint()
    done, converged = 0, False
    while done < iterations and not converged:
        moved = assign(points, centres).groupBy("month", "cluster").agg(
            (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("new_lat"),
            (F.sum(F.col("lng") * F.col("n")) / F.sum("n")).alias("new_lng"),
        )
        lat, lng = F.coalesce("new_lat", "lat"), F.coalesce("new_lng", "lng")
        shift = F.abs(lat - F.col("lat")) + F.abs(lng - F.col("lng"))
        centres = (
            centres.join(moved, on=["month", "cluster"], how="left")
            .select("month", "cluster", lat.alias("lat"), lng.alias("lng"), shift.alias("shift"))
            .checkpoint()
        )
        done += 1
        if done % check_every == 0 or done == iterations:
            converged = centres.where(F.col("shift") > tolerance).isEmpty()
    sizes = assign(points, centres).groupBy("month", "cluster").agg(F.sum("n").alias("crimes"))
    result = centres.join(sizes, on=["month", "cluster"], how="left").select(
        "month", "cluster", F.col("lat").alias("centre_lat"), F.col("lng").alias("centre_lng"),
        F.coalesce("crimes", F.lit(0)).alias("crimes"), F.lit(done).alias("iterations"),
        F.lit(converged).alias("converged"),
    ).checkpoint()
    points.unpersist()
    return result
