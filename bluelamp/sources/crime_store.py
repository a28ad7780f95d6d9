"""Crimes laid out by place, so that an area search reads only what lies near the area.

Coordinates are stored as numbers next to their text, and rows follow a curve on which near places are
neighbours. Each row group then covers a small area, and Parquet's minima and maxima of ``lat`` and ``lng``
let a scan skip all groups outside the searched box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.functions.geo import coordinate, curve_position
from bluelamp.operators.crimes import CRIME_COLUMNS, STORED_PLACE, is_placed


def sink_crimes_by_place(crimes: DataFrame, path: str, files: int | None = None, group_bytes: int = 16 << 20) -> None:
    """Write ``crimes`` to a new folder in order of place; those without one come first.

    Crimes at one point are told apart by id, so a point with very many of them still spreads over files.
    """
    places = [F.when(is_placed(), coordinate(F.col(text))).alias(name) for text, name in zip(("latitude", "longitude"), STORED_PLACE, strict=True)]
    placed = crimes.select(*CRIME_COLUMNS, *places).withColumn("place", curve_position(*map(F.col, STORED_PLACE)))
    files = files or int(crimes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(files, "place", "id").sortWithinPartitions("place", "id")
    ordered.drop("place").write.mode("errorifexists").option("parquet.block.size", group_bytes).parquet(path)


def scan_crimes_by_place(spark: SparkSession, path: str) -> DataFrame:
    """The stored crimes with ``lat`` and ``lng``, which area searches use to skip row groups."""
    return spark.read.parquet(path)
