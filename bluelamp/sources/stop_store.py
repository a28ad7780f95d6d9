"""The monthly stop store: cleaned stops as Parquet partitioned by ``month``.

Writes use dynamic partition overwrite, so a write replaces exactly the months present in its
input and leaves every other month's files untouched; an empty input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.functions.stops import STOP_COLUMNS
from bluelamp.session import hadoop_fs, path_exists

STORE_SCHEMA = (
    "force_id STRING, type STRING, officer_defined_ethnicity STRING, age_range STRING, outcome_class STRING, "
    "month STRING"
)


def sink_month(stops: DataFrame, root: str) -> None:
    """Replace the months present in ``stops`` under ``root``; other months stay as they are.

    Rows are dealt out by month first. Adaptive execution splits a month by its size and gathers small
    ones, so a month has as many files as its size needs, however many tasks hold parts of it.
    """
    rows = stops.select(*STOP_COLUMNS).hint("rebalance", F.col("month"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(root)
    )


def load_once(stops: DataFrame, root: str, newer: DataFrame | None = None) -> None:
    """Write ``stops`` to the store if it has never been loaded before; a marker file tells.

    ``newer`` are stops that the store has already: their months stay as they are, and the rows of ``stops`` that
    they replace are never shuffled or written.
    """
    fs, marker = hadoop_fs(stops.sparkSession, f"{root}/_LOADED")
    if not fs.exists(marker):
        sink_month(stops if newer is None else _of_other_months(stops, newer), root)
        fs.create(marker).close()


def _of_other_months(stops: DataFrame, newer: DataFrame) -> DataFrame:
    """The rows of ``stops`` whose month ``newer`` lacks. The store keeps an empty month as a missing one."""
    month = F.nullif(F.col("month"), F.lit(""))
    replaced = newer.select(month.alias("replaced")).distinct()
    return stops.join(F.broadcast(replaced), month.eqNullSafe(F.col("replaced")), "left_anti")


def scan_store(spark: SparkSession, root: str) -> DataFrame:
    """The store as stop rows in store column order; a ``month`` filter prunes partitions.

    A store that nothing was written to yet has no rows.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], STORE_SCHEMA).select(*STOP_COLUMNS)
    return spark.read.schema(STORE_SCHEMA).parquet(root).select(*STOP_COLUMNS)


def sink_statuses(statuses: DataFrame, root: str) -> None:
    """Write per-fetch statuses partitioned by ingest run; re-ingesting a run replaces only its own
    partition, so repeating a job never duplicates statuses."""
    (
        statuses.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(root)
    )
