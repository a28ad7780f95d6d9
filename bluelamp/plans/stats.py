"""Statistics jobs over the monthly stop store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.functions.months import snapshot_label
from bluelamp.operators import model
from bluelamp.operators import stats as ops
from bluelamp.operators.snapshots import parse_stats_lines
from bluelamp.session import run_dir, shared_dir
from bluelamp.sources.snapshots import sink_named_result, sink_snapshot
from bluelamp.sources.tables import read_table

STOP_HISTORY = "stop_history"


def force_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-force report over every month of the stop store."""
    return ops.force_stats(read_table(spark, data_dir, STOP_HISTORY))


def monthly_force_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force and month report."""
    return ops.monthly_force_stats(read_table(spark, data_dir, STOP_HISTORY))


def stop_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month stops per force."""
    return ops.stop_trends(read_table(spark, data_dir, STOP_HISTORY))


def stops_per_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per officer for each force and month."""
    return ops.stops_per_officer(read_table(spark, data_dir, STOP_HISTORY), read_table(spark, data_dir, "force_headcount"))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per force, ethnicity and age range with each group's share."""
    return ops.demographic_breakdown(read_table(spark, data_dir, STOP_HISTORY))


def outcome_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force and search type: stops, outcomes and the outcome rate."""
    return ops.outcome_rate_by_type(read_table(spark, data_dir, STOP_HISTORY))


def count_forces(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Count distinct forces and publish the count as the ``get-forces`` named result."""
    root = output_root or run_dir(spark, "count_forces")
    path = sink_named_result(ops.count_forces(read_table(spark, data_dir, STOP_HISTORY)), root, "get-forces")
    return spark.read.schema("forces BIGINT").json(path)


def publish_stats(
    spark: SparkSession,
    stops: DataFrame,
    root: str,
    as_of: dt.date | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish force statistics of ``stops`` under ``root/<as-of month>``; return the published lines
    read back with their label, force id, document text and typed values."""
    label = snapshot_label(as_of or dt.date.today())
    path = sink_snapshot(ops.stats_document(ops.force_stats(stops)), root, label, overwrite=overwrite)
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_stats_lines(lines).select(F.lit(label).alias("label"), F.col("line").alias("document"), "*")


def publish_stats_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    overwrite: bool = False,
    output_root: str | None = None,
) -> DataFrame:
    """Publish force statistics as JSON documents under the as-of month; return what was published."""
    root = output_root or run_dir(spark, "publish_stats_snapshot")
    published = publish_stats(spark, read_table(spark, data_dir, STOP_HISTORY), root, as_of, overwrite)
    return published.select("label", "force_id", "document")


def outcome_class_model(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Train the outcome model on the stop store, save it, and return held-out metrics."""
    shared_dir(spark)
    root = output_root or run_dir(spark, "outcome_class_model")
    return model.outcome_class_model(read_table(spark, data_dir, STOP_HISTORY), model_path=f"{root}/model")
