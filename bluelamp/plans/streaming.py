"""Streaming jobs run over the project tables: each table is the append-only source, read in full
with everything available processed before the job returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bluelamp.session import run_dir
from bluelamp.sources.tables import table_path
from bluelamp.streaming import crimes, ingest, stats

# New files a micro-batch takes at most, so that a first run over a long backlog stays in memory.
FILES_PER_BATCH = 1000


def refresh_stats_stream(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Per-force statistics folded in from the stop store read as a stream."""
    root = output_root or run_dir(spark, "refresh_stats_stream")
    return stats.refresh_stats(spark, table_path(data_dir, "stop_history"), f"{root}/checkpoint", f"{root}/force_stats",
                               FILES_PER_BATCH)


def stream_crime_counts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Crimes per month and category, kept from the crime table read as a stream."""
    root = output_root or run_dir(spark, "stream_crime_counts")
    return crimes.stream_crime_counts(spark, table_path(data_dir, "crime_reports"), f"{root}/checkpoint", f"{root}/counts",
                                      FILES_PER_BATCH)


def stream_latest_outcomes(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Each crime's current outcome, upserted as outcome rows stream in."""
    root = output_root or run_dir(spark, "stream_latest_outcomes")
    return crimes.stream_latest_outcomes(
        spark, table_path(data_dir, "crime_outcomes"), f"{root}/checkpoint", f"{root}/latest",
        max_files_per_trigger=FILES_PER_BATCH,
    )


def stream_ingest_payloads(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Stops of each month's latest usable run, ingested as fetches stream in."""
    root = output_root or run_dir(spark, "stream_ingest_payloads")
    return ingest.stream_ingest_payloads(spark, table_path(data_dir, "stop_payloads"), root, FILES_PER_BATCH)


def stream_restated_stats(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Per-force statistics kept from feed fetches read as a stream, corrected when a rerun restates a month."""
    root = output_root or run_dir(spark, "stream_restated_stats")
    return stats.refresh_restated_stats(spark, table_path(data_dir, "stop_payloads"), root, FILES_PER_BATCH)
