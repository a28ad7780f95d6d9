"""Read the project's Parquet tables from a folder that holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "force_directory",
    "force_people",
    "force_headcount",
    "stop_payloads",
    "stop_history",
    "crime_reports",
    "crime_outcomes",
    "force_requests",
    "snapshot_files",
)


def table_path(data_dir: str, name: str) -> str:
    """Where a table's Parquet data lives inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
