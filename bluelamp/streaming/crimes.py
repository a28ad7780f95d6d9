"""Crime counts and each crime's current outcome, kept current from append-only streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bluelamp.operators.crimes import crime_counts_by_category_month, latest_outcome_per_crime
from bluelamp.sources.changes import compact, read_newest, write_changes
from bluelamp.streaming.common import overwrite_table, read_result, run_available, stream_parquet

CRIME_SCHEMA = (
    "id BIGINT, category STRING, location_type STRING, latitude STRING, longitude STRING, street_id INT, "
    "street_name STRING, context STRING, outcome_status STRING, persistent_id STRING, location_subtype STRING, "
    "month STRING"
)
OUTCOME_SCHEMA = "crime_id BIGINT, category_code STRING, category_name STRING, date STRING, person_id STRING"


def stream_crime_counts(spark: SparkSession, source: str, checkpoint: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Crimes per month and category. No watermark: a crime arriving months late still counts in
    its own month. The group count (months x categories) is small, so each batch republishes it."""
    crimes = stream_parquet(spark, source, CRIME_SCHEMA, max_files_per_trigger)
    counts = crime_counts_by_category_month(crimes)
    run_available(counts, checkpoint, lambda batch, _id: overwrite_table(batch, out), "complete")
    return read_result(counts, out)


def stream_latest_outcomes(spark: SparkSession, source: str, checkpoint: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each crime's current outcome, kept up to date per micro-batch.

    The streaming aggregate keeps one state row per crime and emits only crimes changed by the batch
    (update mode). These rows are appended to the table, and readers take the newest row of each crime, so a
    batch writes in proportion to its changes.
    """
    latest = latest_outcome_per_crime(stream_parquet(spark, source, OUTCOME_SCHEMA, max_files_per_trigger))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, out, batch_id)
        compact(batch, out, ["crime_id"])

    run_available(latest, checkpoint, append, "update")
    return read_newest(spark.createDataFrame([], latest.schema), out, ["crime_id"])
