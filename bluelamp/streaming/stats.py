"""Force statistics kept current from append-only streams of cleaned stops or of feed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.operators.ingest import count_for_stats, of_defining_runs, parse_payloads
from bluelamp.operators.stats import force_stats, force_stats_of_counts
from bluelamp.session import glob_paths, hadoop_fs
from bluelamp.sources.stop_store import STORE_SCHEMA
from bluelamp.streaming.common import overwrite_table, read_result, run_available, stream_parquet
from bluelamp.streaming.ingest import PAYLOAD_SCHEMA


def refresh_stats(spark: SparkSession, source: str, checkpoint: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold newly arrived stop files into per-force running totals and publish the complete table.

    Per-force state (counts per search type and outcome) lives in the checkpoint, so a restart
    resumes without recounting; each micro-batch rewrites the small per-force result table.
    """
    stops = stream_parquet(spark, source, STORE_SCHEMA, max_files_per_trigger)
    stats = force_stats(stops)
    run_available(stats, checkpoint, lambda batch, _id: overwrite_table(batch, out), "complete")
    return read_result(stats, out)


def refresh_restated_stats(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Force statistics of the latest usable run of each month, while feed fetches arrive in any order.

    The state holds stops counted per month, force, type and outcome of the month's latest run. A batch adds
    its counts; those of a run that a later one replaces drop out, and those of an earlier run never enter.
    Each batch writes its own state from the one before, so a repeated batch counts nothing twice.
    """
    state, out = f"{root}/state", f"{root}/force_stats"
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = count_for_stats(parse_payloads(batch))
        complete = [path.removesuffix("/_SUCCESS") for path in glob_paths(spark, f"{state}/*/_SUCCESS")]
        before = [path for path in complete if int(path.rsplit("/", 1)[1]) < batch_id]
        if before:
            counts = counts.unionByName(spark.read.schema(counts.schema).parquet(max(before)))
        keys = [name for name in counts.columns if name != "n"]
        current = f"{state}/{batch_id:012d}"
        of_defining_runs(counts).groupBy(*keys).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(current)
        overwrite_table(force_stats_of_counts(spark.read.schema(counts.schema).parquet(current)), out)
        made.append(current)
        if len(made) > 2:
            fs, oldest = hadoop_fs(spark, made.pop(0))
            fs.delete(oldest, True)

    payloads = stream_parquet(spark, source, PAYLOAD_SCHEMA, max_files_per_trigger)
    run_available(payloads, f"{root}/checkpoint", handle)
    return read_result(force_stats(spark.createDataFrame([], STORE_SCHEMA)), out)
