"""Continuous ingest of stop-feed fetches into the monthly stop store.

Fetches may arrive in any order and a run's fetches may be split across micro-batches. Each
batch

1. writes its per-fetch statuses (a partition per batch, so a replayed batch replaces its own);
2. stages the cleaned stops of its usable fetches under (month, batch) with the run's time and id;
3. updates the per-month run state, one row per month holding the latest usable run seen so far;
4. rebuilds the store partitions of the months it touched from the staged rows of that run.

A run arriving after a later run of its month never wins step 3, so it cannot displace it. The
stream's checkpoint records which files were processed; the run state and the stage are the
durable state next to it, and every step is idempotent, so a restart neither loses nor doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.functions.stops import STOP_COLUMNS
from bluelamp.operators.ingest import OK, clean_records, parse_payloads, payload_statuses
from bluelamp.session import path_exists
from bluelamp.sources.stop_store import scan_store, sink_month
from bluelamp.streaming.common import run_available, stream_parquet, upsert_partitions

PAYLOAD_SCHEMA = (
    "fetch_id BIGINT, run_id BIGINT, run_at TIMESTAMP_NTZ, force_id STRING, month STRING, http_status INT, body STRING"
)


def _run_key():
    return F.struct("run_at", "run_id")


def stream_ingest_payloads(spark: SparkSession, source: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest payload files as they arrive under ``source``; return the store afterwards."""
    statuses, stage, store = f"{root}/statuses", f"{root}/stage", f"{root}/stops"
    month_runs = f"{root}/state/month_runs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch).drop("body").checkpoint()
        (
            payload_statuses(parsed).withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(statuses)
        )
        usable = parsed.where(F.col("status") == OK)
        if usable.isEmpty():
            return
        (
            clean_records(usable, keep=("run_at", "run_id")).withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id").parquet(stage)
        )

        # Per-month run state: the latest of the stored run and this batch's runs (one row per month).
        candidates = usable.select("month", _run_key().alias("best"))
        if path_exists(spark, month_runs):
            known = spark.read.parquet(month_runs).join(candidates.select("month").distinct(), "month", "left_semi")
            candidates = candidates.unionByName(known.select("month", "best"))
        best = candidates.groupBy("month").agg(F.max("best").alias("best")).checkpoint()
        upsert_partitions(spark, best, month_runs, ["month"], "month")

        # The state holds one row per calendar month, so it is broadcast; dynamic partition pruning
        # then reads only the touched months' folders of the stage.
        chosen = spark.read.parquet(stage).join(F.broadcast(best), on="month").where(_run_key() == F.col("best"))
        sink_month(chosen.select(*STOP_COLUMNS), store)

    run_available(stream_parquet(spark, source, PAYLOAD_SCHEMA, max_files_per_trigger), f"{root}/checkpoint", handle)
    return scan_store(spark, store)
