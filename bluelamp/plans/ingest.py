"""Monthly ingest jobs over fetched stop-feed payloads and the monthly stop store."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.functions.months import MONTH_FORMAT, snapshot_label
from bluelamp.operators import crimes as crime_ops
from bluelamp.operators import ingest as ops
from bluelamp.operators import stats as stats_ops
from bluelamp.plans.stats import publish_stats
from bluelamp.session import path_exists, run_dir, shared_dir
from bluelamp.sources.csv import scan_stops_csv
from bluelamp.sources.fetch import fetch_payloads
from bluelamp.sources.snapshots import sink_snapshots
from bluelamp.sources.stop_store import load_once, scan_store, sink_month, sink_statuses
from bluelamp.sources.tables import read_table

# Default request range and template for the public stop-and-search feed.
DEFAULT_FIRST_MONTH = "2017-01"
DEFAULT_LAST_MONTH = "2019-12"
DEFAULT_TEMPLATE = "https://data.police.uk/api/stops-force?force={force}&date={month}"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_payloads(read_table(spark, data_dir, "stop_payloads"))


def payload_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and record count of every stop-feed fetch."""
    return ops.payload_statuses(_parsed(spark, data_dir))


def flatten_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every parseable payload as one typed row."""
    return ops.flatten_stop_records(_parsed(spark, data_dir))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest run: fetches, usable fetches, records, drops and whether it defines its month."""
    return ops.ingest_run_report(_parsed(spark, data_dir))


def reporting_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest run: the default reporting month and whether the run ingested it."""
    return ops.reporting_months(read_table(spark, data_dir, "stop_payloads"))


def stop_record_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parseable fetch: records outside the month, without location or ethnicity key."""
    return ops.stop_record_anomalies(_parsed(spark, data_dir))


def force_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed forces and months of the store's span with no stored stops."""
    return ops.force_month_gaps(read_table(spark, data_dir, "force_directory"), read_table(spark, data_dir, "stop_history"))


def build_fetch_requests(
    spark: SparkSession, data_dir: str, first: str = DEFAULT_FIRST_MONTH, last: str = DEFAULT_LAST_MONTH,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """The stop-feed request URL for every listed force and month in the range."""
    return ops.build_fetch_requests(read_table(spark, data_dir, "force_directory"), first, last, template)


def ingest_into_store(spark: SparkSession, payloads: DataFrame, store: str, statuses: str) -> DataFrame:
    """Ingest payloads: write per-fetch statuses, replace the ingested months in the store.

    Payloads are parsed once and the parse is checkpointed, so statuses and stops come from the
    same copy even if a task is retried. Returns the ingested stop rows.
    """
    shared_dir(spark)
    parsed = ops.parse_payloads(payloads).drop("body").checkpoint()
    sink_statuses(ops.payload_statuses(parsed), statuses)
    ingested = ops.ingest_stop_month(parsed)
    sink_month(ingested, store)
    return ingested


def ingest_stop_month(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Ingest every month's defining run into a fresh store and return the stored stops."""
    root = output_root or run_dir(spark, "ingest_stop_month")
    store = f"{root}/stops"
    ingest_into_store(spark, read_table(spark, data_dir, "stop_payloads"), store, f"{root}/statuses")
    return scan_store(spark, store)


def merge_month_into_history(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Replace whole ingested months of the store; return the store afterwards.

    A store that ``output_root`` already holds is kept, and only its ingested months are written. A new one gets
    the ingested months first and then the history of all others.
    """
    root = output_root or run_dir(spark, "merge_month_into_history")
    store = f"{root}/stops"
    ingested = ingest_into_store(spark, read_table(spark, data_dir, "stop_payloads"), store, f"{root}/statuses")
    load_once(read_table(spark, data_dir, "stop_history"), store, newer=ingested)
    return scan_store(spark, store)


def import_monthly_files(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Bring flat monthly CSV files of stops, whatever their column order, into the store; return their rows."""
    store = f"{output_root or run_dir(spark, 'import_monthly_files')}/stops"
    sink_month(scan_stops_csv(spark, path), store)
    return scan_store(spark, store)


def reconcile_store_with_feed(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """How far the monthly store agrees with the feed; stops that only one of them holds are written apart."""
    root = output_root or run_dir(spark, "reconcile_store_with_feed")
    fetched = ops.ingest_stop_month(_parsed(spark, data_dir))
    counts = ops.compare_with_feed(read_table(spark, data_dir, "stop_history"), fetched).checkpoint()
    ops.unmatched_stops(counts).write.mode("errorifexists").parquet(f"{root}/unmatched")
    return ops.feed_agreement(counts)


def backfill_monthly_snapshots(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The force statistics that each month's ingest runs would have published, with the store they leave.

    Payloads are parsed once and only counted. One snapshot folder per run month is written under
    ``spark-output``, and the store gets the stops of the runs that hold their months in the end.
    """
    root = output_root or run_dir(spark, "backfill_monthly_snapshots")
    payloads = read_table(spark, data_dir, "stop_payloads")
    counts = ops.count_for_stats(ops.parse_payloads(payloads)).checkpoint()
    labels = payloads.select(F.date_format("run_at", MONTH_FORMAT).alias("label")).distinct()
    held = ops.counts_by_label(counts, sorted(row.label for row in labels.collect() if row.label))
    stats = stats_ops.force_stats_of_counts(held, "label").checkpoint()
    sink_snapshots(stats_ops.stats_document(stats, "label"), f"{root}/spark-output")
    sink_month(ops.stops_of_runs(payloads, counts.groupBy("month").agg(F.max("run").alias("run"))), f"{root}/stops")
    return stats


def refresh_stats_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force statistics over the history with each ingested month replaced, in one pass over both tables."""
    groups = ops.stats_groups_after_ingest(read_table(spark, data_dir, "stop_history"), _parsed(spark, data_dir))
    return stats_ops.force_stats_of_counts(groups)


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    overwrite: bool = False,
    output_root: str | None = None,
) -> DataFrame:
    """The monthly job: ingest, replace months in the store, recompute and publish statistics."""
    root = output_root or run_dir(spark, "monthly_refresh")
    as_of = as_of or dt.date.today()
    label = snapshot_label(as_of)
    if not overwrite and path_exists(spark, f"{root}/spark-output/{label}"):
        raise FileExistsError(f"snapshot {label} is already published under {root}/spark-output")
    store = f"{root}/stops"
    ingested = ingest_into_store(spark, read_table(spark, data_dir, "stop_payloads"), store, f"{root}/statuses")
    load_once(read_table(spark, data_dir, "stop_history"), store, newer=ingested)
    published = publish_stats(
        spark, scan_store(spark, store), f"{root}/spark-output", as_of=as_of, overwrite=overwrite
    )
    return published.select("force_id", *stats_ops.STATS_COLUMNS)


def fetch_and_store_payloads(
    spark: SparkSession, requests: DataFrame, root: str, concurrency: int = 8, transport: Callable[..., DataFrame] = fetch_payloads
) -> DataFrame:
    """Fetch each request once, ``concurrency`` at a time, write the answers to a new folder under ``root/payloads`` and return them."""
    path = f"{root}/payloads/{uuid.uuid4().hex}"
    transport(requests, concurrency=concurrency).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rerun of a month and force: stops before, after and the change."""
    return ops.month_restatements(_parsed(spark, data_dir))


def stop_location_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each month's densest stop cells next to its densest crime cells."""
    stops = ops.stop_location_density(_parsed(spark, data_dir))
    return crime_ops.stop_location_hotspots(stops, read_table(spark, data_dir, "crime_reports"), k)


STOP_LOCATION_HOTSPOTS_SQL = f"""
SELECT * FROM (
  SELECT month, lat_cell, lng_cell, coalesce(stops, 0) AS stops,
         CASE WHEN stops IS NOT NULL THEN rank() OVER (PARTITION BY month ORDER BY stops DESC NULLS LAST) END AS stop_rank,
         coalesce(crimes, 0) AS crimes,
         CASE WHEN crimes IS NOT NULL THEN rank() OVER (PARTITION BY month ORDER BY crimes DESC NULLS LAST) END AS crime_rank
  FROM ({ops.STOP_LOCATION_DENSITY_SQL}) FULL JOIN ({crime_ops.CRIME_GRID_DENSITY_SQL}) USING (month, lat_cell, lng_cell)
) WHERE stop_rank <= 10 OR crime_rank <= 10
"""


def stop_location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per month and grid cell from each month's defining run."""
    return ops.stop_location_density(_parsed(spark, data_dir))


def _default_month(run_at: dt.datetime, lag: int = 2) -> str:
    """The reporting month ``lag`` calendar months before ``run_at`` (same rule as the column form)."""
    index = run_at.year * 12 + run_at.month - 1 - lag
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def ingest_month(
    spark: SparkSession,
    forces: DataFrame,
    root: str,
    run_id: int,
    as_of: dt.datetime | None = None,
    month: str | None = None,
    template: str = DEFAULT_TEMPLATE,
    concurrency: int = 8,
) -> DataFrame:
    """The monthly ingest from the force key list: build one request per force for the reporting
    month (two months before ``as_of`` unless ``month`` is given), fetch each once, keep the
    answers, then write per-fetch statuses and replace that month in the store under ``root``.

    Returns the ingested stop rows. A force whose fetch fails or is unusable is dropped alone.
    """
    run_at = as_of or dt.datetime.now()
    target = month or _default_month(run_at)
    requests = ops.build_fetch_requests(forces, target, target, template)
    fetched = fetch_and_store_payloads(spark, requests, root, concurrency)
    payloads = fetched.select(
        F.xxhash64(F.lit(run_id), "force_id", "month").alias("fetch_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
        "force_id",
        "month",
        "http_status",
        "body",
    )
    return ingest_into_store(spark, payloads, f"{root}/stops", f"{root}/statuses")


def stop_outcomes_by_legislation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rates per force, legislation and object of search from each month's defining run."""
    return ops.stop_outcomes_by_legislation(_parsed(spark, data_dir))


# Every listed force for every month of the default range, the id percent-encoded into the template.
BUILD_FETCH_REQUESTS_SQL = f"""
SELECT f.id AS force_id, strftime(m, '%Y-%m') AS month,
       replace(replace('{DEFAULT_TEMPLATE}', '{{force}}', url_encode(f.id)), '{{month}}', strftime(m, '%Y-%m')) AS url
FROM force_directory f,
     unnest(generate_series(DATE '{DEFAULT_FIRST_MONTH}-01', DATE '{DEFAULT_LAST_MONTH}-01', INTERVAL 1 MONTH)) t(m)
"""


def stop_outcomes_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rates per force, age range and gender from each month's defining run."""
    return ops.stop_outcomes_by_age_and_gender(_parsed(spark, data_dir))
