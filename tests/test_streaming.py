"""Streaming jobs fed in several batches, out of order, with a restart from the checkpoint,
must end equal to the batch queries over the whole table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from bluelamp.functions.stops import STOP_COLUMNS
from bluelamp.operators import crimes as crime_ops
from bluelamp.operators import ingest as ingest_ops
from bluelamp.operators import stats as stats_ops
from bluelamp.sources.stop_store import STORE_SCHEMA
from bluelamp.sources.tables import read_table
from bluelamp.streaming import crimes, ingest, stats
from tests.conftest import data_root, rows_of_spark


def _split(df, folder: str, parts: int, order_col: str, reverse: bool = True) -> list[str]:
    """Write ``df`` as ``parts`` files by a hash of ``order_col``; return the file folders in arrival order."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    names = []
    for b in (range(parts - 1, -1, -1) if reverse else range(parts)):
        path = os.path.join(folder, f"part-{b:03d}")
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _feed(staging: list[str], source: str, upto: int) -> None:
    """Move finished files into the watched folder (a new name per file, as producers do)."""
    os.makedirs(source, exist_ok=True)
    for path in staging[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(source, f"{os.path.basename(path)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


def test_refresh_stats_resumes(spark):
    data_dir = os.path.join(data_root(), "odd")
    history = read_table(spark, data_dir, "stop_history")
    work = tempfile.mkdtemp(prefix="stream-stats-")
    staged = _split(history, f"{work}/staged", 5, "month")
    source, ckpt, out = f"{work}/source", f"{work}/ckpt", f"{work}/out"
    _feed(staged, source, 2)
    stats.refresh_stats(spark, source, ckpt, out, max_files_per_trigger=1)
    _feed(staged, source, 5)
    got = stats.refresh_stats(spark, source, ckpt, out, max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(stats_ops.force_stats(history))


def test_crime_counts_and_latest_outcomes_resume(spark):
    data_dir = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="stream-crimes-")
    reports = read_table(spark, data_dir, "crime_reports")
    staged = _split(reports, f"{work}/crimes", 4, "id")
    _feed(staged, f"{work}/csrc", 1)
    crimes.stream_crime_counts(spark, f"{work}/csrc", f"{work}/cck", f"{work}/cout", max_files_per_trigger=1)
    _feed(staged, f"{work}/csrc", 4)
    got = crimes.stream_crime_counts(spark, f"{work}/csrc", f"{work}/cck", f"{work}/cout", max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(crime_ops.crime_counts_by_category_month(reports))

    outcomes = read_table(spark, data_dir, "crime_outcomes")
    staged = _split(outcomes, f"{work}/outcomes", 4, "date")
    _feed(staged, f"{work}/osrc", 2)
    crimes.stream_latest_outcomes(spark, f"{work}/osrc", f"{work}/ock", f"{work}/oout", max_files_per_trigger=1)
    _feed(staged, f"{work}/osrc", 4)
    got = crimes.stream_latest_outcomes(spark, f"{work}/osrc", f"{work}/ock", f"{work}/oout", max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(crime_ops.latest_outcome_per_crime(outcomes))


def test_stream_ingest_resumes_with_runs_out_of_order(spark):
    data_dir = os.path.join(data_root(), "odd")
    payloads = read_table(spark, data_dir, "stop_payloads")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    # Hashing fetch ids splits runs across files; reverse order delivers later runs first.
    staged = _split(payloads, f"{work}/staged", 6, "fetch_id")
    _feed(staged, f"{work}/source", 3)
    ingest.stream_ingest_payloads(spark, f"{work}/source", f"{work}/out", max_files_per_trigger=1)
    _feed(staged, f"{work}/source", 6)
    got = ingest.stream_ingest_payloads(spark, f"{work}/source", f"{work}/out", max_files_per_trigger=1)
    want = ingest_ops.ingest_stop_month(ingest_ops.parse_payloads(payloads))
    assert rows_of_spark(got) == rows_of_spark(want)
    statuses = spark.read.parquet(f"{work}/out/statuses").drop("batch_id")
    expected = ingest_ops.payload_statuses(ingest_ops.parse_payloads(payloads))
    assert rows_of_spark(statuses.select(*expected.columns)) == rows_of_spark(expected)


def test_restated_stats_equal_the_batch_result_after_every_step(spark):
    payloads = read_table(spark, os.path.join(data_root(), "odd"), "stop_payloads")
    work = tempfile.mkdtemp(prefix="stream-restated-")
    staged = _split(payloads, f"{work}/staged", 6, "fetch_id")
    for upto in (2, 5, 6):
        _feed(staged, f"{work}/source", upto)
        got = stats.refresh_restated_stats(spark, f"{work}/source", f"{work}/out", max_files_per_trigger=1)
        received = ingest_ops.parse_payloads(spark.read.parquet(f"{work}/source"))
        assert rows_of_spark(got) == rows_of_spark(stats_ops.force_stats(ingest_ops.ingest_stop_month(received)))


def test_streams_without_usable_input_return_empty_tables(spark, scratch):
    for name, schema in (("stops", STORE_SCHEMA), ("crimes", crimes.CRIME_SCHEMA), ("outcomes", crimes.OUTCOME_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}")
    failed = spark.createDataFrame([(1, 1, None, "a", "2019-01", 500, None)], ingest.PAYLOAD_SCHEMA)
    failed.write.parquet(f"{scratch}/payloads")
    results = [
        stats.refresh_stats(spark, f"{scratch}/stops", f"{scratch}/c1", f"{scratch}/o1"),
        crimes.stream_crime_counts(spark, f"{scratch}/crimes", f"{scratch}/c2", f"{scratch}/o2"),
        crimes.stream_latest_outcomes(spark, f"{scratch}/outcomes", f"{scratch}/c3", f"{scratch}/o3"),
        ingest.stream_ingest_payloads(spark, f"{scratch}/payloads", f"{scratch}/ingest"),
        stats.refresh_restated_stats(spark, f"{scratch}/payloads", f"{scratch}/restated"),
    ]
    assert [r.count() for r in results] == [0, 0, 0, 0, 0]
    assert results[3].columns == list(STOP_COLUMNS)
    assert "force_id" in results[0].columns and "crime_id" in results[2].columns
