"""Plan shapes and invariants: what Catalyst should produce, and laws tying operators together."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from bluelamp.operators import crimes as crime_ops
from bluelamp.operators import mutations
from bluelamp.operators import stats as stats_ops
from bluelamp.plans import ingest
from bluelamp.sources.snapshots import complete_month_folders, scan_latest_snapshot, sink_snapshots
from bluelamp.sources.stop_store import scan_store, sink_month
from bluelamp.sources.tables import read_table
from tests.conftest import data_root, rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_force_stats_is_one_scan_and_one_shuffle(spark):
    df = stats_ops.force_stats(read_table(spark, os.path.join(data_root(), "sf0.01"), "stop_history"))
    plan = _plan(df)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<force_id:string,type:string,outcome_class:string>" in plan


def test_month_filter_prunes_store_partitions(spark, scratch):
    stops = read_table(spark, os.path.join(data_root(), "odd"), "stop_history")
    sink_month(stops, f"{scratch}/stops")
    df = scan_store(spark, f"{scratch}/stops").where(F.col("month") == "2018-06")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan and "= 2018-06)" in plan
    assert rows_of_spark(df) == rows_of_spark(stops.where(F.col("month") == "2018-06"))


def test_crime_month_filter_is_pushed_into_the_scan(spark):
    crimes = read_table(spark, os.path.join(data_root(), "sf0.01"), "crime_reports")
    plan = _plan(crime_ops.crimes_by_month(crimes, "2018-06"))
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,2018-06)]" in plan


def test_deleting_a_new_insert_restores_the_directory(spark):
    directory = read_table(spark, os.path.join(data_root(), "odd"), "force_directory")
    t0 = dt.datetime(2020, 1, 1)
    # Made-up requests: create a force, then delete it.
    body = json.dumps({"id": "new-force", "description": "d", "url": "u", "telephone": "101", "name": "N"})
    log = spark.createDataFrame(
        [(1, t0, "POST", "/dataset/forces", None, body), (2, t0 + dt.timedelta(hours=1), "DELETE",
                                                          "/dataset/forces/{id}", "new-force", None)],
        "request_id BIGINT, received_at TIMESTAMP_NTZ, method STRING, route STRING, force_id STRING, body STRING",
    )
    replayed = mutations.replay_directory_requests(log, directory)
    assert rows_of_spark(replayed) == rows_of_spark(directory.select(*mutations.FORCE_FIELDS))


def test_outcomes_match_their_own_month(spark):
    crimes = spark.createDataFrame([(1, "burglary", "52.6", "-1.1", 5, "On or near X", "p", "2016-12")],
                                   "id BIGINT, category STRING, latitude STRING, longitude STRING, street_id INT, "
                                   "street_name STRING, persistent_id STRING, month STRING")
    outcomes = spark.createDataFrame([(1, "c", "C", "2017-01", None), (9, "c", "C", "2017-01", None)],
                                     "crime_id BIGINT, category_code STRING, category_name STRING, date STRING, person_id STRING")
    assert crime_ops.outcomes_by_month(outcomes, crimes, "2016-12").count() == 0
    rows = crime_ops.outcomes_by_month(outcomes, crimes, "2017-01").orderBy("crime_id").collect()
    assert [(r.crime_id, r.crime_month) for r in rows] == [(1, "2016-12"), (9, None)]


def test_a_second_merge_leaves_other_months_alone(spark, odd, scratch):
    def files() -> dict[str, set[str]]:
        folders = [name for name in os.listdir(f"{scratch}/stops") if name.startswith("month=")]
        return {name: {f for f in os.listdir(f"{scratch}/stops/{name}") if f.endswith(".parquet")} for name in folders}

    first = sorted(map(repr, ingest.merge_month_into_history(spark, odd, scratch).collect()))
    before = files()
    ingested = {f"month={row.month}" for row in ingest.ingest_stop_month(spark, odd).select("month").distinct().collect()}
    assert sorted(map(repr, ingest.merge_month_into_history(spark, odd, scratch).collect())) == first
    after = files()
    assert set(before) - ingested and all(after[name] == before[name] for name in set(before) - ingested)
    assert all(after[name] != before[name] for name in ingested)


def test_backfilled_snapshots_are_published_and_end_with_the_store(spark, odd, scratch):
    found = ingest.backfill_monthly_snapshots(spark, odd, scratch)
    labels = sorted({row.label for row in found.collect()})
    assert complete_month_folders(spark, f"{scratch}/spark-output") == labels and len(labels) > 1
    latest = found.where(F.col("label") == labels[-1]).drop("label")
    store = scan_store(spark, f"{scratch}/stops")
    assert rows_of_spark(latest) == rows_of_spark(stats_ops.force_stats(store))
    assert rows_of_spark(store) == rows_of_spark(ingest.ingest_stop_month(spark, odd))
    assert rows_of_spark(scan_latest_snapshot(spark, f"{scratch}/spark-output").select(*latest.columns)) == rows_of_spark(latest)


def test_published_labels_are_not_written_again(spark, scratch):
    documents = spark.createDataFrame([("2019-01", "{}"), ("2019-02", "{}")], "label STRING, document STRING")
    sink_snapshots(documents.where("label = '2019-02'"), scratch)
    with pytest.raises(FileExistsError, match="2019-02"):
        sink_snapshots(documents, scratch)
    assert complete_month_folders(spark, scratch) == ["2019-02"]
