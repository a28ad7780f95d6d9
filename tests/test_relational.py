"""Relational helpers and the statistics invariants that tie the per-metric operators together."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from bluelamp.functions.months import snapshot_label
from bluelamp.operators import stats as ops
from bluelamp.operators.relational import assign_gapless_ids, first_match, latest_by_key, sql_over_views, union_batches
from bluelamp.sources.tables import read_table
from tests.conftest import data_root, rows_of_spark


def _stops(spark):
    return read_table(spark, os.path.join(data_root(), "odd"), "stop_history")


def test_report_equals_joined_metrics(spark):
    stops = _stops(spark)
    joined = ops.join_metrics(ops.count_stops(stops), ops.count_outcomes(stops), ops.type_percentages(stops))
    assert rows_of_spark(joined) == rows_of_spark(ops.force_stats(stops))


def test_sql_over_views_matches_dataframe_report(spark):
    stops = _stops(spark)
    got = sql_over_views(
        spark,
        {"raw_data": stops},
        "SELECT force_id, count(*) AS total_starts_and_stops FROM {raw_data} WHERE month >= :first GROUP BY force_id",
        {"first": "2018-01"},
    )
    want = ops.count_stops(stops.where(F.col("month") >= "2018-01"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_latest_by_key_and_first_match(spark):
    df = spark.createDataFrame(
        [("2019-04", "a", 3), ("2019-05", "a", 1), ("2019-05", "b", 2), ("get-forces", "c", 0)],
        "folder STRING, k STRING, v INT",
    )
    assert latest_by_key(df.where(F.col("folder").rlike(r"^\d{4}-\d{2}$")), "folder").count() == 1
    picked = rows_of_spark(first_match(df, "k", F.col("v")))
    assert picked == [("a", "2019-05", 1), ("b", "2019-05", 2), ("c", "get-forces", 0)]


def test_union_keeps_duplicates_by_name(spark):
    a = spark.createDataFrame([("x", "2019-01"), ("x", "2019-01")], "force_id STRING, month STRING")
    b = spark.createDataFrame([("2019-01", "x")], "month STRING, force_id STRING")
    assert rows_of_spark(union_batches(a, b)) == [("x", "2019-01")] * 3


def test_snapshot_label_is_the_run_month():
    assert snapshot_label(dt.date(2019, 12, 31)) == "2019-12"
    assert snapshot_label("2020-01-01T00:30:00") == "2020-01"


def test_command_line_lists_every_job_and_runs_one(spark, capsys):
    from bluelamp.__main__ import jobs, main

    names = set(jobs())
    assert {"force_stats", "crime_search", "api_request_replay", "stream_latest_outcomes"} <= names
    assert "directory_tables" not in names
    main(["crimes_near_point", os.path.join(data_root(), "odd"), "--param", "radius_m=250"])
    assert "distance_m" in capsys.readouterr().out


def test_command_line_writes_results(spark, scratch):
    from bluelamp.__main__ import main

    data_dir = os.path.join(data_root(), "odd")
    main(["force_stats", data_dir, "--out", f"{scratch}/report"])
    written = spark.read.parquet(f"{scratch}/report")
    assert rows_of_spark(written) == rows_of_spark(ops.force_stats(_stops(spark)))
    poly = "[[52.61, -1.15], [52.61, -1.11], [52.65, -1.11], [52.65, -1.15]]"
    main(["crimes_in_polygon", data_dir, "--param", f"poly={poly}", "--out", f"{scratch}/inside"])
    assert spark.read.parquet(f"{scratch}/inside").columns == ["id", "month"]


def test_gapless_ids_number_more_rows_than_the_range_sampler_sees(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("text"))
    for partitions in (7, 23):
        numbered = assign_gapless_ids(rows, ["key"], partitions=partitions)
        wrong = numbered.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
        assert tuple(wrong) == (200_000, 200_000, 1, 200_000)
        ends = numbered.where("id IN (1, 200000)").orderBy("id").select("key")
        assert [r.key for r in ends.collect()] == list(rows.agg(F.min("key"), F.max("key")).first())
