"""Readers and writers round-trip their data; id lookups and document helpers follow the directory rules."""

from __future__ import annotations

import csv
import json
import os

import pytest
from pyspark.sql import functions as F
from bluelamp.operators import ingest as ingest_ops
from bluelamp.operators import stats as stats_ops
from bluelamp.plans import stats as stats_plans
from bluelamp.sources.csv import scan_force_ids, scan_stops_csv
from bluelamp.sources.snapshots import scan_latest_snapshot, scan_named_result, sink_snapshot
from bluelamp.sources.tables import read_table
from tests.conftest import data_root, rows_of_spark


def _odd():
    return os.path.join(data_root(), "odd")


def test_stop_csv_reader_and_key_list(spark, scratch):
    stops = read_table(spark, _odd(), "stop_history")
    # Values such as "Vehicle search " keep their trailing space only if the writer keeps it.
    stops.write.partitionBy("month").options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(f"{scratch}/stops")
    back = scan_stops_csv(spark, f"{scratch}/stops")
    assert rows_of_spark(stats_ops.force_stats(back)) == rows_of_spark(stats_ops.force_stats(stops))
    read_table(spark, _odd(), "force_directory").select("id", "name").write.option("header", "true").csv(f"{scratch}/ids")
    assert scan_force_ids(spark, f"{scratch}/ids").columns == ["id"]


def test_latest_snapshot_and_named_result_from_folders(spark, scratch):
    stops = read_table(spark, _odd(), "stop_history")
    root = f"{scratch}/spark-output"
    assert scan_latest_snapshot(spark, root).count() == 0
    docs = stats_ops.stats_document(stats_ops.force_stats(stops))
    sink_snapshot(docs, root, "2019-04")
    sink_snapshot(docs.where(F.col("force_id") != "north-fallow"), root, "2019-05")
    latest = scan_latest_snapshot(spark, root)
    assert {r.folder for r in latest.collect()} == {"2019-05"}
    assert "north-fallow" not in {r.force_id for r in latest.collect()}
    counted = stats_plans.count_forces(spark, _odd(), output_root=root)
    assert rows_of_spark(scan_named_result(spark, root, "get-forces", "forces BIGINT")) == rows_of_spark(counted)
    assert scan_latest_snapshot(spark, root).select("folder").distinct().count() == 1


def test_provenance_and_projection(spark):
    recs = spark.createDataFrame([("x", "1999-01", "Person search", "e", "a", "Outcome", "extra")],
                                 "force_id STRING, month STRING, type STRING, officer_defined_ethnicity STRING, "
                                 "age_range STRING, outcome_class STRING, other STRING")
    tagged = ingest_ops.project_stops(ingest_ops.tag_provenance(recs, "alpha", "2019-01"))
    assert tagged.columns == ["force_id", "month", "type", "officer_defined_ethnicity", "age_range", "outcome_class"]
    assert tuple(tagged.first())[:2] == ("alpha", "2019-01")


def test_flat_monthly_files_are_read_by_column_name(spark, scratch):
    names = ["month", "age_range", "type", "outcome_class", "force_id", "officer_defined_ethnicity"]
    rows = spark.createDataFrame([("2019-01", "18-24", "Person search", "Outcome", "made-up", "Other")], names)
    rows.write.csv(f"{scratch}/flat", header=True)
    assert scan_stops_csv(spark, f"{scratch}/flat").select(names).collect() == rows.collect()


def test_files_with_other_column_orders_and_line_breaks(spark, scratch):
    # Stops made up for the test, with texts that a careless reader would change.
    stops = [
        {"force_id": "made-up", "month": "2019-01", "type": " a, \"b\"\r\nc ", "officer_defined_ethnicity": "NA", "age_range": None, "outcome_class": "é"},
        {"force_id": "null", "month": "2019-02", "type": "Uknown", "officer_defined_ethnicity": "\n", "age_range": "'", "outcome_class": "#x"},
    ]
    orders = [sorted(stops[0]), sorted(stops[0], reverse=True), [*sorted(stops[0])[3:], "extra", *sorted(stops[0])[:3]]]
    os.makedirs(f"{scratch}/flat")
    for number, order in enumerate(orders):
        with open(f"{scratch}/flat/{number}.csv", "w", encoding="utf-8-sig" if number == 1 else "utf-8", newline="") as file:
            writer = csv.DictWriter(file, order, restval="unused", lineterminator="\n")
            writer.writeheader()
            writer.writerows(stops)
    open(f"{scratch}/flat/3.csv", "w").close()
    found = [row.asDict() for row in scan_stops_csv(spark, f"{scratch}/flat").collect()]
    assert sorted(found, key=repr) == sorted([{name: stop[name] for name in found[0]} for stop in stops * 3], key=repr)


def test_files_without_a_needed_column_are_refused(spark, scratch):
    spark.createDataFrame([("made-up", "2019-01")], "force_id STRING, month STRING").write.csv(f"{scratch}/flat", header=True)
    with pytest.raises(ValueError, match="age_range"):
        scan_stops_csv(spark, f"{scratch}/flat")
