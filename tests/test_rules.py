"""Edge cases of the cleaning, geometry, numbering, snapshot and store rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import urllib.parse

import pytest
from pyspark.sql import functions as F
from bluelamp.functions.months import reporting_month
from bluelamp.functions.text import percent_encode
from bluelamp.operators import crimes as crime_ops
from bluelamp.operators import ingest as ingest_ops
from bluelamp.operators import stats as stats_ops
from bluelamp.operators.relational import assign_gapless_ids
from bluelamp.sources.stop_store import load_once, scan_store, sink_month
from bluelamp.sources.tables import read_table
from tests.conftest import data_root, rows_of_spark

PAYLOAD_DDL = "fetch_id BIGINT, run_id BIGINT, run_at TIMESTAMP_NTZ, force_id STRING, month STRING, http_status INT, body STRING"


def _rec(type_, outcome="<absent>", eth="White", age="18-24"):
    rec = {"type": type_, "officer_defined_ethnicity": eth, "age_range": age, "datetime": "2019-01-05T10:00:00"}
    if outcome != "<absent>":
        rec["outcome"] = outcome
    return rec


def _payloads(spark, rows):
    t = dt.datetime(2019, 4, 1)
    data = [(i + 1, run, t + dt.timedelta(days=run), force, month, 200, body) for i, (run, force, month, body) in enumerate(rows)]
    return spark.createDataFrame(data, PAYLOAD_DDL)


def test_golden_statistics(spark):
    payloads = _payloads(spark, [
        (1, "alpha", "2019-01", json.dumps([_rec("Person search", "Arrest"), _rec("Person search", "")])),
        (2, "alpha", "2019-02", json.dumps([_rec("Vehicle search", None), _rec(None, False)])),
        (2, "beta", "2019-02", json.dumps([_rec("Person and Vehicle search", ""), _rec("Person and Vehicle search", "")])),
    ])
    stops = ingest_ops.ingest_stop_month(ingest_ops.parse_payloads(payloads))
    got = rows_of_spark(stats_ops.force_stats(stops))
    assert got == [("alpha", 4, 3, 50.0, 25.0, 0.0), ("beta", 2, 0, 0.0, 0.0, 100.0)]


def test_payload_statuses_and_isolation(spark):
    good = json.dumps([_rec("Person search", ""), _rec("Vehicle search", "Arrest", eth=None)])
    no_outcome = json.dumps([_rec("Person search"), _rec("Person search")])
    payloads = _payloads(spark, [
        (1, "a", "2019-01", good), (1, "b", "2019-01", "[]"), (1, "c", "2019-01", good[:40]),
        (1, "d", "2019-01", None), (1, "e", "2019-01", no_outcome), (1, "f", "2019-01", '{"error": "busy"}'),
        (1, "g", "2019-01", "<html>Service unavailable</html>"),
    ])
    parsed = ingest_ops.parse_payloads(payloads)
    statuses = {r.force_id: (r.status, r.records) for r in ingest_ops.payload_statuses(parsed).collect()}
    assert statuses == {
        "a": ("ok", 2), "b": ("empty", 0), "c": ("malformed", 0), "d": ("fetch_error", 0),
        "e": ("missing_field", 2), "f": ("malformed", 0), "g": ("malformed", 0),
    }
    stops = ingest_ops.ingest_stop_month(parsed).collect()
    assert {r.force_id for r in stops} == {"a"}
    assert sorted((r.officer_defined_ethnicity, r.outcome_class) for r in stops) == [("Uknown", "Outcome"), ("White", "No outcome")]


def test_later_run_replaces_month_and_missing_key_fills_unknown(spark):
    rec = _rec("Person search", "")
    del rec["age_range"]
    payloads = _payloads(spark, [
        (1, "a", "2019-01", json.dumps([_rec("Person search", "")] * 3)),
        (5, "b", "2019-01", json.dumps([rec, _rec("Vehicle search", "x")])),
        (9, "c", "2019-01", "[]"),
    ])
    stops = ingest_ops.ingest_stop_month(ingest_ops.parse_payloads(payloads)).collect()
    assert sorted((r.force_id, r.type, r.age_range) for r in stops) == [
        ("b", "Person search", "Uknown"), ("b", "Vehicle search", "18-24")]


def test_reporting_month(spark):
    dates = [(dt.datetime(2019, 1, 31),), (dt.datetime(2019, 2, 28),), (dt.datetime(2019, 3, 1),), (dt.datetime(2020, 4, 30),)]
    got = [r.m for r in spark.createDataFrame(dates, "d TIMESTAMP_NTZ").select(reporting_month(F.col("d")).alias("m")).collect()]
    assert got == ["2018-11", "2018-12", "2019-01", "2020-02"]


def _inside(lat, lng, poly):
    crossings = 0
    for i, (alat, alng) in enumerate(poly):
        blat, blng = poly[(i + 1) % len(poly)]
        if alat == blat:
            continue
        if (alat > lat) != (blat > lat) and alng + (lat - alat) * (blng - alng) / (blat - alat) > lng:
            crossings += 1
    return crossings % 2 == 1


def test_unplaced_crimes_are_excluded(spark):
    crimes = spark.createDataFrame(
        [(1, "", "-1.13", "2019-01"), (2, "52.63", "x", "2019-01"), (3, "52.630000", "-1.130001", "2019-01"),
         (4, None, "-1.13", "2019-01")],
        "id BIGINT, latitude STRING, longitude STRING, month STRING",
    )
    near = crime_ops.crimes_near_point(crimes, 52.63, -1.13, 10.0).collect()
    assert [r.id for r in near] == [3]
    cells = rows_of_spark(crime_ops.crime_grid_density(crimes))
    assert cells == [("2019-01", 5263, -114, 1)]


def test_percent_encoding_matches_rfc3986(spark):
    ids = ["north-fallow", "a b", "x+y", "o'brien", "ñandú~.", "*/?&=#%", ""]
    got = [r.u for r in spark.createDataFrame([(i,) for i in ids], "i STRING").select(percent_encode(F.col("i")).alias("u")).collect()]
    assert got == [urllib.parse.quote(i, safe="-._~") for i in ids]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_gapless_ids_ignore_partitioning(spark, partitions):
    # Children per parent 2, 0 and 3, one hot parent with many rows.
    rows = [(0, 5), (0, 2), (2, 9), (2, 1), (2, 4)] + [(3, i) for i in range(500)]
    df = spark.createDataFrame(rows, "list_pos INT, record_id INT").repartition(partitions)
    got = sorted((r.list_pos, r.record_id, r.id) for r in assign_gapless_ids(df, ["list_pos", "record_id"], partitions=5).collect())
    want = [(p, r, i + 1) for i, (p, r) in enumerate(sorted(rows))]
    assert got == want


def test_store_replaces_only_written_months(spark, scratch):
    cols = "force_id STRING, month STRING, type STRING, officer_defined_ethnicity STRING, age_range STRING, outcome_class STRING"
    first = spark.createDataFrame([("a", "2019-01", "t", "e", "g", "Outcome"), ("a", "2019-02", "t", "e", "g", "Outcome")] * 2, cols)
    store = f"{scratch}/stops"
    sink_month(first, store)
    sink_month(spark.createDataFrame([("b", "2019-02", None, "Uknown", "Uknown", "No outcome")], cols), store)
    sink_month(spark.createDataFrame([], cols), store)
    got = sorted((r.force_id, r.month) for r in scan_store(spark, store).collect())
    assert got == [("a", "2019-01"), ("a", "2019-01"), ("b", "2019-02")]


def test_a_new_store_is_loaded_around_newer_months(spark, scratch, monkeypatch):
    from bluelamp.sources import stop_store

    cols = "force_id STRING, month STRING, type STRING, officer_defined_ethnicity STRING, age_range STRING, outcome_class STRING"
    rest = (None, "Uknown", "Uknown", "Outcome")
    months = ("2019-01", "2019-02", "2019-02", "2019-03", "2019-03", "", None)
    history = spark.createDataFrame([("old", month, *rest) for month in months], cols)
    written = []

    def counted(stops, root):
        written.append(sorted(str(r.month) for r in stops.collect()))
        sink_month(stops, root)

    monkeypatch.setattr(stop_store, "sink_month", counted)
    cases = (
        (["2019-02"], ["", "2019-01", "2019-03", "2019-03", "None"], ["new 2019-02", "old 2019-01", "old 2019-03", "old 2019-03", "old None", "old None"]),
        ([""], ["2019-01", "2019-02", "2019-02", "2019-03", "2019-03"], ["new None", "old 2019-01", "old 2019-02", "old 2019-02", "old 2019-03", "old 2019-03"]),
        ([], sorted(map(str, months)), ["old 2019-01", "old 2019-02", "old 2019-02", "old 2019-03", "old 2019-03", "old None", "old None"]),
    )
    for case, (new, loaded, stored) in enumerate(cases):
        store = f"{scratch}/{case}"
        newer = spark.createDataFrame([("new", month, *rest) for month in new], cols)
        sink_month(newer, store)
        load_once(history, store, newer=newer)
        load_once(history, store, newer=newer)
        assert written.pop() == loaded and not written
        assert sorted(f"{r.force_id} {r.month}" for r in scan_store(spark, store).collect()) == stored


@pytest.mark.parametrize("job", ["merge_month_into_history", "monthly_refresh"])
def test_no_stored_rows_are_written_that_the_ingest_replaces(spark, scratch, monkeypatch, job):
    from bluelamp.plans import ingest as ingest_plans
    from bluelamp.sources import stop_store

    written = []

    def counted(stops, root):
        written.extend(r.month for r in stops.select("month").distinct().collect())
        sink_month(stops, root)

    monkeypatch.setattr(stop_store, "sink_month", counted)
    monkeypatch.setattr(ingest_plans, "sink_month", counted)
    data_dir = os.path.join(data_root(), "odd")
    again = {"overwrite": True} if job == "monthly_refresh" else {}
    first = rows_of_spark(getattr(ingest_plans, job)(spark, data_dir, output_root=f"{scratch}/out"))
    assert len(written) == len(set(written)) > 1
    stored = rows_of_spark(scan_store(spark, f"{scratch}/out/stops"))
    assert rows_of_spark(getattr(ingest_plans, job)(spark, data_dir, output_root=f"{scratch}/out", **again)) == first
    assert rows_of_spark(scan_store(spark, f"{scratch}/out/stops")) == stored


def test_latest_outcome_tie_breaks(spark):
    rows = [(1, "b", "B", "2019-03", None), (1, "a", "A", "2019-03", "p2"), (1, "a", "A", "2019-03", None),
            (1, "a", "A", "2019-03", "p1"), (1, "z", "Z", "2019-02", "p0"), (2, "c", "C", "2018-12", None),
            (2, "c", "C", "2018-12", None)]
    df = spark.createDataFrame(rows, "crime_id BIGINT, category_code STRING, category_name STRING, date STRING, person_id STRING")
    got = rows_of_spark(crime_ops.latest_outcome_per_crime(df))
    assert got == [(1, "a", "A", "2019-03", "p1", 5), (2, "c", "C", "2018-12", None, 2)]


def test_flatten_matches_python(spark):
    data_dir = os.path.join(data_root(), "odd")
    payloads = read_table(spark, data_dir, "stop_payloads")
    got = rows_of_spark(ingest_ops.flatten_stop_records(ingest_ops.parse_payloads(payloads)))

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    want = []
    for p in payloads.collect():
        try:
            arr = json.loads(p.body) if p.body is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            continue
        for i, rec in enumerate(arr):
            loc = rec.get("location") or {}
            street = loc.get("street") or {}
            want.append((p.fetch_id, i, p.force_id, p.month, *[text(rec.get(k)) for k in ingest_ops.RECORD_TEXT_FIELDS],
                         rec.get("involved_person"), rec.get("datetime"), text(loc.get("latitude")),
                         text(loc.get("longitude")), street.get("id"), text(street.get("name"))))
    assert got == sorted(want, key=repr)


def test_approx_quantiles_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    outcomes, crimes = read_table(spark, data_dir, "crime_outcomes"), read_table(spark, data_dir, "crime_reports")
    lags = {}
    for r in crime_ops._lags(outcomes, crimes).collect():
        lags.setdefault(r.category, []).append(r.lag)
    for r in crime_ops.approx_outcome_lag_quantiles(outcomes, crimes).collect():
        values = sorted(lags[r.category])
        n = len(values)
        for q, got in ((0.5, r.median_lag), (0.9, r.p90_lag)):
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_approx_distinct_streets_small_months_exact(spark):
    rows = [(m, s % 50) for m in ("2019-01", "2019-02") for s in range(400)] + [("2019-03", None)]
    df = spark.createDataFrame(rows, "month STRING, street_id INT")
    got = rows_of_spark(crime_ops.approx_distinct_streets(df))
    assert got == [("2019-01", 50), ("2019-02", 50), ("2019-03", 0)]


def test_monthly_refresh_twice_with_overwrite_changes_nothing(spark, scratch):
    from bluelamp.plans import ingest as ingest_plans

    data_dir = os.path.join(data_root(), "odd")
    as_of = dt.date(2020, 2, 15)
    first = rows_of_spark(ingest_plans.monthly_refresh(spark, data_dir, as_of=as_of, output_root=scratch))
    store_before = rows_of_spark(scan_store(spark, f"{scratch}/stops"))
    statuses_before = spark.read.parquet(f"{scratch}/statuses").count()
    with pytest.raises(Exception):
        ingest_plans.monthly_refresh(spark, data_dir, as_of=as_of, output_root=scratch)
    again = rows_of_spark(ingest_plans.monthly_refresh(spark, data_dir, as_of=as_of, overwrite=True, output_root=scratch))
    assert again == first
    assert rows_of_spark(scan_store(spark, f"{scratch}/stops")) == store_before
    assert spark.read.parquet(f"{scratch}/statuses").count() == statuses_before
    assert os.path.exists(f"{scratch}/spark-output/2020-02/_SUCCESS")


def test_crime_search_combines_filters_with_and(spark):
    crimes = read_table(spark, os.path.join(data_root(), "sf0.01"), "crime_reports")
    poly = [(52.60, -1.16), (52.60, -1.10), (52.66, -1.10), (52.66, -1.16)]
    near = {r.id for r in crime_ops.crimes_near_point(crimes, 52.63, -1.13, 2000).collect()}
    inside = {r.id for r in crime_ops.crimes_in_polygon(crimes, poly).collect()}
    month = {r.id for r in crime_ops.crimes_by_month(crimes, "2018-06").collect()}
    got = crime_ops.crime_search(crimes, lat=52.63, lng=-1.13, radius_m=2000, poly=poly, date="2018-06")
    assert {r.id for r in got.collect()} == near & inside & month
    assert got.columns == list(crime_ops.CRIME_COLUMNS)
    assert crime_ops.crime_search(crimes).count() == crimes.count()
    with pytest.raises(ValueError):
        crime_ops.crime_search(crimes, lat=52.63)


def test_fetch_requests_cover_every_listed_force_and_month(spark):
    directory = read_table(spark, os.path.join(data_root(), "odd"), "force_directory")
    got = {(r.force_id, r.month): r.url for r in ingest_ops.build_fetch_requests(
        directory, "2018-11", "2019-02", "https://feed.example/stops?force={force}&date={month}").collect()}
    ids = [r.id for r in directory.collect()]
    months = ["2018-11", "2018-12", "2019-01", "2019-02"]
    assert got == {(i, m): f"https://feed.example/stops?force={urllib.parse.quote(i, safe='-._~')}&date={m}"
                   for i in ids for m in months}
    assert ingest_ops.build_fetch_requests(directory, "2019-02", "2019-01", "{force}{month}").count() == 0


def test_published_documents_parse_back_to_the_report(spark, scratch):
    from bluelamp.plans import stats as stats_plans

    data_dir = os.path.join(data_root(), "odd")
    out = stats_plans.publish_stats_snapshot(spark, data_dir, as_of=dt.date(2019, 6, 30), output_root=scratch)
    rows = out.collect()
    assert {r.label for r in rows} == {"2019-06"}
    assert os.path.exists(f"{scratch}/2019-06/_SUCCESS")
    parsed = []
    for r in rows:
        doc = json.loads(r.document)
        assert list(doc) == [r.force_id]
        body = doc[r.force_id]
        pct = body["type_percentages"]
        parsed.append((r.force_id, body["total_starts_and_stops"], body["total_outcomes"], pct["person_search"],
                       pct["vehicle_search"], pct["person_vehicle_search"]))
    want = rows_of_spark(stats_ops.force_stats(read_table(spark, data_dir, "stop_history")))
    assert sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in p) for p in parsed), key=repr) == want


def test_ingest_leaves_other_months_files_untouched(spark, scratch):
    from bluelamp.plans import ingest as ingest_plans

    data_dir = os.path.join(data_root(), "odd")
    store = f"{scratch}/stops"
    load_once(read_table(spark, data_dir, "stop_history"), store)

    def files():
        out = {}
        for month_dir in os.listdir(store):
            if month_dir.startswith("month="):
                folder = os.path.join(store, month_dir)
                out[month_dir[6:]] = sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder))
        return out

    before = files()
    ingested = ingest_plans.ingest_into_store(spark, read_table(spark, data_dir, "stop_payloads"), store, f"{scratch}/statuses")
    months = {r.month for r in ingested.select("month").distinct().collect()}
    after = files()
    assert months and set(after) == set(before) | months
    for month in set(before) - months:
        assert after[month] == before[month]
    for month in months & set(before):
        assert after[month] != before[month]


def test_approx_distinct_streets_large_months_within_five_percent(spark):
    # Made-up months with 20,000 and 60,000 distinct streets, each street repeated.
    rows = spark.range(0, 160_000).select(
        F.when(F.col("id") < 40_000, "2019-01").otherwise("2019-02").alias("month"),
        F.when(F.col("id") < 40_000, F.col("id") % 20_000).otherwise(F.col("id") % 60_000).cast("int").alias("street_id"),
    )
    got = {r.month: r.streets for r in crime_ops.approx_distinct_streets(rows).collect()}
    assert abs(got["2019-01"] - 20_000) <= 0.05 * 20_000
    assert abs(got["2019-02"] - 60_000) <= 0.05 * 60_000


def test_ingest_month_from_key_list_over_file_urls(spark, scratch):
    from bluelamp.plans import ingest as ingest_plans

    feed = f"{scratch}/feed"
    # Made-up feed documents: one good force, one broken body, one force with no document at all.
    os.makedirs(f"{feed}/alpha")
    os.makedirs(f"{feed}/beta")
    with open(f"{feed}/alpha/2019-01.json", "w") as fh:
        json.dump([_rec("Person search", ""), _rec("Vehicle search", "Arrest", eth=None)], fh)
    with open(f"{feed}/beta/2019-01.json", "w") as fh:
        fh.write('[{"type": "Person sea')
    forces = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "id STRING")
    stops = ingest_plans.ingest_month(
        spark, forces, f"{scratch}/out", run_id=7, as_of=dt.datetime(2019, 3, 4, 6, 0),
        template=f"file://{feed}/{{force}}/{{month}}.json",
    )
    assert sorted(tuple(r) for r in stops.collect()) == [
        ("alpha", "2019-01", "Person search", "White", "18-24", "No outcome"),
        ("alpha", "2019-01", "Vehicle search", "Uknown", "18-24", "Outcome"),
    ]
    statuses = {r.force_id: r.status for r in spark.read.parquet(f"{scratch}/out/statuses").collect()}
    assert statuses == {"alpha": "ok", "beta": "malformed", "gamma": "fetch_error"}
    assert scan_store(spark, f"{scratch}/out/stops").count() == 2


def test_reporting_month_override_and_force_requests(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 31), None), (dt.datetime(2019, 3, 31), "2018-07")],
                               "d TIMESTAMP_NTZ, m STRING")
    got = [r.x for r in df.select(reporting_month(F.col("d"), month=F.col("m")).alias("x")).collect()]
    assert got == ["2019-01", "2018-07"]
    forces = spark.createDataFrame([("north fallow",)], "id STRING")
    url = ingest_ops.build_force_requests(forces, "https://feed.example/forces/{force}/people").first().url
    assert url == "https://feed.example/forces/north%20fallow/people"


def test_month_files_follow_size_and_keep_every_row(spark, scratch):
    stops = read_table(spark, os.path.join(data_root(), "odd"), "stop_history").repartition(8)
    sink_month(stops, f"{scratch}/stops")
    assert rows_of_spark(scan_store(spark, f"{scratch}/stops")) == rows_of_spark(stops.select(*scan_store(spark, f"{scratch}/stops").columns))
    month_dirs = [d for d in os.listdir(f"{scratch}/stops") if d.startswith("month=")]
    assert all(len([f for f in os.listdir(f"{scratch}/stops/{d}") if f.endswith(".parquet")]) == 1 for d in month_dirs)
