"""Tables changed by appending, and the history of the force directory."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bluelamp.operators import force_periods
from bluelamp.operators import ingest as ingest_ops
from bluelamp.operators import mutations as ops
from bluelamp.plans import ingest
from bluelamp.plans.mutations import force_history, update_force_history
from bluelamp.sources.changes import compact, next_version, read_newest, write_changes
from bluelamp.sources.tables import read_table
from tests.conftest import rows_of_spark


def test_newest_rows_with_and_without_compacting(spark, scratch):
    like = spark.createDataFrame([], "id long, value string")
    expected: dict[int | None, str | None] = {}
    for version in range(7):
        changed = {None: f"n{version}", version: "new", version - 1: None}
        expected |= changed
        write_changes(spark.createDataFrame(list(changed.items()), like.schema), scratch, version)
        compact(like, scratch, ["id"], every=3)
        assert dict(map(tuple, read_newest(like, scratch, ["id"]).collect())) == expected
    assert next_version(spark, scratch) == 7 and len(os.listdir(f"{scratch}/whole")) == 2
    assert read_newest(like, f"{scratch}/none", ["id"]).count() == 0


def test_force_history_in_batches_equals_one_batch(spark, odd, scratch):
    requests, directory = (read_table(spark, odd, name) for name in ("force_requests", "force_directory"))
    requests = requests.dropDuplicates(["request_id"])
    directory = directory.dropDuplicates(["id"])
    whole = update_force_history(spark, requests, directory, f"{scratch}/whole")
    bounds = [row[0] for row in requests.select(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), [0.3, 0.7])).collect()][0]
    at = F.unix_micros(F.col("received_at").cast("timestamp"))
    for part in (at <= bounds[0], (at > bounds[0]) & (at <= bounds[1]), at > bounds[1]):
        parted = update_force_history(spark, requests.where(part), directory, f"{scratch}/parts")
    assert rows_of_spark(parted) == rows_of_spark(whole)
    left = whole.where("valid_to IS NULL").select(*ops.FORCE_FIELDS)
    assert rows_of_spark(left) == rows_of_spark(ops.replay_directory_requests(requests, directory).select(*ops.FORCE_FIELDS))
    moment = requests.agg(F.max("received_at")).first()[0]
    assert rows_of_spark(force_periods.forces_at(whole, moment)) == rows_of_spark(left)


def test_only_changed_periods_are_written(spark, sf001, scratch):
    force_history(spark, sf001, scratch)
    none = read_table(spark, sf001, "force_requests").where("false")
    update_force_history(spark, none, read_table(spark, sf001, "force_directory"), scratch)
    assert spark.read.parquet(f"{scratch}/changes/{2:012d}").count() == 0


def test_unmatched_stops_make_up_the_difference(spark, odd, scratch):
    agreement = ingest.reconcile_store_with_feed(spark, odd, scratch)
    totals = agreement.agg(*[F.sum(name) for name in ("stored", "fetched", "matching")]).first()
    sides = dict(map(tuple, spark.read.parquet(f"{scratch}/unmatched").groupBy("side").count().collect()))
    assert (sides["store"], sides["feed"]) == (totals[0] - totals[2], totals[1] - totals[2])
    fetched = ingest.ingest_stop_month(spark, odd)
    same = ingest_ops.feed_agreement(ingest_ops.compare_with_feed(fetched, fetched))
    assert same.where("stored <> fetched OR fetched <> matching").count() == 0
