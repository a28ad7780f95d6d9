"""Area searches over the place-ordered store and counts inside many boundaries, on places made up for the test."""

from __future__ import annotations

import glob
import random

import numpy as np
import pyarrow.parquet as pq

from bluelamp.operators import crimes as ops
from bluelamp.sources.crime_store import scan_crimes_by_place, sink_crimes_by_place
from bluelamp.sources.tables import read_table

SQUARE = [(52.60, -1.16), (52.66, -1.16), (52.66, -1.10), (52.63, -1.13), (52.60, -1.10)]


def test_stored_crimes_give_the_same_answers(spark, odd, scratch):
    crimes, outcomes = (read_table(spark, odd, name) for name in ("crime_reports", "crime_outcomes"))
    sink_crimes_by_place(crimes, f"{scratch}/crimes", files=3)
    stored = scan_crimes_by_place(spark, f"{scratch}/crimes")
    month = crimes.first().month
    for search in (
        lambda c: ops.crimes_near_point(c, 52.63, -1.13, 3000),
        lambda c: ops.crimes_near_point(c, 89.9, 10.0, 9_000_000),
        lambda c: ops.crimes_in_polygon(c, SQUARE),
        lambda c: ops.crime_search(c, lat=52.63, lng=-1.13, radius_m=9000, poly=SQUARE, date=month),
        lambda c: ops.crime_search(c),
        lambda c: ops.outcomes_in_area(outcomes, c, poly=SQUARE),
    ):
        found = sorted(map(repr, search(stored).collect()))
        assert found == sorted(map(repr, search(crimes).collect()))
        assert found


def test_a_search_reads_few_row_groups(spark, sf001, scratch):
    crimes = read_table(spark, sf001, "crime_reports")
    spread = crimes.crossJoin(spark.range(40).withColumnRenamed("id", "copy")).selectExpr("* except (id, copy)", "id * 40 + copy AS id")
    sink_crimes_by_place(spread, f"{scratch}/crimes", files=16, group_bytes=1 << 20)
    found = ops.crimes_near_point(scan_crimes_by_place(spark, f"{scratch}/crimes"), 52.63, -1.13, 1000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(lat," in plan
    groups = met = 0
    for path in glob.glob(f"{scratch}/crimes/*.parquet"):
        file = pq.ParquetFile(path)
        names = file.schema_arrow.names
        for k in range(file.num_row_groups):
            lat, lng = (file.metadata.row_group(k).column(names.index(name)).statistics for name in ("lat", "lng"))
            groups += 1
            met += lat.has_min_max and lat.max >= 52.621 and lat.min <= 52.639 and lng.max >= -1.145 and lng.min <= -1.115
    assert groups >= 16 and met <= groups / 4
