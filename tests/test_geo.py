"""Areas at the edges of the map, and boundaries with very many vertices."""

from __future__ import annotations

import math
import random
from bluelamp.operators.crimes import near_repeat_crimes


def test_near_repeats_cross_the_antimeridian_and_a_pole(spark):
    rows = [(1, "a", "2018-12", "10.0", "179.9999"), (2, "a", "2019-01", "10.0", "-179.9999"),
            (3, "a", "2019-01", "89.9999", "0"), (4, "a", "2018-12", "89.9999", "180"), (5, "b", "2019-01", "10.0", "180"),
            (6, "a", "2019-01", "", "0"), (7, "a", "2019-01", "10.0", "-179.9999")]
    crimes = spark.createDataFrame(rows, "id BIGINT, category STRING, month STRING, latitude STRING, longitude STRING")
    got = {r.id: (r.earlier_crimes, r.nearest_m is None) for r in near_repeat_crimes(crimes, 200.0).collect()}
    assert got == {1: (0, True), 2: (1, False), 3: (1, False), 4: (0, True), 5: (0, True), 7: (1, False)}


def test_near_repeats_send_no_table_to_every_executor(spark):
    rows = [(k, "a", f"2019-0{k % 2 + 1}", "10.0", f"{k / 1e3}") for k in range(20)]
    crimes = spark.createDataFrame(rows, "id BIGINT, category STRING, month STRING, latitude STRING, longitude STRING")
    assert "Broadcast" not in near_repeat_crimes(crimes, 200.0)._jdf.queryExecution().executedPlan().toString()
