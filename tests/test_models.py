"""Hotspot clustering against a plain Lloyd's iteration, and the outcome model on held-out rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from bluelamp.operators import clustering
from bluelamp.operators.model import outcome_class_model
from bluelamp.sources.tables import read_table
from tests.conftest import data_root


def test_hotspot_clusters_match_lloyd(spark):
    crimes = read_table(spark, os.path.join(data_root(), "odd"), "crime_reports")
    k, iterations = 4, 6
    got = clustering.crime_hotspot_clusters(crimes, k=k, iterations=iterations, tolerance=0.0)
    got_rows = {(r.month, r.cluster): (r.centre_lat, r.centre_lng, r.crimes) for r in got.collect()}
    points = clustering.placed_points(crimes).collect()
    seeds = clustering.seed_centres(clustering.placed_points(crimes), k).collect()
    assert sum(v[2] for v in got_rows.values()) == len(points)
    by_month: dict[str, list] = {}
    for p in points:
        by_month.setdefault(p.month, []).append((p.lat, p.lng))
    for month, pts in by_month.items():
        arr = np.array(pts)
        cs = {s.cluster: np.array([s.lat, s.lng]) for s in seeds if s.month == month}
        ids = sorted(cs)
        for _ in range(iterations):
            centres = np.array([cs[i] for i in ids])
            scale = np.cos(np.radians(arr[:, 0]))[:, None]
            d = (arr[:, None, 0] - centres[None, :, 0]) ** 2 + ((arr[:, None, 1] - centres[None, :, 1]) * scale) ** 2
            nearest = np.array(ids)[d.argmin(axis=1)]
            for i in ids:
                members = arr[nearest == i]
                if len(members):
                    cs[i] = members.mean(axis=0)
        for i in ids:
            lat, lng, _ = got_rows[(month, i)]
            assert abs(lat - cs[i][0]) < 1e-9 and abs(lng - cs[i][1]) < 1e-9


def test_outcome_model_held_out(spark):
    stops = read_table(spark, os.path.join(data_root(), "sf0.01"), "stop_history")
    m = outcome_class_model(stops).first()
    assert m.train_rows + m.test_rows == stops.count()
    assert 0.0 <= m.auc <= 1.0
    # Held-out accuracy must not fall below always predicting the majority class by more than noise.
    assert m.accuracy >= m.baseline_accuracy - 0.02


def test_outcome_model_learns_a_planted_signal(spark):
    # Made-up stops whose outcome depends on the search type only.
    rows = [("f", "2019-01", t, "e", "a", "Outcome" if (t == "Person search") == (i % 10 != 0) else "No outcome")
            for i in range(4000) for t in ("Person search", "Vehicle search")]
    stops = spark.createDataFrame(rows, "force_id STRING, month STRING, type STRING, officer_defined_ethnicity STRING, "
                                        "age_range STRING, outcome_class STRING")
    m = outcome_class_model(stops.withColumn("month", F.col("month"))).first()
    assert m.accuracy > 0.85 and m.auc > 0.85 and m.converged
    assert outcome_class_model(stops.repartition(7)).first().train_rows == m.train_rows
