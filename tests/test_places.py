"""Crime series and nearest stops against all pairs, on places made up for the test and on the tables."""

from __future__ import annotations

import math
import random

import numpy as np

from bluelamp.operators.places import crime_series, nearest_force

SCHEMA = "id long, category string, month string, latitude string, longitude string"


def distances(lat: np.ndarray, lng: np.ndarray, to_lat: np.ndarray, to_lng: np.ndarray) -> np.ndarray:
    lat, lng, to_lat, to_lng = np.radians(lat)[:, None], np.radians(lng)[:, None], np.radians(to_lat), np.radians(to_lng)
    a = np.sin((lat - to_lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((lng - to_lng) / 2) ** 2
    return 2 * 6_371_008.8 * np.arcsin(np.sqrt(np.minimum(a, 1)))


def test_series_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    months = ["2018-11", "2018-12", "2019-01", "2019-02", "2019-04"]
    crimes = [
        (k, rng.choice(["burglary", "Burglary"]), rng.choice(months), f"{52 + rng.randrange(60) / 2e4:.6f}", f"{-1 + rng.randrange(60) / 2e4:.6f}")
        for k in range(700)
    ]
    crimes += [(900, "burglary", "2019-01", "", "0"), (901, "burglary", "2019-01", "70", "179.9999"), (902, "burglary", "2019-02", "70", "-179.9999")]
    found = {row.id: tuple(row)[1:] for row in crime_series(spark.createDataFrame(crimes, SCHEMA), 100).collect()}
    placed = [crime for crime in crimes if crime[0] != 900]
    lat, lng = (np.array([float(crime[k]) for crime in placed]) for k in (3, 4))
    index = np.array([int(crime[2][:4]) * 12 + int(crime[2][5:]) for crime in placed])
    kind = np.array([crime[1] for crime in placed])
    linked = (distances(lat, lng, lat, lng) <= 100) & (abs(index[:, None] - index) <= 1) & (kind[:, None] == kind)
    least = np.arange(len(placed))
    while (after := np.where(linked, least, len(placed)).min(axis=1)).tolist() != least.tolist():
        least = after
    for number, crime in enumerate(placed):
        own = [placed[k] for k in np.flatnonzero(least == least[number])]
        assert found[crime[0]] == (min(c[0] for c in own), len(own), min(c[2] for c in own), max(c[2] for c in own))
    assert len(found) == len(placed) and found[901][0] == found[902][0] == 901


def test_nearest_stop_at_any_distance(spark):
    rng = random.Random(5)
    stops = [(rng.choice("abc"), f"{rng.gauss(52, 0.2)}", f"{rng.gauss(-1, 0.2)}") for _ in range(300)] + [("b", "10", "20"), ("a", "10", "20"), ("c", "", None)]
    crimes = [(k, f"{rng.gauss(52, 0.3)}", f"{rng.gauss(-1, 0.3)}") for k in range(400)] + [(400, "-80", "170"), (401, "10.001", "20"), (402, "x", "1")]
    rows = spark.createDataFrame(crimes, "id long, latitude string, longitude string")
    sites = spark.createDataFrame(stops, "force_id string, latitude string, longitude string")
    found = {row.id: row for row in nearest_force(rows, sites).collect()}
    points = np.array([[float(value) for value in stop[1:]] for stop in stops[:-1]])
    own = np.array([[float(value) for value in crime[1:]] for crime in crimes[:-1]])
    pairs = distances(own[:, 0], own[:, 1], points[:, 0], points[:, 1])
    for number, row in enumerate(pairs):
        assert math.isclose(found[number].distance_m, row.min(), abs_tol=1e-3)
        assert found[number].force_id == min(stops[k][0] for k in np.flatnonzero(row <= row.min() + 1e-6))
    assert found[401].force_id == "a" and found[402].force_id is None and len(found) == len(crimes)
    assert {row.distance_m for row in nearest_force(rows, sites.where("false")).collect()} == {None}
