"""Directory mutations against a plain sequential replay of the request log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from bluelamp.operators import mutations as ops
from bluelamp.sources.tables import read_table
from tests.conftest import data_root

FIELDS = ("id", "description", "url", "telephone", "name")
FORCE_FIELDS = ("id", "description", "name", "telephone", "url")


def falsy(doc: dict, field: str) -> bool:
    if field not in doc:
        return True
    v = doc[field]
    if v is None or v is False or v == "":
        return True
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def classify(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "malformed", [], None
    failing = [f for f in FIELDS if falsy(doc, f)]
    return ("invalid" if failing else "valid"), failing, doc


def replay(requests, directory, use_posts=True, use_deletes=True):
    """Walk the log in order; return final forces, insert statuses, delete statuses, http statuses."""
    state = {r["id"]: tuple(r[f] for f in FORCE_FIELDS) for r in directory}
    inserts, deletes, http = {}, {}, {}
    for r in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        method, route, key = r["method"], r["route"], r["force_id"]
        if method == "GET":
            http[r["request_id"]] = 200 if route != "/dataset/forces/{id}" else (200 if key in state else 404)
        elif method == "POST":
            status, _, doc = classify(r["body"])
            if status == "valid":
                fid = as_text(doc["id"])
                status = "duplicate" if fid in state else "created"
                if status == "created" and use_posts:
                    state[fid] = tuple(as_text(doc.get(f)) for f in FORCE_FIELDS)
            inserts[r["request_id"]] = status
            http[r["request_id"]] = {"created": 201, "invalid": 422}.get(status, 500)
        elif method == "DELETE":
            if key is None or key == "":
                status = "invalid"
            elif key in state:
                status = "deleted"
                if use_deletes:
                    del state[key]
            else:
                status = "not_found"
            deletes[r["request_id"]] = status
            http[r["request_id"]] = {"deleted": 202, "invalid": 422}.get(status, 400)
    return state, inserts, deletes, http


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    data_dir = os.path.join(data_root(), request.param)
    reqs = read_table(spark, data_dir, "force_requests")
    directory = read_table(spark, data_dir, "force_directory")
    return reqs, directory, [r.asDict() for r in reqs.collect()], [r.asDict() for r in directory.collect()]


def test_validation(tables):
    reqs, _, rows, _ = tables
    got = {r.request_id: (r.status, list(r.failing_fields)) for r in ops.validate_insert_requests(reqs).collect()}
    want = {r["request_id"]: classify(r["body"])[:2] for r in rows if r["method"] == "POST"}
    assert got == want


def test_insert_batch(tables):
    reqs, directory, rows, dir_rows = tables
    state, inserts, _, _ = replay([r for r in rows if r["method"] == "POST"], dir_rows)
    got = {r.request_id: r.status for r in ops.insert_forces(reqs, directory).collect()}
    assert got == inserts
    after = {r.id: tuple(r[f] for f in FORCE_FIELDS) for r in ops.forces_after_insert(reqs, directory).collect()}
    assert after == state


def test_delete_batch(tables):
    reqs, directory, rows, dir_rows = tables
    state, _, deletes, _ = replay([r for r in rows if r["method"] == "DELETE"], dir_rows)
    got = {r.request_id: r.status for r in ops.delete_forces(reqs, directory).collect()}
    assert got == deletes
    after = {r.id for r in ops.forces_after_delete(reqs, directory).collect()}
    assert after == set(state)


def test_full_replay_and_http_statuses(tables):
    reqs, directory, rows, dir_rows = tables
    state, _, _, http = replay(rows, dir_rows)
    final = {r.id: tuple(r[f] for f in FORCE_FIELDS) for r in ops.replay_directory_requests(reqs, directory).collect()}
    assert final == state
    got = {r.request_id: r.http_status for r in ops.api_request_replay(reqs, directory).collect()}
    assert got == http


def test_made_up_edge_cases(spark):
    # Made-up requests: falsy and truthy field values, broken JSON, repeats, delete then re-create.
    t0 = dt.datetime(2019, 1, 1)

    def body(**kw):
        base = {"id": "new-force", "description": "d", "url": "u", "telephone": "0100 555 1000", "name": "N"}
        base.update(kw)
        return json.dumps({k: v for k, v in base.items() if v != "<absent>"})

    log = [
        ("POST", "/dataset/forces", None, body()),
        ("POST", "/dataset/forces", None, body(name="O'Brien's Own")),
        ("POST", "/dataset/forces", None, body(id="t-zero", telephone=0)),
        ("POST", "/dataset/forces", None, body(id="t-text-zero", telephone="0")),
        ("POST", "/dataset/forces", None, body(id="t-false", telephone=False)),
        ("POST", "/dataset/forces", None, body(id="t-empty", telephone="")),
        ("POST", "/dataset/forces", None, body(id="t-null", telephone=None)),
        ("POST", "/dataset/forces", None, body(id="t-absent", telephone="<absent>")),
        ("POST", "/dataset/forces", None, body(id="t-blank", telephone=" ")),
        ("POST", "/dataset/forces", None, body(id="t-number", telephone=101)),
        ("POST", "/dataset/forces", None, '{"id": "cut-short", "descr'),
        ("POST", "/dataset/forces", None, '["not", "an", "object"]'),
        ("DELETE", "/dataset/forces/{id}", "new-force", None),
        ("DELETE", "/dataset/forces/{id}", "new-force", None),
        ("DELETE", "/dataset/forces/{id}", "", None),
        ("DELETE", "/dataset/forces/{id}", None, None),
        ("GET", "/dataset/forces/{id}", "new-force", None),
        ("POST", "/dataset/forces", None, body(description="again")),
        ("GET", "/dataset/forces/{id}", "new-force", None),
        ("DELETE", "/dataset/forces/{id}", "alpha", None),
        ("GET", "/dataset/forces/{id}", "alpha", None),
        ("GET", "/dataset/forces", None, None),
    ]
    rows = [
        {"request_id": i + 1, "received_at": t0 + dt.timedelta(hours=i // 2), "method": m, "route": route,
         "force_id": fid, "body": b}
        for i, (m, route, fid, b) in enumerate(log)
    ]
    reqs = spark.createDataFrame(rows, "request_id BIGINT, received_at TIMESTAMP_NTZ, method STRING, route STRING, force_id STRING, body STRING")
    dir_rows = [{"id": "alpha", "description": None, "name": "Alpha", "telephone": "101", "url": "a"}]
    directory = spark.createDataFrame(dir_rows, "id STRING, description STRING, name STRING, telephone STRING, url STRING")
    state, inserts, deletes, http = replay(rows, dir_rows)
    assert {r.request_id: r.status for r in ops.insert_forces(reqs, directory).collect()} == replay(
        [r for r in rows if r["method"] == "POST"], dir_rows)[1]
    assert {r.request_id: r.status for r in ops.delete_forces(reqs, directory).collect()} == replay(
        [r for r in rows if r["method"] == "DELETE"], dir_rows)[2]
    final = {r.id: tuple(r[f] for f in FORCE_FIELDS) for r in ops.replay_directory_requests(reqs, directory).collect()}
    assert final == state
    assert final["t-number"][3] == "101"
    assert final["new-force"][1] == "again"
    assert "alpha" not in final and "t-zero" not in final and "t-text-zero" in final and "t-blank" in final
    assert {r.request_id: r.http_status for r in ops.api_request_replay(reqs, directory).collect()} == http
    statuses = {r.request_id: (r.status, list(r.failing_fields)) for r in ops.validate_insert_requests(reqs).collect()}
    assert statuses[3] == ("invalid", ["telephone"])
    assert statuses[11] == ("malformed", []) and statuses[12] == ("malformed", [])


@pytest.mark.parametrize("unit", ["minute", "day", "year"])
def test_http_statuses_do_not_depend_on_time_buckets(tables, unit):
    reqs, directory, rows, dir_rows = tables
    _, _, _, http = replay(rows, dir_rows)
    got = {r.request_id: r.http_status for r in ops.api_request_replay(reqs, directory, bucket_unit=unit).collect()}
    assert got == http
