"""Texts that hold more, less or other than one JSON value. All bodies are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from bluelamp.functions.jsontext import parses_as_json
from bluelamp.operators import ingest, mutations

RECORD = '{"type": "Person search", "outcome": "x", "officer_defined_ethnicity": "White", "age_range": "10-17"}'


def payloads(spark, bodies):
    rows = [(i, 1, "a", "2019-01", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id BIGINT, run_id BIGINT, force_id STRING, month STRING, body STRING")


def test_a_text_is_json_only_as_a_whole(spark):
    cases = {
        "[1, 2]": True, " {} ": True, "null": True, '"x"': True, '{"a": 1, "a": 2}': True,
        "[1] trailing": False, "[1][2]": False, "{'a': 1}": False, "": False, "[1": False, "[NaN]": False,
        "1, 2": False, '[1],"x"] junk': False, "1] [2": False,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t STRING").select("t", parses_as_json(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == cases


def test_payload_bodies(spark):
    bodies = [f"[{RECORD}]", f"[{RECORD}] trailing", f"[{RECORD}][{RECORD}]", f"[{RECORD}, 5, null]", "[]", "{}", "['a']",
              None, '[{"type": "x"}]']
    parsed = ingest.parse_payloads(payloads(spark, bodies))
    got = {r.fetch_id: (r.status, r.records) for r in ingest.payload_statuses(parsed).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        ("ok", 1), ("malformed", 0), ("malformed", 0), ("ok", 3), ("empty", 0), ("malformed", 0), ("malformed", 0),
        ("fetch_error", 0), ("missing_field", 1),
    ]
    flat = ingest.flatten_stop_records(parsed).where("fetch_id = 3").orderBy("record_no").collect()
    assert [(r.record_no, r.type) for r in flat] == [(0, "Person search"), (1, None), (2, None)]
    odd = ingest.stop_record_anomalies(parsed).where("fetch_id = 3").first()
    assert (odd.records, odd.outside_month, odd.no_location, odd.no_ethnicity) == (3, 3, 3, 2)


def test_request_bodies(spark):
    def body(number: str, rest: str = "") -> str:
        return f'{{"id": "n", "description": {{"a": 1.50, "b": "t: 2"}}, "url": "u", "telephone": {number}, "name": "m"{rest}}}'

    bodies = [body("1.50"), body("1e3"), body("1") + " junk", body("1", ', "name": ""'), body("0.0"), body('"0"'),
              body("true"), body("false"), body("-0"), body("01"), '{1: "x"}', body(r'"say \"5\": 6"')]
    requests = spark.createDataFrame(
        [(i, "POST", b) for i, b in enumerate(bodies)], "request_id BIGINT, method STRING, body STRING"
    )
    rows = sorted(mutations.parse_insert_bodies(requests).collect(), key=lambda r: r.request_id)
    assert [r.status for r in rows] == [
        "valid", "valid", "malformed", "invalid", "invalid", "valid", "valid", "invalid", "invalid", "malformed",
        "malformed", "valid",
    ]
    assert [rows[i].body_telephone for i in (0, 1, 5, 6, 11)] == ["1.50", "1e3", "0", "true", 'say "5": 6']
    assert rows[3].failing_fields == ["name"]
    assert rows[0].body_description == '{"a":1.50,"b":"t: 2"}'
