"""Property checks of column rules against plain Python on generated values."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from bluelamp.functions.jsontext import field_as_text, field_truthy, object_fields

json_values = st.one_of(
    st.none(), st.booleans(), st.integers(-1000, 1000), st.just(0), st.just(0.0), st.just(-0.0),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=6), st.just(""), st.just("0"),
    st.just(" "), st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)


def py_truthy(doc: dict, field: str) -> bool:
    if field not in doc:
        return False
    v = doc[field]
    if v is None or v is False or v == "":
        return False
    if isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0:
        return False
    return True


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["id", "name", "x"]), json_values, max_size=3), min_size=1, max_size=8))
def test_truthiness_matches_javascript_rules(spark, docs):
    rows = [(json.dumps(d),) for d in docs]
    df = spark.createDataFrame(rows, "body STRING").select(object_fields(F.col("body")).alias("v"))
    got = df.select(field_truthy(F.col("v"), "id").alias("t"), field_as_text(F.col("v"), "id").alias("s")).collect()
    for d, r in zip(docs, got):
        assert r.t == py_truthy(d, "id")
        v = d.get("id")
        if v is None:
            assert r.s is None
        elif isinstance(v, str):
            assert r.s == v
        elif isinstance(v, bool):
            assert r.s == ("true" if v else "false")
        elif isinstance(v, int):
            assert r.s == str(v)
        elif isinstance(v, float):
            assert math.isclose(float(r.s), v, rel_tol=1e-6, abs_tol=1e-30)


decimal_text = st.builds(
    lambda sign, whole, frac: f"{sign}{whole}{'.' + frac if frac is not None else ''}",
    st.sampled_from(["", "-", "+"]),
    st.integers(0, 400).map(str),
    st.one_of(st.none(), st.text("0123456789", min_size=0, max_size=14)),
)


coordinate = st.floats(min_value=52.0, max_value=53.0, allow_nan=False).map(lambda v: round(v, 3))
longitude = st.floats(min_value=-2.0, max_value=-1.0, allow_nan=False).map(lambda v: round(v, 3))
