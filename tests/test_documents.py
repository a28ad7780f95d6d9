"""Documents: the directory loaded from them, crimes published as them, and fetches that are resumed."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from bluelamp.operators import crime_documents
from bluelamp.operators.crimes import CRIME_COLUMNS, OUTCOME_COLUMNS
from bluelamp.plans import crimes, fetching
from bluelamp.sources.tables import read_table
from tests.conftest import rows_of_spark


def test_published_crimes_read_back_equal_the_tables(spark, odd, scratch):
    reports, outcomes = (read_table(spark, odd, name) for name in ("crime_reports", "crime_outcomes"))
    published = crimes.publish_crime_documents(spark, odd, scratch)
    documents = crimes.read_crime_documents(spark, f"{scratch}/documents")
    assert rows_of_spark(crime_documents.crimes_of_documents(documents)) == rows_of_spark(reports.select(*CRIME_COLUMNS))
    known = outcomes.join(reports.select(F.col("id").alias("crime_id")), "crime_id", "left_semi").select(*OUTCOME_COLUMNS)
    assert rows_of_spark(crime_documents.outcomes_of_documents(documents)) == rows_of_spark(known)
    assert documents.where("kind = 'unknown_crime'").count() == outcomes.count() - known.count() > 0

    keys = {"category", "location_type", "location", "context", "persistent_id", "id", "location_subtype", "month"}
    for row in published.limit(50).unionByName(published.where("kind = 'outcome'").limit(50)).collect():
        document = json.loads(row.document)
        crime = document if row.kind == "crime" else document["crime"]
        assert set(crime) == keys | ({"outcome_status"} if row.kind == "crime" else set())
        assert (row.crime_id, row.month) == (crime["id"], document["month" if row.kind == "crime" else "date"])
        assert set(crime["location"]) == {"latitude", "longitude", "street"} and set(crime["location"]["street"]) == {"id", "name"}


@pytest.fixture
def served(scratch):
    """A made-up directory of four forces; one lacks its people, one has a broken detail document."""
    people = {"alpha": [{"name": " Ann ", "rank": None, "bio": "a\nb"}, {"name": "Bo"}], "beta": [], "delta": [{"name": "Cy"}]}
    os.makedirs(f"{scratch}/served")
    for name, body in (("list", json.dumps([{"id": k, "name": k.upper()} for k in ("delta", "gamma", "alpha", "beta", "alpha")])),):
        with open(f"{scratch}/served/{name}.json", "w") as file:
            file.write(body)
    for force in ("alpha", "beta", "gamma", "delta"):
        detail = {"id": force, "name": force.upper(), "telephone": 101, "engagement_methods": [{"title": "web"}] * (2 if force != "beta" else 0)}
        with open(f"{scratch}/served/{force}-detail.json", "w") as file:
            file.write(json.dumps(detail)[: -1 if force == "delta" else None])
        if force in people:
            with open(f"{scratch}/served/{force}-people.json", "w") as file:
                file.write(json.dumps(people[force]))
    return f"file://{scratch}/served"


def test_fetching_goes_on_where_it_broke_off(spark, scratch):
    requests = spark.createDataFrame([(k, f"made-up/{k}") for k in range(12)], "request_id long, url string")
    asked: list[list[int]] = []

    def transport(rows):
        """Request k is answered from its attempt k % 4 + 1 on; the job breaks off in its second round."""
        asked.append(sorted(row.request_id for row in rows.collect()))
        if len(asked) == 2:
            raise ConnectionError
        answered = F.col("attempt") > F.col("request_id") % 4
        return rows.withColumns({"body": F.when(answered, "[1]"), "error": F.when(~answered, "none")})

    with pytest.raises(ConnectionError):
        fetching.fetch_missing(requests, scratch, transport, pause_s=0)
    found = fetching.fetch_missing(requests, scratch, transport, pause_s=0)
    assert {r.request_id: (r.attempts, r.answered) for r in found.collect()} == {k: (min(k % 4 + 1, 3), k % 4 < 3) for k in range(12)}
    late = [k for k in range(12) if k % 4]
    assert asked == [list(range(12)), late, late, [k for k in late if k % 4 > 1]]
    fetching.fetch_missing(requests, scratch, transport, pause_s=0)
    assert len(asked) == 4
