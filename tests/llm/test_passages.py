"""Passages inside other text against the places where they were put, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from bluelamp.llm import tables
from bluelamp.llm.passages import find_shared_blocks, passage_links, shared_passages


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(4, 8))) for _ in range(count)]


@pytest.mark.parametrize("frequent", [1 << 12, 1])
def test_passages_are_found_to_their_first_and_last_word(spark, monkeypatch, frequent):
    monkeypatch.setattr(tables, "FREQUENT", frequent)
    rng = random.Random(6)
    rows, expected = [], set()
    for first in range(0, 600, 3):
        passage = words(rng, rng.randint(51, 140))
        for doc_id in range(first, first + (30 if first == 300 else 3)):
            before, after = words(rng, rng.choice([0, 3, 60])), words(rng, rng.choice([0, 3, 60]))
            rows.append((doc_id if first != 300 else 1000 + doc_id, " ".join(before + passage + after)))
            expected.add((rows[-1][0], len(before), len(before) + len(passage), rows[-1][0] not in (first, 1300)))
    found = find_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(row.doc_id, row.first_word, row.end_word, row.removable) for row in found.collect()} == expected


def test_odd_rows(spark):
    rng = random.Random(7)
    passage, other = (" ".join(words(rng, 70)) for _ in range(2))
    schema = "doc_id long, text string, start string, block int, starts int"
    rows = [(1, f"so {passage}"), (1, f"so {passage}"), (2, f"{passage} {passage}"), (2, other), (None, passage), (3, None), (4, ""), (5, other)]
    docs = spark.createDataFrame([(*row, "clash", 0, 0) for row in rows], schema)
    found = find_shared_blocks(docs)
    got = {(row.doc_id, row.first_word, row.end_word, row.removable) for row in found.collect()}
    assert got == {(1, 1, 71, False), (2, 0, 70, True), (2, 70, 140, True), (5, 0, 70, True)}
    assert find_shared_blocks(docs.where("false")).count() == 0


def test_long_passages_make_no_more_links(spark):
    rng = random.Random(8)
    passages = [words(rng, 1500) for _ in range(20)]
    rows = [(20 * copy + k, " ".join(words(rng, 40) + passage)) for copy in range(3) for k, passage in enumerate(passages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert passage_links(shared_passages(docs)).count() <= 2 * len(rows)
    assert len({row.cluster for row in find_shared_blocks(docs).collect()}) == len(passages)
