"""The prefix tree of conversations against a plain version, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from bluelamp.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def plain_version(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def below(node: tuple) -> tuple[int, int]:
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(child) for child in children[node]]
        return sum(leaves for leaves, _ in parts) or 1, saved + sum(own for _, own in parts)

    rows = []
    for node, own in list(members.items()):
        ends = sorted(conv_id for conv_id in own if len(conversations[conv_id]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), *below(node), digest))
    return rows


def made_up_conversations(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    start = [("system", "héllo"), ("user", "")]
    made = {}
    for conv_id in range(-3, 150):
        shared = rng.choice([[], start, start[:1], start + [("user", "go on")] * 20])
        made[conv_id] = shared + [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", "🙂"])) for _ in range(rng.randint(0, 5))]
    return made | {conv_id: [("user", "copy"), ("bot", "copied")] for conv_id in range(99_990, 100_020)}


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_equals_a_plain_version(spark, limit):
    made = made_up_conversations(random.Random(limit))
    rows = [(c, 10 * k, *turn, "clash", "clash") for c, turns in made.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, limit)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_version(made), key=repr)


def test_nulls_ties_and_repeats(spark):
    rows = [(1, 0, "b", "x"), (1, None, None, None), (1, 0, "a", "x"), (1, 0, "a", "x"), (None, 0, "a", "x"), (2, 7, "", "")]
    made = {1: [("", ""), ("a", "x"), ("a", "x"), ("b", "x")], 2: [("", "")]}
    found = conversation_trie(spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_version(made), key=repr)


def test_only_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(4,), (3,), (None,)], "conv_id long")
    assert [tuple(row) for row in conversation_trie(none, ids).collect()] == plain_version({4: [], 3: []})
    assert conversation_trie(none).count() == 0
