"""Boosted trees against a plain walk, and the quality model on held-out documents made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np

from bluelamp.llm import boosted_trees, quality_model

SCHEMA = "doc_id long, text string, quality int, score string"


def test_flat_trees_equal_a_plain_walk():
    rng = np.random.default_rng(4)
    values = rng.normal(size=(500, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 2] > 0)).astype(float)
    model = boosted_trees.fit(values, labels, trees=40)

    def walk(row: np.ndarray) -> float:
        total = model.start
        for features, limits, leaves in zip(model.features, model.limits, model.leaves, strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > limits[node] else 1)
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.score(values), [walk(row) for row in values])
    fresh = rng.normal(size=(500, 4))
    assert np.mean((model.score(fresh) > 0.5) == ((fresh[:, 0] > 0.3) ^ (fresh[:, 2] > 0))) > 0.95


def test_statistics_of_repeated_words():
    found = quality_model.statistics(["", "a b a b a b", "x x x X", "Ab, cd!\n"])
    assert found.shape[0] == 4 and np.isfinite(found).all()
    assert found[1:3, -3:].tolist() == [[2 / 6, 2 / 4, 0], [1 / 4, 1 / 2, 3 / 4]]


def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(f"{word}$$$" for word in words), " ".join(words[:1] * 30), " ".join(words).upper()])


def test_held_out_documents_are_scored_right(spark):
    rng = random.Random(6)
    quality = {k: int(rng.random() < 0.7) for k in range(900)}
    rows = [(k, made_up(rng, bool(good)), 0, "clash") for k, good in quality.items()]
    rows += [(None, None, 0, None), (900, "", 0, None), rows[5], rows[5]]
    labels = spark.createDataFrame([*quality.items(), (None, 1), (1, None)], "doc_id long, quality int")
    found = quality_model.score_quality(spark.createDataFrame(rows, SCHEMA).repartition(4), labels).collect()
    assert len(found) == len(rows)
    assert all(row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in found)
    unseen = [row for row in found if row.held_out and row.doc_id in quality]
    assert sum(row.predicted == quality[row.doc_id] for row in unseen) >= 0.97 * len(unseen)
    assert len({row.score for row in found if row.doc_id == 5}) == 1
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in found)


def test_held_out_labels_change_nothing(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(k, made_up(rng, k % 2 == 0)) for k in range(200)], "doc_id long, text string")
    labels = [(k, int(k % 2 == 0)) for k in range(200)]
    flipped = [(k, 1 - q if zlib.crc32(str(k).encode()) % 4 == 2 else q) for k, q in labels]
    scores = [
        sorted(map(tuple, quality_model.score_quality(docs, spark.createDataFrame(own, "doc_id long, quality int")).collect()))
        for own in (labels, flipped)
    ]
    assert scores[0] == scores[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [row.score for row in quality_model.score_quality(docs, none).collect()] == [0.5, 0.5]
    assert quality_model.score_quality(docs.where("false"), none).count() == 0
