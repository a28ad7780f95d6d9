"""Repeated paragraphs against all pairs, on texts made up for the test."""

from __future__ import annotations

import random

from bluelamp.llm import passages
from bluelamp.llm.paragraphs import find_repeated_paragraphs


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count)]


def similarity(a: list[str], b: list[str]) -> float:
    first, second = ({tuple(own[k : k + 5]) for k in range(len(own) - 4)} for own in (a, b))
    return len(first & second) / len(first | second)


def test_changed_paragraphs_are_found_to_their_last_word(spark):
    rng = random.Random(4)
    rows, pairs = [], []
    for k in range(0, 600, 2):
        first = words(rng, rng.randint(52, 130))
        second = list(first)
        for place in rng.sample(range(len(first)), rng.randint(0, 3)):
            second[place] = "changed"
        before = words(rng, rng.randint(0, 60))
        rows += [(k, " ".join(first) + "\nshort end"), (k + 1, f"{' '.join(before)}\n\n{' '.join(second)}")]
        pairs.append((k, len(first), len(before), similarity(first, second)))
    found = {row.doc_id: row for row in find_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    similar = [pair for pair in pairs if pair[3] >= 0.8]
    assert len(similar) > 150
    assert sum(k in found for k, *_ in similar) >= 0.95 * len(similar)
    assert {doc_id - doc_id % 2 for doc_id in found} <= {pair[0] for pair in similar}
    for k, length, before, _ in similar:
        if k in found:
            assert (found[k].first_word, found[k].end_word, found[k].removable) == (0, length, False)
            assert (found[k + 1].first_word, found[k + 1].end_word, found[k + 1].removable) == (before, before + length, True)
            assert found[k].cluster == found[k + 1].cluster


def test_no_similar_pair_is_left_out(spark):
    rng = random.Random(9)
    groups = []
    for _ in range(700):
        first = words(rng, 60)
        second = list(first)
        second[rng.randrange(10, 50)] = "changed"
        second[-1] = "end"
        groups.append([first, second])
    base, other = words(rng, 120), words(rng, 120)
    # Neighbours in this chain are similar, its ends aren't.
    groups.append([other[: 8 * k] + base[8 * k :] for k in range(12)])
    assert all(similarity(a, b) >= 0.8 for group in groups for a, b in zip(group, group[1:]))
    rows = [(1000 * k + j, " ".join(text)) for k, group in enumerate(groups) for j, text in enumerate(group)]
    found = find_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.doc_id for row in found) == [doc_id for doc_id, _ in rows]
    assert len({(row.doc_id // 1000, row.cluster) for row in found}) == len({row.cluster for row in found}) == len(groups)


def test_odd_rows(spark):
    rng = random.Random(5)
    text = " ".join(words(rng, 70))
    schema = "doc_id long, text string, cluster string, bands int"
    rows = [(1, text), (1, text), (2, f"{text}\n{text}"), (None, text), (3, None), (4, ""), (5, " ".join(words(rng, 70)))]
    docs = spark.createDataFrame([(*row, "clash", 0) for row in rows], schema)
    found = sorted((row.doc_id, row.first_word, row.end_word, row.removable) for row in find_repeated_paragraphs(docs).collect())
    assert found == [(1, 0, 70, False), (1, 0, 70, False), (2, 0, 70, True), (2, 70, 140, True)]
    assert {row.doc_id for row in passages.find_repeated_passages(docs).collect()} == {1, 2}
    assert passages.find_repeated_passages(docs.where("doc_id = 1")).count() == 0
    assert find_repeated_paragraphs(docs.where("false")).count() == 0
