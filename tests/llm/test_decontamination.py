"""Benchmark questions in documents made up for the test, and the whole pipeline on a small table."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from bluelamp.llm import decontamination

QUESTION = "a train leaves the old station at 12 and drives 80 km to meet Anna before 12 while the others wait"
SHORT = "how many eggs are left"
TINY = "why not"
NUMBERS = "12 + 35 - 7 * 2 + 81 / 9 = 47"


def found(spark, texts: list[str | None], questions: list[str | None], **options) -> dict[int, list[int]]:
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, text_key string")
    items = spark.createDataFrame([(k, text, 0) for k, text in enumerate(questions)], "item_id long, text string, total int")
    return {row.doc_id: row.item_ids for row in decontamination.find_contaminated(docs, items, **options).collect()}


def test_copies_in_other_cases_and_with_other_values(spark):
    texts = [
        f"so {QUESTION} indeed",
        QUESTION.lower(),
        f"He Asked: {QUESTION.title()}? Nobody Knew.",
        QUESTION.upper(),
        QUESTION.replace("12", "9").replace("80 km", "3.5 miles").replace("Anna", "Mary Ann"),
        QUESTION.replace("station", "harbour"),
        QUESTION.replace("drives", "then quickly drives"),
        QUESTION.replace("at 12", "at 9").replace("before 12", "before 7"),
        "nothing of the kind is said here at all, not even once, and the others wait for a train at 12",
        None,
        "",
    ]
    assert found(spark, texts, [QUESTION]) == dict.fromkeys(range(7), [0])


def test_questions_of_any_length(spark):
    around = "some words that belong to no question {} and some more of them"
    texts = [around.format(SHORT.title()), TINY.upper(), around.format(TINY), around.format(NUMBERS), around.format("3 + 4 - 9 * 2"), "...", None]
    assert found(spark, texts, [QUESTION, SHORT, TINY, NUMBERS, None, "", "?"]) == {0: [1], 1: [2], 3: [3]}


def test_equal_templates_are_reported_together(spark):
    questions = [QUESTION, QUESTION.replace("80", "95"), QUESTION, QUESTION.replace("before 12", "before 13")]
    assert found(spark, [QUESTION.replace("12", "4")], questions) == {0: [0, 1, 2, 3]}
    assert found(spark, [QUESTION.replace("before 12", "before 5")], questions) == {0: [3]}


def test_rows_are_told_apart_by_text(spark):
    clean = "this text has nothing to do with any question and must stay where it is"
    rows = [(None, QUESTION), (None, clean), (1, QUESTION), (1, clean), (2, clean), (2, clean), (3, QUESTION), (3, QUESTION), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(None, QUESTION)], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, items).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted((row for row in rows if row[1] != QUESTION), key=repr)
    assert decontamination.find_contaminated(docs, items).count() == 4
    assert decontamination.remove_contaminated(docs, items.where("false")).count() == len(rows)
    assert decontamination.find_contaminated(docs.where("false"), items).count() == 0


def test_every_stage_of_the_pipeline_takes_effect(spark, scratch):
    rng = random.Random(12)

    def text(count: int = 80) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count)) + "."

    good = [text() for _ in range(6)]
    rows = [
        *((k, own) for k, own in enumerate(good)),
        (None, good[0]),
        (2, good[2]),
        (2, text()),
        (None, text()),
        (20, "too short"),
        (21, None),
        (22, " ".join(f"{word}$$$" for word in text().split())),
        (23, f"{text(40)} {QUESTION.lower()} {text(40)}"),
        (None, f"{text(40)} {QUESTION} {text(40)}"),
        (24, f"{text()} Write to someone@mail.example today."),
    ]
    documents = [(doc_id, own, "en", "made-up", len(own or "")) for doc_id, own in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    kept = Counter(row.doc_id for row in encoded.collect())
    # The first text stands under id 0 and under none, and either row may be the one that stays.
    assert kept in (Counter([0, 1, 2, 3, 4, 5, 2, None, 24]), Counter([None, 1, 2, 3, 4, 5, 2, None, 24]))
    assert all(row.decodes_exactly for row in encoded.collect())
