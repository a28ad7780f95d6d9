"""Rearranged texts against a plain version and back, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from bluelamp.llm.fill_in_middle import fill_in_middle, restore

SCHEMA = "doc_id long, text string, n long, form string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    texts = [None, "", "\n", "\n\n", "one", "one\n", "a\r\nb", "héé\n\n 漢字\n🙂", "holds <P> a marker\nmore", "<S", "x\n" * 5000]
    return texts + ["".join(rng.choices("ab\n é<>PSM🙂", k=rng.randint(1, 60))) for _ in range(200)]


def plain_version(doc_id: int | None, text: str, rate: int, spm_rate: int) -> tuple:
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(own) for own in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < spm_rate:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "spm_rate"), [(100, 50), (60, 10), (0, 50)])
def test_equals_a_plain_version_and_restores(spark, rate, spm_rate):
    texts = made_up_texts()
    rows = [(k, text, 5, "clash") for k, text in enumerate(texts)] + [(None, "no\nid\nhere", 0, None), (3, texts[3], 5, "clash")]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3), rate=rate, spm_rate=spm_rate)
    expected = [plain_version(row[0], row[1] or "", rate, spm_rate) for row in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    back = [(r.doc_id, r.text) for r in restore(found).collect()]
    assert sorted(back, key=repr) == sorted(((row[0], row[1] or "") for row in rows), key=repr)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
