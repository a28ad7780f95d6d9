"""Each corpus operator against a plain version, on small texts made up for the test.

The texts include nulls, empty ones, ties, repeated rows and an extra column with a clashing name.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
import sentencepiece

from bluelamp.llm import (
    decontamination,
    license_scan,
    page_samples,
    page_text,
    passages,
    personal_data,
    piece_encoding,
    quality_rules,
    set_join,
    sharding,
    token_counts,
)
from bluelamp.llm.license_rules import GROUPS
from bluelamp.llm.page_blocks import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base, passage = words(rng, 300), words(rng, 60)
    near = [*base[:150], "changed", *base[151:]]
    return [
        None,
        "",
        " \t\n",
        "one two",
        " ".join(base),
        " ".join(near),
        " ".join(base).upper(),
        " ".join(words(rng, 80) + passage + words(rng, 40)),
        " ".join(words(rng, 30) + passage + words(rng, 90)),
        " ".join(words(rng, 5000)),
        "same line here\n" * 40,
        "mail a@b.example now, card 4111 1111 1111 1111, at 10.0.0.1 or 300.1.1.1, +1 (269) 555-3296",
        "Under the MIT-License. Also the Apache License, Version 2.0 and GNU general public license",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "en", "made-up", 0, "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_ledger_counts_repeated_windows(docs, texts, none):
    rows = quality_rules.apply_policy(quality_rules.quality_ledger(docs)).where("n_words >= 0").collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[row.document.doc_id] or "")
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {k + i for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for i in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(own), len(repeated))
        assert row.base_failed == (len(own) < 50 or 2 * len(repeated) > len(own))
    alone = quality_rules.ablation(quality_rules.quality_ledger(docs)).collect()
    assert {r.rule for r in alone} == set(quality_rules.POLICIES["web-1"])
    assert quality_rules.quality_ledger(none).count() == 0


def test_personal_data_spans_and_mask(docs, texts, none):
    found = {r.doc_id: r for r in personal_data.personal_data_digest(personal_data.find_personal_data(docs)).collect()}
    row = found[11]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    spans = [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in row.spans.split(","))]
    assert [texts[11][a:b] for _, a, b in spans] == ["a@b.example", "4111 1111 1111 1111", "10.0.0.1", "+1 (269) 555-3296"]
    assert found[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[11] == "mail <email> now, card <card>, at <ip> or 300.1.1.1, <phone>"
    assert masked[0] is None and masked[4] == texts[4]
    assert personal_data.mask_personal_data(none).count() == 0


def test_licenses(docs, none):
    row = license_scan.scan_licenses(docs).where("doc_id = 12").first()
    assert (row.n_base, row.first_word, row.base_labels) == (3, 2, "apache,gpl,mit")
    assert {"apache-2.0", "mit", "gpl"} <= set(row.labels.split(","))
    assert license_scan.scan_licenses(none).count() == 0
    rules = [own for _, own in license_scan.load_rules().items()]
    assert sum(map(len, rules)) >= 200


def test_account_numbers_before_capital_words(spark):
    # Published example numbers, in sentences made up for the test.
    numbers = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "AT611904300234573201", "NO93 8601 1117 947"]
    rows = [(k, f"Pay {number} {word} now") for k, number in enumerate(numbers) for word in ("BIC", "EUR", "BANK", "or")]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in masked) == sorted(f"Pay <iban> {word} now" for _ in numbers for word in ("BIC", "EUR", "BANK", "or"))


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Apache License v2.0", "apache-2.0"),
        ("GPLv3", "gpl-3.0"),
        ("GPL-3.0", "gpl-3.0"),
        ("GPL v3", "gpl-3.0"),
        ("LGPLv2.1", "lgpl-2.1"),
        ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa-4.0"),
        ("OpenRAIL", "openrail"),
    ],
)
def test_short_licence_names(text, label):
    assert label in license_scan.scan(f"Under {text}.")["labels"].split(",")


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("GNU General Public License 1991", "gpl"),
        ("Apache License, 2019 edition", "apache"),
        ("Apache License 2.", "apache,apache-2.0"),
        ("Apache\u00a0License,\u202fVersion\u00a02.0", "apache-2.0"),
        ("under the MIT\u00a0License", "mit"),
    ],
)
def test_years_and_fixed_spaces_in_licence_names(text, labels):
    assert license_scan.scan(text)["labels"] == labels


def licence_rules() -> list[list[str]]:
    """Keyword, label and pattern of every rule."""
    return [line.split(" | ", 2) for lines, _ in GROUPS for line in lines.strip().splitlines()]


def example(pattern: str, rng: random.Random) -> str:
    """A text that a rule describes, with its optional parts and alternatives chosen at random."""

    def spell(items) -> str:
        return "".join(one(str(kind), value) for kind, value in items)

    def one(kind: str, value) -> str:
        if kind == "LITERAL":
            return chr(value)
        if kind == "IN":
            kind, value = rng.choice(value)
            return "a" if str(kind) == "CATEGORY" else chr(value[0] if str(kind) == "RANGE" else value)
        if kind == "BRANCH":
            return spell(rng.choice(value[1]))
        if kind == "MAX_REPEAT":
            return "".join(spell(value[2]) for _ in range(rng.randint(value[0], min(value[1], value[0] + 1))))
        return spell(value[-1]) if kind == "SUBPATTERN" else ""

    return spell(re._parser.parse(pattern.replace("{v}", r"(?:version |v\.? ?)?")))


def test_every_licence_rule_matches_its_examples():
    rng = random.Random(3)
    for _, _, pattern in licence_rules():
        for text in [example(pattern, rng) for _ in range(20)]:
            assert license_scan.compiled(pattern).search(text), (pattern, text)


def test_every_licence_rule_is_tried_on_its_examples():
    rng = random.Random(4)
    for _, label, pattern in licence_rules():
        for text in [example(pattern, rng).replace(" ", rng.choice([" ", "\n", "  "])) for _ in range(20)]:
            found = [rule for rule in license_scan.possible_rules(text) if rule.pattern == license_scan.compiled(pattern)]
            assert label in {rule.label for rule in found} and found[0].pattern.search(text), (pattern, text)


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("GNU General\nPublic License", "gpl"),
        ("Permission is hereby granted, free of\ncharge, to any person obtaining a copy", "mit"),
        ("The Software shall be used for Good, not Evil.", "json"),
        ("Q Public License", "qpl-1.0"),
        ("CC-BY-3.0", "cc-by-3.0"),
        ("CC-BY-NC-ND-4.0", "cc-by-nc-nd-4.0"),
        ("CC-BY-SA", "cc-by-sa"),
    ],
)
def test_licence_keywords_across_gaps(text, label):
    assert label in license_scan.scan(text)["labels"].split(",")


def test_piece_ids_equal_the_model_and_decode(docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    giant = "  ".join(words(random.Random(1), 30_000)) + "\n x"
    assert len(piece_encoding.parts(giant)) > 1
    assert piece_encoding.encode([giant], path)[0].tolist() == model.encode(giant)
    encoded = piece_encoding.encode_documents(docs, path)
    assert all(r.ids == model.encode(texts[r.doc_id] or "") and r.decodes_exactly for r in encoded.collect())
    back = {r.doc_id: r.text for r in piece_encoding.decode_documents(encoded, path).collect()}
    assert back == {k: text or "" for k, text in enumerate(texts)}
    assert piece_encoding.encode_documents(none, path).count() == 0


def test_context_limits(spark):
    lengths = [0, 0, 3, 5, 5, 2000, 2001]
    rows = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id long, n_tokens long")
    for row in token_counts.context_limits(token_counts.length_histogram(rows)).collect():
        limit = row.context_limit
        assert row.docs_within == sum(n <= limit for n in lengths)
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths)


def test_similar_documents_form_components(docs, texts, none):
    found = {r.doc_id: r for r in set_join.join_similar(docs).collect()}
    assert {k: found[k].component_id for k in (4, 5, 6)} == {4: 4, 5: 4, 6: 4}
    assert all(found[k].component_id == k for k in found if k not in (4, 5, 6))
    assert [found[k].n_shingles for k in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert set_join.join_similar(none).count() == 0


def test_one_row_of_each_text_is_kept(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(words(rng, 100)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (None, f"{d} more"), (3, e), (None, e), (4, ""), (None, None)]
    kept = [tuple(r) for r in set_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(kept) == 7
    assert {text.removesuffix(" more") for _, text in kept if text} == {a, b, c, d, e}
    assert {(1, a), (2, b), (None, c), (3, e), (4, ""), (None, None)} < set(kept)


def test_similar_sets_agree_with_all_pairs():
    import numpy as np

    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(40, 60), replace=False), rng.integers(0, 1 << 60, rng.integers(0, 9), dtype=np.uint64)])) for _ in range(120)]
    group = list(range(len(sets)))

    def root(k):
        return k if group[k] == k else root(group[k])

    plain = [(a, b) for a in range(120) for b in range(a) if 180 * len(np.intersect1d(sets[a], sets[b])) >= 80 * (len(sets[a]) + len(sets[b]))]
    for a, b in plain:
        group[root(a)] = root(b)
    expected = {frozenset(k for k in range(120) if root(k) == r) for r in {root(k) for k in range(120)}}
    group = list(range(len(sets)))
    from bluelamp.llm.prefix_tree import similar_sets

    for a, b in similar_sets(sets):
        group[root(a)] = root(b)
    assert {frozenset(k for k in range(120) if root(k) == r) for r in {root(k) for k in range(120)}} == expected


def test_passages_inside_other_text_are_found(docs, none):
    found = passages.find_repeated_passages(docs)
    assert {7, 8} <= {r.doc_id for r in found.collect()} <= {4, 5, 6, 7, 8}
    assert {r.doc_id for r in found.where("removable").collect()} >= {8}
    assert passages.find_repeated_passages(none).count() == 0


def test_benchmark_questions_with_other_values(spark, none):
    question = "a train leaves the old station at 12 and drives 80 km to meet Anna before 12 while the others wait"
    other = question.replace("12", "9").replace("80", "35").replace("Anna", "Bertram")
    broken = question.replace("at 12", "at 9").replace("before 12", "before 7")
    rows = [(1, f"so {question} indeed"), (2, other), (3, broken), (4, "nothing of the kind is said here at all, not even once"), (5, None)]
    found = decontamination.find_contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, question)], "item_id long, text string")
    )
    assert {r.doc_id: r.item_ids for r in found.collect()} == {1: [7], 2: [7]}


def test_shards_are_even_and_gapless(docs, texts, none):
    rows = sharding.assign_shards(docs, shards=3).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        raw = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(none).count() == 0


def test_main_text_of_held_out_pages():
    model = page_text.default_model()
    pages = page_samples.labelled_pages(200, seed=99)
    right = sum(a == b for page, labels in pages for a, b in zip(page_text.best_labels(blocks(page), model), labels, strict=True))
    assert right >= 0.99 * sum(len(labels) for _, labels in pages)
    page = '<nav><a href="/">Home</a></nav><article><h1>A  &amp;\n B</h1><p>Text<br>goes on.<p>More</article><footer>&copy; x'
    assert page_text.main_text(page, model) == "A & B\n\nText goes on.\n\nMore"
    assert page_text.main_text(None, model) == ""


@pytest.mark.parametrize(
    "start",
    [
        '<body style="overflow-x: hidden">',
        '<article style="overflow: hidden">',
        '<div class="row hidden-xs">',
        '<div title="The hidden valley">',
        "<head><title>Name</title><meta charset=utf-8><body>",
        "<head><title>Name</title><div>",
    ],
)
def test_shown_text_is_kept(start):
    assert [block.text for block in blocks(f"<html>{start}<p>Shown text.</p>")] == ["Shown text."]


@pytest.mark.parametrize("attributes", ["hidden", 'class="a" hidden=""', "style='color: red; DISPLAY : none'", "style=display:none"])
def test_hidden_text_is_left_out(attributes):
    assert [block.text for block in blocks(f"<div {attributes}><p>Unseen.</p></div><p>Shown.</p>")] == ["Shown."]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>", ["So x=2 holds."]),
        ("<p>Before.</p><button>Menu<p>After.</p><p>End.</p>", ["Before.", "After.", "End."]),
        ("<button>One<div>Shown.</div><button>Two</button>More.", ["Shown.", "More."]),
        ("<button><div>Unseen</div></button><p>Shown.</p>", ["Shown."]),
        ("<select><option>a<option>b<p>Shown.", ["Shown."]),
    ],
)
def test_formulas_and_text_after_open_elements_are_kept(page, texts):
    assert [block.text for block in blocks(page)] == texts


def test_stray_end_tags_take_no_time():
    start = time.perf_counter()
    assert [block.text for block in blocks("<div>" * 2000 + "</section>" * 20_000 + "Shown.")] == ["Shown."]
    assert time.perf_counter() - start < 1
