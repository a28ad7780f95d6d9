r"""Scan documents for licences with ordered signature rules.

One pass over the lower-cased text finds the keywords; only rules whose keyword occurs are tried. Where
matches overlap, one that lies inside a match of the same or a higher priority is dropped, so that
"Apache License, Version 2.0" doesn't also report an Apache licence of unknown version.

Words are runs of letters, digits and characters beyond ASCII. Three phrases are always reported with
their own labels, wherever their words follow each other. A null or empty text has no words and no
labels. Repeated rows are scanned each.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bluelamp.llm.batches import map_texts
from bluelamp.llm.license_rules import GROUPS

#: Phrases that are reported wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_NO_WORD = r"\x00-\x2f\x3a-\x60\x7b-\x7f"
_PHRASE_PATTERNS = [
    (label, re.compile(f"(?<![^{_NO_WORD}])" + f"[{_NO_WORD}]+".join(phrase.split()) + f"(?![^{_NO_WORD}])"))
    for phrase, label in PHRASES.items()
]
_IS_WORD = np.array([re.match(f"[^{_NO_WORD}]", chr(code)) is not None for code in range(256)])


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    priority: int
    score: float


class Match(NamedTuple):
    start: int
    end: int
    rule: Rule


_GAP = re.compile(r"[-\s]+")
#: The end of a pattern that ends with a version number.
_VERSION = re.compile(r"[0-9](?:\)\??)?$")
#: UTF-8 of spaces that no line is broken at. In rules they are gaps, in the words of phrases characters.
_FIXED_SPACES = (b"\xc2\xa0", b"\xe2\x80\xaf")


def compiled(pattern: str) -> re.Pattern:
    """A rule's pattern with its gaps spelled out: ``" ?"`` is an optional one, ``[- ]`` one with or without hyphens.

    No further digit may follow a version number, so that years aren't taken for one.
    """
    pattern = pattern.replace("{v}", r"(?:version |v\.? ?)?") + (r"(?!\.?[0-9])" if _VERSION.search(pattern) else "")
    return re.compile(pattern.replace(" ?", r"\s*").replace("[- ]", r"[-\s]+").replace(" ", r"\s+"))


@lru_cache
def load_rules() -> ahocorasick.Automaton:
    """The keywords, each with its rules; white space and hyphens in them are one space."""
    rules: dict[str, list[Rule]] = {}
    for priority, (lines, score) in enumerate(reversed(GROUPS)):
        for line in lines.strip().splitlines():
            keyword, label, pattern = line.split(" | ", 2)
            rules.setdefault(_GAP.sub(" ", keyword), []).append(Rule(label, compiled(pattern), priority, score))
    keywords = ahocorasick.Automaton()
    for keyword, own in rules.items():
        keywords.add_word(keyword, own)
    keywords.make_automaton()
    return keywords


def possible_rules(plain: str) -> list[Rule]:
    """The rules whose keyword occurs in a lower-cased text, with any white space or hyphens between its words."""
    found = {id(own): own for _, own in load_rules().iter(_GAP.sub(" ", plain))}
    return [rule for own in found.values() for rule in own]


def outermost(matches: list[Match]) -> list[Match]:
    """``matches`` without those that lie inside one of the same or a higher priority."""
    kept, reach = [], [-1] * len(GROUPS)
    for match in sorted(matches, key=lambda m: (m.start, -m.end, -m.rule.priority)):
        if max(reach[match.rule.priority :]) < match.end:
            kept.append(match)
        reach[match.rule.priority] = max(reach[match.rule.priority], match.end)
    return kept


def scan(text: str | None) -> dict:
    """Words, phrases and labels of one text."""
    # One character per byte: only A-Z change, and characters beyond ASCII count as word characters.
    raw = (text or "").encode().lower()
    plain = raw.decode("latin-1")
    is_word = _IS_WORD[np.frombuffer(raw, np.uint8)]
    starts = np.flatnonzero(is_word & ~np.concatenate([[False], is_word[:-1]])) if len(raw) else np.empty(0, int)
    spaced = reduce(lambda text, space: text.replace(space, b" " * len(space)), _FIXED_SPACES, raw).decode("latin-1")
    matches = outermost([Match(*m.span(), rule) for rule in possible_rules(spaced) for m in rule.pattern.finditer(spaced)])
    base = [(m.start(), label) for label, pattern in _PHRASE_PATTERNS if "license" in plain for m in pattern.finditer(plain)]
    words = np.searchsorted(starts, [at for at, _ in base])
    base_labels = {label for _, label in base}
    return {
        "n_words": len(starts),
        "n_base": len(base),
        "first_word": int(words.min()) if base else None,
        "last_word": int(words.max()) if base else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {m.rule.label for m in matches})),
        "score": max([0.0, *(m.rule.score for m in matches), *(0.7 for _ in base[:1])]),
    }


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: words, phrase places, labels and the best match's score."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan(text) for text in batch.column("text").to_pylist()]
        rows = [{"doc_id": doc_id, **row} for doc_id, row in zip(batch.column("doc_id").to_pylist(), found, strict=True)]
        return pa.RecordBatch.from_pylist(rows, SCHEMA)

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    return map_texts(docs.select("doc_id", "text"), "text", run, schema)
