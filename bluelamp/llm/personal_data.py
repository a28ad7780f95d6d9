r"""Find and mask personal data: patterns propose, checksums confirm, nearby words adjust the score.

``find_personal_data`` adds the array ``personal_data`` with one entry per confirmed span: start and
end in characters (end exclusive), kind, and a score between 0 and 1. A match that fails its kind's
check is dropped and its text is not tried again at a later start. Card numbers must pass Luhn, bank
account numbers mod 97; weak kinds (nine-digit identity numbers, telephone numbers without a country
code) need a telling word just before or after them. ``mask_personal_data`` replaces each span by its
kind in angle brackets.

A null or empty text has no spans, and its text stays as it is. Repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.llm.tables import whole_text


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""
    reverse = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(
        reverse,
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _mod_97(value: Column) -> Column:
    """Whether an international bank account number has valid check digits (letters count from 10)."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(
        F.filter(moved, lambda c: c != ""),
        F.lit(0),
        lambda total, c: F.when(c.rlike("[0-9]"), (total * 10 + F.ascii(c) - 48) % 97).otherwise(
            (total * 100 + F.ascii(c) - 55) % 97
        ),
    )
    return rest == 1


#: Countries by the length of their international bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are, so that a capital word after one isn't taken in.

    What doesn't fit its country's length, or has an unlisted country, is taken as far as it goes.
    """

    def groups(length: int) -> str:
        full, rest = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{full}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{groups(length)}" for length, codes in ACCOUNT_LENGTHS.items()]
    other = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:(?:{'|'.join(known)})\b|{other}\b)"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern without which a text cannot hold the kind. ``score`` is what a match
    that passes ``check`` is worth; one of ``words`` nearby adds 0.3.
    """

    name: str
    hint: str
    pattern: str
    score: float
    words: str
    check: Callable[[Column], Column] | None = None


#: Spans below this score are dropped.
LEAST_SCORE = 0.5

# Runs are matched possessively and start only where a run can start, so that a very long run is
# neither scanned again from each of its characters nor kept on a stack.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        "mail|contact|write|reply",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        "ip|address|host|server|login",
        lambda v: v.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    ),
    Kind(
        "card",
        r"[0-9][ -]?[0-9]",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        0.7,
        "card|visa|master|credit|debit|pay|cvv",
        _luhn,
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        "phone|call|tel|fax|mobile|cell",
        lambda v: F.length(_digits(v)).between(9, 15),
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _account_pattern(),
        0.7,
        "iban|account|bank|transfer",
        _mod_97,
    ),
    Kind(
        "identity",
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        "ssn|social|security|identity|taxpayer",
    ),
    Kind(
        "local_phone",
        "[0-9][ -][0-9]{3}[ -][0-9]|[0-9][)]",
        r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9-])",
        0.3,
        "phone|call|tel|fax|mobile|cell",
    ),
)

#: The kinds whose spans every result reports in its own columns.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, all earlier ones merged, starting from 0.

    Blocks of 64 values are merged first, so that long lists don't need a pass over all earlier values
    for each value.
    """
    size = 64

    def merged(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), merge)

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / size).cast("int")),
        lambda b: merged(F.slice(values, b * size + 1, F.lit(size))),
    )
    return _let(
        blocks,
        lambda totals: F.transform(
            values,
            lambda _, k: merge(
                merged(F.slice(totals, F.lit(1), F.floor(k / size).cast("int"))),
                merged(F.slice(values, k - k % size + 1, k % size)),
            ),
        ),
    )


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind, from the matches and the pieces of text between them."""
    near = rf"(?i)\b(?:{kind.words})"

    def confirmed(found: Column) -> Column:
        pieces, values = found["pieces"], found["values"]
        lengths = F.transform(values, lambda v, k: F.length(F.get(pieces, k)) + F.length(v))

        def span(before: Column, k: Column) -> Column:
            value, start = F.get(values, k), before + F.length(F.get(pieces, k))
            words = F.concat(F.right(F.get(pieces, k), F.lit(40)), F.lit(" "), F.left(F.get(pieces, k + 1), F.lit(20)))
            valid = kind.check(value) if kind.check else F.lit(True)
            score = F.when(valid, F.lit(kind.score) + F.when(words.rlike(near), 0.3).otherwise(0.0)).otherwise(0.0)
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                (start + F.length(value)).alias("end"),
                F.lit(kind.name).alias("kind"),
                score.alias("score"),
            )

        spans = _let(lengths, lambda n: F.transform(_running(n, lambda a, b: a + b), span))
        return F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)

    found = F.struct(
        F.split(text, kind.pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("values")
    )
    return F.when(text.rlike(kind.hint) & text.rlike(kind.pattern), _let(found, confirmed)).otherwise(F.array().cast(_SPAN))


def _all_spans(text: Column) -> Column:
    found = F.concat(*(_spans(text, kind, rank) for rank, kind in enumerate(KINDS)))
    return F.when(text.rlike("[0-9@]"), F.sort_array(found)).otherwise(F.array().cast(_SPAN))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``personal_data``, ordered by start and then by kind."""
    return docs.withColumn("personal_data", _all_spans(whole_text(docs)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``<email>``.

    Where spans overlap, the text of all of them goes and the first one's kind stands for them.
    """
    text = docs["text"]

    def masked(spans: Column, reached: Column) -> Column:
        def piece(span: Column, k: Column) -> Column:
            done = F.get(reached, k)
            return F.when(
                (span["start"] >= done) | (k == 0),
                F.concat(F.substring(text, done + 1, span["start"] - done), F.lit("<"), span["kind"], F.lit(">")),
            ).otherwise("")

        rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    def clean(spans: Column) -> Column:
        reached = _let(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, lambda a, b: F.greatest(a, b)))
        return F.when(F.size(spans) > 0, _let(reached, lambda so_far: masked(spans, so_far))).otherwise(text)

    return docs.withColumn("text", _let(_all_spans(whole_text(docs)), clean))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a hash of these spans, and all spans as text."""
    spans = F.col("personal_data")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
