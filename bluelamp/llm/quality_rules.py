"""Quality rules as a ledger: each rule is evaluated once, policies are applied to the stored bits.

``quality_ledger`` measures every document and stores one failure bit per rule. A policy is a set of
rules with a version name; ``apply_policy`` decides from the stored bits, and ``ablation`` tells from
one aggregation how many documents each rule of a policy removes, and removes alone.

Null and empty texts have no words and fail ``few_words``. Repeated rows keep one ledger row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.llm.tables import WHITE_SPACE, whole_text

#: Rule name to the condition under which a document fails it. The position is the bit number, so
#: new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "very_long": "n_words > 100000",
}

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "minimal-1": ("few_words", "repeated_phrases"),
    "web-1": (
        "few_words",
        "repeated_phrases",
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
    ),
}


MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(name) for name in rules)


def measure(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, with the measurements that the rules read.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the words
    that lie in a three-word window found more than once in the text: windows are hashed, the window's
    position is packed into the low bits of its hash, and one sort brings equal windows together.
    """
    rows = docs.select(F.struct("*").alias("document"), whole_text(docs).alias("text"))
    spaces, text = f"[{WHITE_SPACE}]+", F.col("text")
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    measured = (
        rows.withColumn("_words", F.when(trimmed != "", F.split(trimmed, spaces)).otherwise(F.array().cast("array<string>")))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
                "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_bits": F.length(F.bin(F.size("_words"))),
            }
        )
        .withColumn(
            "_windows",
            F.expr(
                """sort_array(if(n_words < 3, array(), transform(sequence(0, cast(n_words AS int) - 3),
                   i -> shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) + i)))"""
            ),
        )
        .withColumn(
            "_starts",
            F.expr(
                """sort_array(transform(
                     filter(_windows, (w, k) ->
                       shiftright(w, _bits) = shiftright(get(_windows, k - 1), _bits)
                       OR shiftright(w, _bits) = shiftright(get(_windows, k + 1), _bits)),
                     w -> w & (shiftleft(1L, _bits) - 1)))"""
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(
                """aggregate(transform(_starts, (s, k) -> least(3L, coalesce(get(_starts, k + 1) - s, 3L))),
                             0L, (total, covered) -> total + covered)"""
            ),
        )
    )
    # A generator's output, so that filters on measurements aren't moved below the steps above, which
    # would compute the words again for every window.
    held = F.inline(F.array(F.struct(*MEASUREMENTS)))
    return measured.select("document", held)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``document``, its measurements and ``failed_rules``, one bit per rule of ``RULES``."""
    bits = [
        F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, condition in enumerate(RULES.values())
    ]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed_rules", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def apply_policy(ledger: DataFrame, policy: str = "web-1") -> DataFrame:
    """The ledger with the base verdict and the policy's decision in ``kept``."""
    return ledger.withColumns({"base_failed": ~passes("minimal-1"), "kept": passes("minimal-1") & passes(policy)})


def ablation(ledger: DataFrame, policy: str = "web-1") -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule rejects.

    All counts come from one aggregation over the stored bits.
    """
    mask = F.lit(rule_mask(POLICIES[policy])).cast("long")
    held = F.col("failed_rules").bitwiseAND(mask)
    counts = ledger.agg(
        F.array(
            *(
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.count_if(held.bitwiseAND(F.lit(rule_mask((rule,))).cast("long")) != 0).alias("n_failed"),
                    F.count_if(held == rule_mask((rule,))).alias("n_failed_alone"),
                )
                for rule in POLICIES[policy]
            )
        ).alias("rules")
    )
    return counts.select(F.inline("rules"))
