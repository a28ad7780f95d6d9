"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random unit borders. Its parts then follow each other as prefix, suffix, middle
(``psm``) or suffix, prefix, middle (``spm``), each after its marker. The choice depends only on the
document id and the seed, so any run repeats it. Texts that are empty, hold a marker or fall outside the
rate stay as they are (``plain``). A null text counts as empty, a null id as empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bluelamp.llm.batches import map_texts
from bluelamp.llm.tables import whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _large(text: str) -> pa.Scalar:
    """``text`` as the type that joined texts of any size have."""
    return pa.scalar(text, pa.large_string())


def _joined(units: pa.Array, owners: np.ndarray, wanted: np.ndarray, count: int) -> pa.Array:
    """Per text its ``wanted`` units as one string."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners[wanted], minlength=count))])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), units.filter(pa.array(wanted)))
    return pc.binary_join(lists, _large(""))


def rearrange(texts: pa.Array, draws: np.ndarray, rate: int, spm_rate: int) -> dict[str, pa.Array]:
    """``n`` units (lines with their line break), ``form``, part lengths and new ``text`` of every text.

    ``draws`` holds four random numbers per text: two cuts, whether to rearrange, and in which order.
    """
    texts = texts.cast(pa.large_string())
    pieces = pc.split_pattern(texts, "\n")
    owners = np.asarray(pc.list_parent_indices(pieces))
    lengths = np.asarray(pc.list_value_length(pieces))
    ordinals = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat = pc.list_flatten(pieces)
    is_last = ordinals == lengths[owners] - 1
    units = pc.binary_join_element_wise(flat, pc.if_else(pa.array(is_last), _large(""), _large("\n")), _large(""))
    n = lengths - np.bincount(owners[is_last], np.asarray(pc.equal(flat.filter(pa.array(is_last)), "")), len(texts)).astype(int)

    cuts = np.sort(draws[:, :2] % (n + 1)[:, None].astype(np.uint64), axis=1).astype(int)
    first, second = cuts[owners, 0], cuts[owners, 1]
    roles = (ordinals < first, (first <= ordinals) & (ordinals < second), second <= ordinals)
    prefix, middle, suffix = (_joined(units, owners, role, len(texts)) for role in roles)

    marked = pc.or_(pc.or_(*(pc.match_substring(texts, mark) for mark in (PREFIX, SUFFIX))), pc.match_substring(texts, MIDDLE))
    plain = pc.or_(pc.or_(marked, pc.equal(texts, "")), pa.array(draws[:, 2] % 100 >= rate))
    spm = pa.array(draws[:, 3] % 100 < spm_rate)
    p, s, m = map(_large, (PREFIX, SUFFIX, MIDDLE))
    psm_text = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, _large(""))
    spm_text = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, _large(""))
    none = pa.scalar(None, pa.int64())
    return {
        "n": pa.array(n, pa.int64()),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "text": pc.if_else(plain, texts, pc.if_else(spm, spm_text, psm_text)).cast(pa.string()),
    }


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``text`` of every document.

    ``rate`` is the percentage of texts to rearrange, ``spm_rate`` that of these which start with the suffix.
    Lengths are code points, null for plain texts. Repeated rows give repeated, equal results.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        drawn = np.asarray(batch.column("draws").flatten()).reshape(-1, 4).astype(np.uint64)
        found = rearrange(batch.column("text"), drawn, rate, spm_rate)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | found)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    return map_texts(docs.select("doc_id", whole_text(docs).alias("text"), draws.alias("draws")), "text", run, schema)


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with every ``text`` in its original order, rebuilt from the text and its ``form`` alone."""
    parts = F.split("text", f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = F.when(F.col("form") == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    whole = F.array_join(F.transform(order, lambda k: F.get(parts, k)), "")
    return rearranged.withColumn("text", F.when(F.col("form") == "plain", F.col("text")).otherwise(whole))
