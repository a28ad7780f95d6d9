"""Input columns the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: ASCII white space, the only characters that separate words in quality rules and shingles.
WHITE_SPACE = " \t\n\x0b\f\r"


def whole_text(docs: DataFrame) -> Column:
    """The document's text; a null text counts as empty."""
    return F.coalesce(docs["text"], F.lit(""))


#: Bytes that may be sent to every executor.
SMALL = 32 << 20


def bytes_of(rows: DataFrame) -> int:
    """About how many bytes ``rows`` take, arrays of any length included."""
    return rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def send_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast join if their measured size is at most ``SMALL``.

    Larger ones are joined by a shuffle, with the same result. ``rows`` should be a checkpoint, since
    it is read for measuring.
    """
    return F.broadcast(rows) if bytes_of(rows) <= SMALL else rows


#: How many rows of a table may be sent to every executor because they meet many others.
FREQUENT = 1 << 12


def frequent_values(rows: DataFrame, column: str) -> DataFrame:
    """All values that at least one in ``FREQUENT`` rows holds in ``column``, and some others, no more than ``FREQUENT`` in all."""
    return rows.freqItems([column], 1 / FREQUENT).select(F.explode(f"{column}_freqItems").alias(column))


def join_frequent(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``keys`` and its number of ``uses`` in ``rows``.

    Table rows used by at least one in ``FREQUENT`` rows, of which there can't be more than that, are broadcast, so
    that a key held by very many rows never gathers them in one task. Both inputs should be checkpoints.
    """
    is_frequent = F.col("uses") * FREQUENT >= rows.count()
    frequent = table.where(is_frequent)
    rest = rows.join(F.broadcast(frequent.select(keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(rest.join(table.where(~is_frequent), keys)).drop("uses")
