"""Token counts of a corpus for every context limit, from an exact histogram of document lengths.

``encoded_lengths`` counts each document's tokens. ``length_histogram`` holds one row per distinct
length, so everything after it is independent of the number of documents. ``context_limits`` answers,
for each length taken as a context limit, how many documents fit, what share of the corpus that is,
and how many tokens remain if longer documents are truncated.

A null or empty text has length 0. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.llm.batches import map_texts

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding whose merge ranks the file at ``path`` lists."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; ``vocabulary`` is a file that every executor has."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = load_encoding(vocabulary)
        lengths = [len(encoding.encode_ordinary(text)) if text else 0 for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return map_texts(docs.select("doc_id", "text"), "text", count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """The number of documents of each length."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame, block: int = 1024) -> DataFrame:
    """For each length as a context limit, what fits and what truncation leaves.

    Suffix sums run inside blocks of ``block`` neighbouring lengths and over the blocks' totals, so no
    task holds the whole histogram.
    """
    counted = histogram.withColumns({"block": F.floor(F.col("n_tokens") / block), "tokens": F.col("n_tokens") * F.col("n_docs")})
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = counted.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later_blocks), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.withColumns(
        {"more_docs": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)), "more_tokens": F.coalesce(F.sum("tokens").over(longer), F.lit(0))}
    ).join(later, "block")
    over, over_tokens = F.col("more_docs") + F.col("later_docs"), F.col("more_tokens") + F.col("later_tokens")
    return sums.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        (F.col("all_docs") - over).alias("docs_within"),
        ((F.col("all_docs") - over) / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - over_tokens).alias("tokens_within"),
        (F.col("all_tokens") - over_tokens + F.col("n_tokens") * over).alias("tokens_truncated"),
    )
