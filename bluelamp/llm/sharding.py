"""Cut a corpus into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together. A size-weighted sample of
those hashes gives quantile boundaries, which cut the order into ranges. A range that turned out
overfull (one text held by very many documents, say) is divided further by document id. Running
totals inside the ranges, plus the totals of earlier ranges, place every document in its shard.

A null text has size 1, like an empty one. Repeated rows are placed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.llm.tables import whole_text


def _range_of(key: Column, splitters: list[int], low: int = 0) -> Column:
    """The number of splitters that are at most ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(low)
    mid = len(splitters) // 2
    return F.when(key < splitters[mid], _range_of(key, splitters[:mid], low)).otherwise(
        _range_of(key, splitters[mid + 1 :], low + mid + 1)
    )


def _splitters(rows: DataFrame, total: int, ranges: int, samples_per_range: int) -> list[int]:
    """Boundaries that give each range about the same number of bytes.

    Each row is drawn in proportion to its size, by a hash of its id, so a rerun draws the same rows.
    """
    draws = ranges * samples_per_range
    chance = F.col("size") * F.lit(draws / max(total, 1))
    uniform = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(F.floor(chance + uniform) > 0)
    shares = [k / ranges for k in range(1, ranges)]
    found = sample.agg(F.percentile_approx("text_hash", shares, 10 * ranges).alias("cuts")).first()
    return sorted(set(found["cuts"] or []))


def assign_shards(docs: DataFrame, shards: int = 8, ranges_per_shard: int = 16, samples_per_range: int = 40) -> DataFrame:
    """Per document its size, text checksum, shard and gapless slot within the shard.

    ``size`` is the text's UTF-8 bytes plus one. Shard sizes differ by less than two of the largest
    documents.
    """
    text = whole_text(docs)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    placed = rows.withColumn("range", _range_of(F.col("text_hash"), _splitters(rows, total, ranges, samples_per_range)))
    pieces = placed.groupBy("range").agg(F.ceil(F.sum("size") * ranges / F.lit(2 * max(total, 1))).alias("pieces"))
    placed = placed.join(F.broadcast(pieces), "range").withColumn(
        "piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("doc_id"), "pieces")).otherwise(F.lit(0))
    )

    # At most one row per range and piece: about one and a half times the number of ranges.
    earlier = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("range", "piece")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            "piece",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        )
    )
    inside = Window.partitionBy("range", "piece").orderBy("text_hash", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        placed.withColumns({"_bytes": F.sum("size").over(inside), "_row": F.count("*").over(inside)})
        .join(F.broadcast(offsets), ["range", "piece"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.expr(f"int((bytes_before + _bytes - size) * {shards} div {max(total, 1)})").alias("shard"),
            (F.col("rows_before") + F.col("_row") - 1).alias("position"),
        )
        .checkpoint()
    )
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
