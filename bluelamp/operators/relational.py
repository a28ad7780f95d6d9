"""General relational building blocks: gapless ids, latest row per key, unions and SQL over views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bluelamp.session import shared_dir


def assign_gapless_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... without gaps in the order of ``order_by`` (which must be unique).

    The rows are range-partitioned on the ordering, so a hot key spreads over many partitions,
    and sorted within each partition; a row's position in its sorted partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, position below). A
    running sum over per-partition counts (one row per partition) supplies the offsets. The ids
    depend only on the ordering, never on how the input was partitioned, and retries repeat them
    because the numbered rows are checkpointed: rows and offsets come from the same partitions, where
    two plans of the same range shuffle could sample different boundaries.
    """
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order_by]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    numbered = ranged.select("*", part.alias("_part"), (position + 1).alias("_local")).checkpoint()
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the greatest ``key`` (a top-1 report)."""
    return df.orderBy(F.col(key).desc()).limit(1)


def first_match(df: DataFrame, key: str | Sequence[str], order_by: Column) -> DataFrame:
    """One row per key: the row with the least ``order_by`` value (partial aggregation, skew-safe)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order_by).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str, args: Mapping | None = None) -> DataFrame:
    """Run parameterised SQL over DataFrames passed by name, without registering global views."""
    return spark.sql(query, args=dict(args or {}), **dict(tables))
