"""Shared pieces of the streaming jobs: file sources and idempotent table writes per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.session import hadoop_fs, path_exists


def _source_glob(spark: SparkSession, path: str) -> str:
    """The file source takes folders or globs; a single file becomes a glob matching only itself."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (append-only source); each new file is read once."""
    path = _source_glob(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop; progress lives in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_result(like: DataFrame, path: str) -> DataFrame:
    """The table a stream keeps at ``path``; no rows, with the columns of ``like``, before its first write."""
    spark = like.sparkSession
    if path_exists(spark, path):
        return spark.read.schema(like.schema).parquet(path)
    return spark.createDataFrame([], like.schema)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a small result table as a whole (the complete result of a stateful aggregate)."""
    df.write.mode("overwrite").parquet(path)


def upsert_partitions(
    spark: SparkSession, updates: DataFrame, path: str, key: list[str], partition_col: str
) -> None:
    """Upsert ``updates`` (unique on ``key``) into a Parquet table partitioned by ``partition_col``.

    Only partitions touched by the batch are rewritten: their current rows minus the updated keys,
    plus the updates. The merge is checkpointed before the write so the table is never read while
    being replaced; replaying a batch gives the same table.
    """
    updates = updates.checkpoint()
    if path_exists(spark, path):
        touched = updates.select(partition_col).distinct()
        current = spark.read.parquet(path)
        kept = current.join(F.broadcast(touched), on=partition_col, how="left_semi").join(
            updates.select(*key), on=key, how="left_anti"
        )
        merged = kept.unionByName(updates.select(*current.columns)).checkpoint()
    else:
        merged = updates
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
