"""Tables that are changed by appending: each batch writes only its own changes, and reading takes the newest.

``<root>/changes/<version>`` holds the rows that a batch added or replaced. ``<root>/whole/<version>`` holds all
newest rows up to a version, so that readers need not go through every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.session import glob_paths


def _versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """The completely written versions in a folder, in order."""
    paths = [path.removesuffix("/_SUCCESS") for path in glob_paths(spark, f"{folder}/*/_SUCCESS")]
    return dict(sorted((int(path.rsplit("/", 1)[1]), path) for path in paths))


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the last written one, from 0."""
    return max(_versions(spark, f"{root}/changes"), default=-1) + 1


def write_changes(rows: DataFrame, root: str, version: int) -> None:
    """Write a batch's rows; writing the same version again replaces its own rows only."""
    rows.write.mode("overwrite").parquet(f"{root}/changes/{version:012d}")


def read_newest(like: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """The newest row of every key (a null is a value like any other), with the columns of ``like``."""
    spark = like.sparkSession
    whole = _versions(spark, f"{root}/whole")
    since = max(whole, default=-1)
    paths = [*list(whole.values())[-1:], *(path for version, path in _versions(spark, f"{root}/changes").items() if version > since)]
    if not paths:
        return spark.createDataFrame([], like.schema)
    # A whole version and the changes that follow it are told apart by their numbers alone.
    version = F.regexp_extract(F.col("_metadata.file_path"), "/([0-9]{12})/[^/]*$", 1)
    rows = spark.read.schema(like.schema).parquet(*paths).withColumn("_version", version)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*like.columns), "_version").alias("_row"))
    return newest.select("_row.*")


def compact(like: DataFrame, root: str, keys: list[str], every: int = 50) -> None:
    """Write all newest rows as one whole version once ``every`` versions have followed the last one."""
    spark = like.sparkSession
    last = next_version(spark, root) - 1
    if last - max(_versions(spark, f"{root}/whole"), default=-1) >= every:
        read_newest(like, root, keys).write.mode("overwrite").parquet(f"{root}/whole/{last:012d}")
