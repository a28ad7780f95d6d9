"""Fetch many documents over several runs: failed requests are retried, answered ones never asked again."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.functions.jsontext import array_of_objects
from bluelamp.session import glob_paths
from bluelamp.sources.fetch import fetch_payloads

ATTEMPT_SCHEMA = "request_id BIGINT, attempt INT, answered BOOLEAN, error STRING, body STRING"


def recorded_attempts(requests: DataFrame, root: str) -> DataFrame:
    """Every attempt recorded under ``root``; ``body`` holds the answer of those that succeeded."""
    spark = requests.sparkSession
    paths = [path.removesuffix("/_SUCCESS") for path in glob_paths(spark, f"{root}/attempts/*/_SUCCESS")]
    return spark.read.schema(ATTEMPT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ATTEMPT_SCHEMA)


def fetch_missing(
    requests: DataFrame,
    root: str,
    transport: Callable[[DataFrame], DataFrame] = fetch_payloads,
    max_attempts: int = 3,
    pause_s: float = 1.0,
    is_answer: Callable[[Column], Column] = lambda body: array_of_objects(body).isNotNull(),
) -> DataFrame:
    """Try every request of ``requests`` (``request_id``, ``url``, ...) until it is answered or has had ``max_attempts``.

    Each round asks for what is still missing and records its attempts under ``root`` before the next one,
    after a pause that doubles. Attempts of earlier runs count, so a run that broke off goes on where its last
    recorded round ended, and a finished one fetches nothing. Returns ``request_id``, ``attempts``,
    ``answered`` and the ``body``.
    """
    for turn in range(max_attempts):
        tried = recorded_attempts(requests, root).groupBy("request_id").agg(F.count(F.lit(1)).alias("before"), F.max("answered").alias("answered"))
        standing = requests.join(tried, "request_id", "left").withColumn("attempt", F.coalesce("before", F.lit(0)).cast("int") + 1)
        missing = standing.where((F.col("attempt") <= max_attempts) & ~F.coalesce("answered", F.lit(False))).drop("before", "answered")
        if missing.isEmpty():
            break
        if turn:
            time.sleep(pause_s * 2 ** (turn - 1))
        got = transport(missing).withColumn("answered", F.coalesce(is_answer(F.col("body")), F.lit(False)))
        kept = F.when(F.col("answered"), F.col("body")).alias("body")
        got.select("request_id", "attempt", "answered", "error", kept).write.parquet(f"{root}/attempts/{uuid.uuid4().hex}")
    return recorded_attempts(requests, root).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.max("answered").alias("answered"), F.max("body").alias("body")
    )
