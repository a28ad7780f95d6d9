"""The periods during which forces were in the directory, from its request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.operators.mutations import VALIDATED_SQL, FORCE_FIELDS, VALID, deletes, parse_insert_bodies, posts

PERIOD_KEY = ["id", "created_by"]
PERIOD_COLUMNS = ("id", "created_by", "valid_from", "deleted_by", "valid_to", "description", "name", "telephone", "url")


def stored_periods(directory: DataFrame, requests: DataFrame) -> DataFrame:
    """The forces of a stored directory as periods without a known start."""
    kinds = {field.name: field.dataType for field in requests.schema}
    request, moment = (F.lit(None).cast(kinds[name]) for name in ("request_id", "received_at"))
    return directory.select(*FORCE_FIELDS).withColumns(
        {"created_by": request, "valid_from": moment, "deleted_by": request, "valid_to": moment}
    ).select(*PERIOD_COLUMNS)


def changed_periods(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """The periods that ``requests`` begin or end, given all earlier ``periods``.

    A force's valid creations and deletions only take effect where they follow the other kind, so each
    period is an effective creation with the request after it.
    """
    values = F.struct(*[F.col(f"body_{name}").alias(name) for name in FORCE_FIELDS])
    created = parse_insert_bodies(posts(requests)).where(F.col("status") == VALID)
    made = created.select(
        F.col("body_id").alias("key"), F.lit(True).alias("creates"), F.lit(1).alias("turn"), "received_at", "request_id", values.alias("values")
    )
    ended = deletes(requests).where("force_id IS NOT NULL AND force_id <> ''").select(
        F.col("force_id").alias("key"), F.lit(False).alias("creates"), F.lit(1).alias("turn"), "received_at", "request_id"
    )
    standing = periods.where("valid_to IS NULL").select(
        F.col("id").alias("key"), F.lit(True).alias("creates"), F.lit(0).alias("turn"), F.col("valid_from").alias("received_at"),
        F.col("created_by").alias("request_id"), F.struct(*FORCE_FIELDS).alias("values"),
    )
    in_order = Window.partitionBy("key").orderBy("turn", "received_at", "request_id")
    events = made.unionByName(ended, allowMissingColumns=True).unionByName(standing)
    effective = events.where("key IS NOT NULL").withColumn("before", F.lag("creates", 1, False).over(in_order)).where("creates <> before")
    following = effective.withColumns({name: F.lead(source).over(in_order) for name, source in (("valid_to", "received_at"), ("deleted_by", "request_id"))})
    changed = following.where(F.col("creates") & ((F.col("turn") == 1) | F.col("valid_to").isNotNull()))
    named = changed.withColumnsRenamed({"request_id": "created_by", "received_at": "valid_from"}).select("*", "values.*")
    return named.select(*PERIOD_COLUMNS)


def forces_at(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """The directory as it was at a moment, after the requests of that very moment."""
    at = F.lit(moment).cast("timestamp_ntz")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return periods.where(held).select(*FORCE_FIELDS)


FORCE_HISTORY_SQL = f"""
WITH {VALIDATED_SQL},
events AS (
  SELECT id AS key, true AS creates, 0 AS turn, NULL::TIMESTAMP AS received_at, NULL::BIGINT AS request_id,
         description, name, telephone, url FROM force_directory
  UNION ALL
  SELECT id, true, 1, received_at, request_id, doc ->> 'description', doc ->> 'name', doc ->> 'telephone', doc ->> 'url'
  FROM validated WHERE status = 'valid'
  UNION ALL
  SELECT force_id, false, 1, received_at, request_id, NULL, NULL, NULL, NULL
  FROM force_requests WHERE method = 'DELETE' AND force_id <> ''
),
effective AS (
  SELECT * FROM events QUALIFY creates <> coalesce(lag(creates) OVER (PARTITION BY key ORDER BY turn, received_at, request_id), false)
),
periods AS (
  SELECT *, lead(request_id) OVER w AS deleted_by, lead(received_at) OVER w AS valid_to
  FROM effective WINDOW w AS (PARTITION BY key ORDER BY turn, received_at, request_id)
)
SELECT key AS id, request_id AS created_by, received_at AS valid_from, deleted_by, valid_to, description, name, telephone, url
FROM periods WHERE creates
"""
