"""Directory changes from the API request log, applied as batches.

Request bodies are parsed once, in a form that tells the number 0 from the text "0". Batch inserts and deletes use aggregates per id (first request wins) and
equi-joins; the full replay of interleaved creations and deletions reduces each id's history to
"last deletion" and "first valid creation after it", again plain aggregates. Per-request status
replay needs the state just before each request: a running maximum per id, split by time bucket
so a hot id never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.functions.jsontext import field_as_text, field_truthy, object_fields

# Body fields a creation request must carry, in the order failures are reported.
REQUIRED_FIELDS = ("id", "description", "url", "telephone", "name")
FORCE_FIELDS = ("id", "description", "name", "telephone", "url")

MALFORMED, INVALID, VALID = "malformed", "invalid", "valid"
CREATED, DUPLICATE = "created", "duplicate"
DELETED, NOT_FOUND = "deleted", "not_found"

FOUND, NOT_FOUND_LOOKUP = "found", "not_found_lookup"

# HTTP status of each outcome, as the directory API answers.
HTTP_STATUS = {
    FOUND: 200,
    CREATED: 201,
    DELETED: 202,
    NOT_FOUND: 400,
    NOT_FOUND_LOOKUP: 404,
    INVALID: 422,
    MALFORMED: 500,
    DUPLICATE: 500,
}


def _order() -> Column:
    """Request order: time received, then request id."""
    return F.struct("received_at", "request_id")


def posts(requests: DataFrame) -> DataFrame:
    """Creation requests of the log."""
    return requests.where(F.col("method") == "POST")


def deletes(requests: DataFrame) -> DataFrame:
    """Deletion requests of the log."""
    return requests.where(F.col("method") == "DELETE")


def parse_insert_bodies(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``failing_fields`` and the force fields as stored text (``body_<field>``)."""
    parsed = requests.withColumn("_fields", object_fields(F.col("body")))
    fields = F.col("_fields")
    failing = F.array_compact(F.array(*[F.when(~field_truthy(fields, f), F.lit(f)) for f in REQUIRED_FIELDS]))
    out = parsed.withColumns(
        {f"body_{f}": field_as_text(fields, f) for f in REQUIRED_FIELDS}
        | {"failing_fields": F.when(fields.isNull(), F.array().cast("array<string>")).otherwise(failing)}
    )
    status = (
        F.when(fields.isNull(), F.lit(MALFORMED))
        .when(F.size("failing_fields") > 0, F.lit(INVALID))
        .otherwise(F.lit(VALID))
    )
    return out.withColumn("status", status).drop("_fields")


def validate_insert_requests(requests: DataFrame) -> DataFrame:
    """Per creation request: malformed, invalid (with failing fields) or valid."""
    return parse_insert_bodies(posts(requests)).select("request_id", "status", "failing_fields")


def _valid_posts(requests: DataFrame) -> DataFrame:
    return parse_insert_bodies(posts(requests)).where(F.col("status") == VALID)


def _directory_ids(directory: DataFrame) -> DataFrame:
    return directory.select(F.col("id").alias("key"), F.lit(True).alias("listed")).distinct()


def insert_forces(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Status per creation request against the stored directory; the first valid new id wins."""
    parsed = parse_insert_bodies(posts(requests)).withColumn("key", F.col("body_id"))
    first = (
        parsed.where(F.col("status") == VALID).groupBy("key").agg(F.min(_order()).alias("first_order"))
    )
    joined = parsed.join(_directory_ids(directory), on="key", how="left").join(first, on="key", how="left")
    status = (
        F.when(F.col("status") != VALID, F.col("status"))
        .when(F.coalesce(F.col("listed"), F.lit(False)), F.lit(DUPLICATE))
        .when(_order() == F.col("first_order"), F.lit(CREATED))
        .otherwise(F.lit(DUPLICATE))
    )
    return joined.select("request_id", F.col("key").alias("id"), status.alias("status"), *[f"body_{f}" for f in FORCE_FIELDS])


def forces_after_insert(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """The stored forces followed by those the batch of creations creates."""
    return with_created(directory, insert_forces(requests, directory))


def with_created(directory: DataFrame, answered: DataFrame) -> DataFrame:
    """The stored forces followed by those that the answers of ``insert_forces`` report as created."""
    created = answered.where(F.col("status") == CREATED)
    new_rows = created.select(*[F.col(f"body_{f}").alias(f) for f in FORCE_FIELDS])
    return directory.select(*FORCE_FIELDS).unionByName(new_rows)


def delete_forces(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Status per deletion request against the stored directory; the first request for a listed id deletes it."""
    dels = deletes(requests).withColumn("key", F.col("force_id"))
    empty = F.col("key").isNull() | (F.col("key") == "")
    first = dels.where(~empty).groupBy("key").agg(F.min(_order()).alias("first_order"))
    joined = dels.join(_directory_ids(directory), on="key", how="left").join(first, on="key", how="left")
    status = (
        F.when(empty, F.lit(INVALID))
        .when(F.coalesce(F.col("listed"), F.lit(False)) & (_order() == F.col("first_order")), F.lit(DELETED))
        .otherwise(F.lit(NOT_FOUND))
    )
    return joined.select("request_id", "force_id", status.alias("status"))


def forces_after_delete(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """The stored forces without those the batch of deletions removes."""
    removed = delete_forces(requests, directory).where(F.col("status") == DELETED).select(F.col("force_id").alias("id"))
    return directory.select(*FORCE_FIELDS).join(removed, on="id", how="left_anti")


def replay_directory_requests(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """The forces table after replaying creations and deletions in request order.

    Per id, only the last deletion and the first valid creation after it matter: a listed id
    that was never deleted keeps its stored row; otherwise the first valid creation after the
    last deletion (or ever, when there was none) defines the row.
    """
    dels = deletes(requests).where(F.col("force_id").isNotNull() & (F.col("force_id") != ""))
    last_del = dels.groupBy(F.col("force_id").alias("key")).agg(F.max(_order()).alias("last_del"))
    valid = _valid_posts(requests).withColumn("key", F.col("body_id"))
    after = valid.join(last_del, on="key", how="left").where(
        F.col("last_del").isNull() | (_order() > F.col("last_del"))
    )
    fields = F.struct(*[F.col(f"body_{f}").alias(f) for f in FORCE_FIELDS])
    created = after.groupBy("key").agg(F.min_by(fields, _order()).alias("row"))
    kept = directory.select(*FORCE_FIELDS).join(last_del.select(F.col("key").alias("id")), on="id", how="left_anti")
    new_rows = created.join(kept.select(F.col("id").alias("key")), on="key", how="left_anti").select(
        *[F.col("row").getField(f).alias(f) for f in FORCE_FIELDS]
    )
    return kept.unionByName(new_rows)


def latest_before(rows: DataFrame, key: str, value_cols: list[str], bucket_unit: str = "hour") -> DataFrame:
    """For each row, the greatest non-null value of each ``value_cols`` column among earlier rows of
    the same ``key`` (request order), as ``<col>_before``.

    A running window per key would put a hot key's whole history in one task, so the scan is
    split by time bucket: a window inside each (key, bucket) gives the in-bucket part, and a
    running maximum over per-bucket maxima (one row per key and bucket) gives the earlier part.
    """
    bucketed = rows.withColumn("_bucket", F.date_trunc(bucket_unit, F.col("received_at")))
    summary = bucketed.groupBy(key, "_bucket").agg(*[F.max(c).alias(f"_bmax_{c}") for c in value_cols])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(key, "_bucket", *[F.max(f"_bmax_{c}").over(earlier).alias(f"_prev_{c}") for c in value_cols])
    inside = Window.partitionBy(key, "_bucket").orderBy("received_at", "request_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_bucket = bucketed.select("*", *[F.max(c).over(inside).alias(f"_in_{c}") for c in value_cols])
    joined = in_bucket.join(prefix, on=[key, "_bucket"], how="left")
    return joined.select(
        *rows.columns, *[F.greatest(f"_prev_{c}", f"_in_{c}").alias(f"{c}_before") for c in value_cols]
    )


def api_request_replay(requests: DataFrame, directory: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """The HTTP status each logged request gets, given the state left by all earlier requests.

    Requests that do not depend on the state are answered directly. For the rest, the latest
    earlier deletion and the latest earlier valid creation of the same id decide whether the id
    is current; both come from ``latest_before``, which splits each id's history by time.
    """
    parsed = parse_insert_bodies(requests.where(F.col("method") == "POST"))
    post_rows = parsed.select(
        "request_id", "received_at", "method", "route", F.col("body_id").alias("key"),
        F.col("status").alias("body_status"),
    )
    other_rows = requests.where(F.col("method") != "POST").select(
        "request_id", "received_at", "method", "route", F.col("force_id").alias("key"),
        F.lit(None).cast("string").alias("body_status"),
    )
    rows = post_rows.unionByName(other_rows)
    is_lookup = (F.col("method") == "GET") & (F.col("route") == "/dataset/forces/{id}")
    is_delete = (F.col("method") == "DELETE") & F.col("key").isNotNull() & (F.col("key") != "")
    is_valid_post = (F.col("method") == "POST") & (F.col("body_status") == VALID)
    stateful = rows.where((is_lookup | is_delete | is_valid_post) & F.col("key").isNotNull())
    stateless = rows.where(~((is_lookup | is_delete | is_valid_post) & F.col("key").isNotNull()))

    listed = _directory_ids(directory)
    flagged = stateful.withColumns(
        {"del_order": F.when(is_delete, _order()), "post_order": F.when(is_valid_post, _order())}
    )
    marked = latest_before(flagged, "key", ["del_order", "post_order"], bucket_unit).join(listed, on="key", how="left")
    marked = marked.withColumnsRenamed({"del_order_before": "last_del", "post_order_before": "last_post"})
    current = (
        F.col("last_post").isNotNull() & (F.col("last_del").isNull() | (F.col("last_post") > F.col("last_del")))
    ) | (F.col("last_del").isNull() & F.coalesce(F.col("listed"), F.lit(False)))
    code = HTTP_STATUS
    stateful_status = (
        F.when(is_lookup, F.when(current, code[FOUND]).otherwise(code[NOT_FOUND_LOOKUP]))
        .when(is_delete, F.when(current, code[DELETED]).otherwise(code[NOT_FOUND]))
        .otherwise(F.when(current, code[DUPLICATE]).otherwise(code[CREATED]))
    )
    stateless_status = (
        F.when(
            F.col("method") == "GET",
            F.when(F.col("route") == "/dataset/forces/{id}", code[NOT_FOUND_LOOKUP]).otherwise(code[FOUND]),
        )
        .when(F.col("method") == "DELETE", code[INVALID])
        .when(F.col("body_status") == MALFORMED, code[MALFORMED])
        .when(F.col("body_status") == INVALID, code[INVALID])
        .otherwise(code[CREATED])
    )
    return marked.select("request_id", stateful_status.cast("int").alias("http_status")).unionByName(
        stateless.select("request_id", stateless_status.cast("int").alias("http_status"))
    )


DELETE_FORCES_SQL = """
WITH d AS (
  SELECT request_id, force_id,
         row_number() OVER (PARTITION BY force_id ORDER BY received_at, request_id) AS nth
  FROM force_requests WHERE method = 'DELETE'
)
SELECT request_id, force_id,
       CASE WHEN force_id IS NULL OR force_id = '' THEN 'invalid'
            WHEN nth = 1 AND force_id IN (SELECT id FROM force_directory) THEN 'deleted'
            ELSE 'not_found' END AS status
FROM d
"""


# Creation requests parsed as JSON objects, each required field tested with JavaScript truthiness.
_POSTS_SQL = """
posts AS (
  SELECT request_id, received_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
  FROM force_requests WHERE method = 'POST'
),
checked AS (
  SELECT request_id, received_at, doc,
         list_filter([
           CASE WHEN fails_id THEN 'id' END, CASE WHEN fails_description THEN 'description' END,
           CASE WHEN fails_url THEN 'url' END, CASE WHEN fails_telephone THEN 'telephone' END,
           CASE WHEN fails_name THEN 'name' END], lambda x: x IS NOT NULL) AS failing_fields
  FROM (
    SELECT request_id, received_at, doc,
           {fails_id} AS fails_id, {fails_description} AS fails_description, {fails_url} AS fails_url,
           {fails_telephone} AS fails_telephone, {fails_name} AS fails_name
    FROM posts
  )
),
validated AS (
  SELECT request_id, received_at, doc,
         CASE WHEN doc IS NULL THEN 'malformed' WHEN len(failing_fields) > 0 THEN 'invalid' ELSE 'valid' END AS status,
         CASE WHEN doc IS NULL THEN [] ELSE failing_fields END AS failing_fields,
         doc ->> 'id' AS id
  FROM checked
)"""


def _falsy_sql(field: str) -> str:
    value = f"(doc -> '{field}')"
    text = f"(doc ->> '{field}')"
    return (
        f"({value} IS NULL OR json_type({value}) = 'NULL' "
        f"OR (json_type({value}) = 'BOOLEAN' AND {text} = 'false') "
        f"OR (json_type({value}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST({text} AS DOUBLE) = 0) "
        f"OR (json_type({value}) = 'VARCHAR' AND {text} = ''))"
    )


VALIDATED_SQL = _POSTS_SQL.format(**{f"fails_{f}": _falsy_sql(f) for f in REQUIRED_FIELDS})

VALIDATE_INSERT_REQUESTS_SQL = f"WITH {VALIDATED_SQL} SELECT request_id, status, failing_fields FROM validated"

INSERT_FORCES_SQL = f"""
WITH {VALIDATED_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY status, id ORDER BY received_at, request_id) AS nth FROM validated
)
SELECT request_id, id,
       CASE WHEN status <> 'valid' THEN status
            WHEN id IN (SELECT id FROM force_directory) OR nth > 1 THEN 'duplicate'
            ELSE 'created' END AS status
FROM ranked
"""

FORCES_AFTER_INSERT_SQL = f"""
WITH {VALIDATED_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, request_id) AS nth
  FROM validated WHERE status = 'valid'
)
SELECT id, description, name, telephone, url FROM force_directory
UNION ALL
SELECT id, doc ->> 'description', doc ->> 'name', doc ->> 'telephone', doc ->> 'url'
FROM ranked WHERE nth = 1 AND id NOT IN (SELECT id FROM force_directory)
"""

# State before each request from a running window per id over the requests touching it.
API_REQUEST_REPLAY_SQL = f"""
WITH {VALIDATED_SQL},
events AS (
  SELECT r.request_id, r.received_at, r.method, r.route,
         CASE WHEN r.method = 'POST' THEN v.id ELSE r.force_id END AS key,
         v.status AS body_status
  FROM force_requests r LEFT JOIN validated v ON v.request_id = r.request_id
),
flagged AS (
  SELECT *,
         method = 'DELETE' AND key IS NOT NULL AND key <> '' AS is_delete,
         method = 'POST' AND body_status = 'valid' AS is_post,
         method = 'GET' AND route = '/dataset/forces/{{id}}' AS is_lookup
  FROM events
),
state AS (
  SELECT *,
         max(CASE WHEN is_delete THEN (received_at, request_id) END) OVER w AS last_del,
         max(CASE WHEN is_post THEN (received_at, request_id) END) OVER w AS last_post,
         key IN (SELECT id FROM force_directory) AS listed
  FROM flagged
  WINDOW w AS (PARTITION BY key ORDER BY received_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
current AS (
  SELECT *, coalesce((last_post IS NOT NULL AND (last_del IS NULL OR last_post > last_del))
                     OR (last_del IS NULL AND listed), false) AS present
  FROM state
)
SELECT request_id,
       CAST(CASE WHEN method = 'GET' AND is_lookup THEN CASE WHEN key IS NOT NULL AND present THEN 200 ELSE 404 END
                 WHEN method = 'GET' THEN 200
                 WHEN method = 'DELETE' AND NOT is_delete THEN 422
                 WHEN method = 'DELETE' THEN CASE WHEN present THEN 202 ELSE 400 END
                 WHEN body_status = 'malformed' THEN 500
                 WHEN body_status = 'invalid' THEN 422
                 WHEN present THEN 500
                 ELSE 201 END AS INT) AS http_status
FROM current
"""

REPLAY_DIRECTORY_REQUESTS_SQL = f"""
WITH {VALIDATED_SQL},
last_delete AS (
  SELECT force_id AS id, max((received_at, request_id)) AS last_del
  FROM force_requests WHERE method = 'DELETE' AND force_id IS NOT NULL AND force_id <> ''
  GROUP BY force_id
),
later_posts AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.id ORDER BY v.received_at, v.request_id) AS nth
  FROM validated v LEFT JOIN last_delete d ON d.id = v.id
  WHERE v.status = 'valid' AND (d.last_del IS NULL OR (v.received_at, v.request_id) > d.last_del)
)
SELECT id, description, name, telephone, url FROM force_directory
WHERE id NOT IN (SELECT id FROM last_delete)
UNION ALL
SELECT id, doc ->> 'description', doc ->> 'name', doc ->> 'telephone', doc ->> 'url'
FROM later_posts
WHERE nth = 1 AND NOT (id IN (SELECT id FROM force_directory) AND id NOT IN (SELECT id FROM last_delete))
"""
