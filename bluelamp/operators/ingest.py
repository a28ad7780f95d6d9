"""Stop-feed ingest: classify fetched payloads, flatten their records, pick each month's run.

A payload body is parsed once into an array of key -> text maps. Maps keep the difference
between a missing key and a JSON null, and render booleans, numbers and nested objects as
their JSON text, which is what the cleaning rules need. Everything after that is column
expressions over arrays, one aggregate per month to choose the defining run, and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.functions.geo import grid_cell, placed
from bluelamp.functions.jsontext import array_of_objects
from bluelamp.functions.months import MONTH_FORMAT, month_sequence, month_start_sequence, reporting_month
from bluelamp.functions.stops import OUTCOME, STOP_COLUMNS, classify_outcome, fill_unknown
from bluelamp.functions.text import percent_encode

# Keys every usable feed must carry in at least one record.
REQUIRED_KEYS = ("type", "outcome", "officer_defined_ethnicity", "age_range")

# Fetch statuses.
OK, EMPTY, MALFORMED, MISSING_FIELD, FETCH_ERROR = "ok", "empty", "malformed", "missing_field", "fetch_error"

RECORDS_SCHEMA = "array<map<string,string>>"
LOCATION_SCHEMA = "struct<latitude: string, longitude: string, street: struct<id: bigint, name: string>>"

# Text fields of a stop record, in output order.
RECORD_TEXT_FIELDS = (
    "type",
    "outcome",
    "officer_defined_ethnicity",
    "age_range",
    "gender",
    "legislation",
    "object_of_search",
)


def _has_key(key: str):
    return lambda record: F.map_contains_key(record, F.lit(key))


def parse_payloads(
    payloads: DataFrame, spread: bool = True, required: tuple[str, ...] = REQUIRED_KEYS
) -> DataFrame:
    """Add ``n_elements`` (null unless the body is a JSON array), ``recs`` and ``status``.

    Elements are parsed one by one, so one that is not an object becomes a null record and leaves
    the others intact. Payload rows are few and heavy (a body holds a force's whole month), and a
    Parquet row group cannot be split: ``spread`` deals them out by ``fetch_id`` before parsing.
    Turn it off for input that is already spread, to save a shuffle of the raw bodies.
    """
    if spread:
        # A stated number keeps adaptive execution from merging the partitions, which are small but slow.
        partitions = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        payloads = payloads.repartition(partitions, "fetch_id")
    body = F.col("body")
    # A generator's output, so that filters on the status aren't moved below it, which would parse again.
    parsed = payloads.select("*", F.inline(F.array(F.struct(array_of_objects(body).alias("recs")))))
    parsed = parsed.withColumn("n_elements", F.when(F.col("recs").isNotNull(), F.size("recs")))
    has_all = F.lit(True)
    for key in required:
        has_all = has_all & F.exists(F.col("recs"), _has_key(key))
    status = (
        F.when(body.isNull(), F.lit(FETCH_ERROR))
        .when(F.col("n_elements").isNull(), F.lit(MALFORMED))
        .when(F.col("n_elements") == 0, F.lit(EMPTY))
        .when(~F.coalesce(has_all, F.lit(False)), F.lit(MISSING_FIELD))
        .otherwise(F.lit(OK))
    )
    return parsed.withColumn("status", status)


def payload_statuses(parsed: DataFrame) -> DataFrame:
    """One status row per fetch, with its record count for ok and missing_field fetches."""
    records = F.when(F.col("status").isin(OK, MISSING_FIELD), F.col("n_elements")).otherwise(0).cast("bigint")
    return parsed.select("fetch_id", "run_id", "force_id", "month", "status", records.alias("records"))


def flatten_stop_records(parsed: DataFrame) -> DataFrame:
    """One typed row per element of every body that is a JSON array, whatever its status."""
    exploded = parsed.where(F.col("n_elements").isNotNull()).select(
        "fetch_id", "force_id", "month", F.posexplode("recs").alias("record_no", "r")
    )
    r = F.col("r")
    loc = F.from_json(r.getItem("location"), LOCATION_SCHEMA)
    return exploded.select(
        "fetch_id",
        F.col("record_no").cast("int").alias("record_no"),
        "force_id",
        "month",
        *[r.getItem(k).alias(k) for k in RECORD_TEXT_FIELDS],
        r.getItem("involved_person").try_cast("boolean").alias("involved_person"),
        r.getItem("datetime").alias("datetime"),
        loc.getField("latitude").alias("latitude"),
        loc.getField("longitude").alias("longitude"),
        loc.getField("street").getField("id").alias("street_id"),
        loc.getField("street").getField("name").alias("street_name"),
    )


def run_key() -> Column:
    """Ordering of runs within a month: later ``run_at`` wins, ties go to the greater ``run_id``."""
    return F.struct("run_at", "run_id")


def defining_runs(parsed: DataFrame) -> DataFrame:
    """Per month, the run with the latest usable fetch of that month (one row per month)."""
    return (
        parsed.where(F.col("status") == OK)
        .groupBy("month")
        .agg(F.max(run_key()).alias("best"))
        .select("month", F.col("best.run_at").alias("run_at"), F.col("best.run_id").alias("run_id"))
    )


def clean_records(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode usable fetches into the six store columns (plus ``keep``); provenance comes from the fetch."""
    exploded = rows.select("force_id", "month", *keep, F.explode("recs").alias("r"))
    r = F.col("r")
    return exploded.select(
        "force_id",
        "month",
        r.getItem("type").alias("type"),
        fill_unknown(r.getItem("officer_defined_ethnicity")).alias("officer_defined_ethnicity"),
        fill_unknown(r.getItem("age_range")).alias("age_range"),
        classify_outcome(r.getItem("outcome")).alias("outcome_class"),
        *keep,
    )


def ingest_stop_month(parsed: DataFrame) -> DataFrame:
    """Cleaned stops of each month's defining run (identical records all count).

    The defining-run table has one row per calendar month, so it is broadcast into the join.
    """
    usable = parsed.where(F.col("status") == OK)
    chosen = usable.join(F.broadcast(defining_runs(parsed)), on=["month", "run_at", "run_id"], how="left_semi")
    return clean_records(chosen).select(*STOP_COLUMNS)


def of_defining_runs(groups: DataFrame) -> DataFrame:
    """Rows of each month's latest ``run``; a month known only from rows without a run keeps those.

    Takes aggregates, not records, so the window over a month stays small.
    """
    latest = F.max("run").over(Window.partitionBy("month"))
    return groups.withColumn("_latest", latest).where(F.col("run").eqNullSafe(F.col("_latest"))).drop("_latest")


def count_usable_records(parsed: DataFrame, **keys: Column) -> DataFrame:
    """Records of usable fetches per month, run, force and ``keys`` (expressions over the record ``r``).

    Every body is parsed once and only counts leave the task. A usable fetch has records, so every run
    that can define a month has rows here.
    """
    records = parsed.where(F.col("status") == OK).select(
        "month", run_key().alias("run"), "force_id", F.explode("recs").alias("r")
    )
    named = records.select("month", "run", "force_id", *[column.alias(name) for name, column in keys.items()])
    return named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("n"))


def ingest_run_report(parsed: DataFrame) -> DataFrame:
    """Per run: fetches, usable fetches, their records, dropped fetches and whether it defines its month."""
    usable = F.col("status") == OK
    per_month = parsed.groupBy("run_id", "month").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(usable).alias("usable"),
        F.coalesce(F.sum(F.when(usable, F.col("n_elements"))), F.lit(0)).cast("bigint").alias("records"),
        F.max(F.when(usable, run_key())).alias("run"),
    )
    latest = F.max("run").over(Window.partitionBy("month"))
    return (
        per_month.withColumn("defines", F.coalesce(F.col("run") == latest, F.lit(False)))
        .groupBy("run_id")
        .agg(
            F.min("month").alias("month"),
            F.sum("fetches").alias("fetches"),
            F.sum("usable").alias("usable"),
            F.sum("records").alias("records"),
            F.sum(F.col("fetches") - F.col("usable")).alias("dropped"),
            F.min_by("defines", "month").alias("defines_month"),
        )
    )


def month_restatements(parsed: DataFrame) -> DataFrame:
    """What each rerun of a month changed: every force's stops in the run before it and in the rerun.

    A force whose later fetch was not usable shows 0 stops. The runs of a month are few, so each force's
    counts are laid out over the month's list of runs and compared with their neighbour.
    """
    counts = count_usable_records(parsed)
    month = Window.partitionBy("month")
    per_force = (
        counts.withColumn("runs", F.array_sort(F.collect_set("run").over(month)))
        .groupBy("month", "force_id", "runs")
        .agg(F.map_from_entries(F.collect_list(F.struct("run.run_id", "n"))).alias("stops"))
    )
    steps = per_force.select(
        "month",
        "force_id",
        "stops",
        F.explode(F.arrays_zip(F.slice("runs", 2, F.size("runs")).alias("run"), F.col("runs").alias("before"))).alias("s"),
    ).where(F.col("s.run").isNotNull())
    run_id, previous = F.col("s.run.run_id"), F.col("s.before.run_id")
    before, after = F.col("stops")[previous], F.col("stops")[run_id]
    return steps.where(before.isNotNull() | after.isNotNull()).select(
        "month",
        run_id.alias("run_id"),
        "force_id",
        previous.alias("previous_run_id"),
        F.coalesce(before, F.lit(0)).alias("previous_stops"),
        F.coalesce(after, F.lit(0)).alias("stops"),
        (F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("change"),
    )


def stats_groups_after_ingest(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stops per month, force, type and outcome class once ingested months replace stored ones."""
    ingested = count_for_stats(parsed)
    stored = history.groupBy("month", "force_id", "type", "outcome_class").agg(F.count(F.lit(1)).alias("n"))
    no_run = F.lit(None).cast(ingested.schema["run"].dataType)
    return of_defining_runs(stored.withColumn("run", no_run).unionByName(ingested)).drop("run")


def count_for_stats(parsed: DataFrame) -> DataFrame:
    """Usable stops counted by what force statistics need, per month and run."""
    r = F.col("r")
    return count_usable_records(parsed, type=r.getItem("type"), outcome_class=classify_outcome(r.getItem("outcome")))


def counts_by_label(counts: DataFrame, labels: list[str]) -> DataFrame:
    """``counts`` (of ``count_for_stats``) as the store held them at the end of each calendar month in ``labels``.

    A run holds its month from its own calendar month until that of the month's next usable run.
    """
    runs = counts.select("month", "run").distinct()
    following = F.lead("run").over(Window.partitionBy("month").orderBy("run"))
    since, until = (F.date_format(run.getField("run_at"), MONTH_FORMAT) for run in (F.col("run"), following))
    held = runs.withColumns({"since": since, "until": until})
    during = F.filter(
        F.array(*map(F.lit, labels)).cast("array<string>"),
        lambda label: (label >= F.col("since")) & F.coalesce(label < F.col("until"), F.lit(True)),
    )
    return counts.join(held.select("month", "run", F.explode(during).alias("label")), ["month", "run"])


def stops_of_runs(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """The cleaned stops of the given runs (``month``, ``run``); no other payload is parsed."""
    chosen = payloads.withColumn("run", run_key()).join(F.broadcast(runs), ["month", "run"], "left_semi")
    return clean_records(parse_payloads(chosen).where(F.col("status") == OK)).select(*STOP_COLUMNS)


def stop_places(parsed: DataFrame) -> DataFrame:
    """The forces and places (coordinates as text) of the stops in each month's defining run, counted."""
    location = F.from_json(F.col("r").getItem("location"), LOCATION_SCHEMA)
    counts = count_usable_records(parsed, latitude=location.getField("latitude"), longitude=location.getField("longitude"))
    return of_defining_runs(counts).select("force_id", "latitude", "longitude", "n")


def reporting_months(payloads: DataFrame, lag: int = 2) -> DataFrame:
    """Per run: its date and month, the default month ``lag`` before the run, and whether they agree."""
    per_run = payloads.groupBy("run_id").agg(F.min("run_at").alias("run_at"), F.min("month").alias("month"))
    default = reporting_month(F.col("run_at"), lag)
    return per_run.select(
        "run_id", "run_at", "month", default.alias("default_month"),
        F.coalesce(F.col("month") == default, F.lit(False)).alias("on_default"),
    )


def tag_provenance(records: DataFrame, force_id, month) -> DataFrame:
    """Stamp records with the requested force and month (values or columns), not the record's own."""
    def as_column(value):
        return value if isinstance(value, Column) else F.lit(value)

    return records.withColumns({"force_id": as_column(force_id), "month": as_column(month)})


def project_stops(df: DataFrame) -> DataFrame:
    """Keep the six store columns, in store order."""
    return df.select(*STOP_COLUMNS)


def stop_record_anomalies(parsed: DataFrame) -> DataFrame:
    """Per parseable fetch: records, timestamps outside the requested month, missing locations and
    records without the ethnicity key; counted with array functions, no explode."""
    recs = F.coalesce(F.col("recs"), F.array().cast(RECORDS_SCHEMA))
    month = F.col("month")

    def count(pred) -> Column:
        return F.size(F.filter(recs, pred)).cast("bigint")

    return parsed.where(F.col("n_elements").isNotNull()).select(
        "fetch_id",
        F.col("n_elements").cast("bigint").alias("records"),
        count(lambda r: F.coalesce(F.substring(r.getItem("datetime"), 1, 7) != month, F.lit(True))).alias(
            "outside_month"
        ),
        count(lambda r: r.getItem("location").isNull()).alias("no_location"),
        count(
            lambda r: ~F.coalesce(F.map_contains_key(r, F.lit("officer_defined_ethnicity")), F.lit(False))
        ).alias("no_ethnicity"),
    )


def merge_months(history: DataFrame, ingested: DataFrame) -> DataFrame:
    """Stored rows of months the ingest does not produce, followed by all ingested rows."""
    months = ingested.select("month").distinct()
    kept = history.select(*STOP_COLUMNS).join(F.broadcast(months), on="month", how="left_anti")
    return kept.select(*STOP_COLUMNS).unionByName(ingested.select(*STOP_COLUMNS))


def compare_with_feed(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Equal stops counted on both sides (``stored``, ``fetched``), for months that the feed has."""
    sides = [
        rows.select(*STOP_COLUMNS, F.lit(own).alias("stored"), F.lit(1 - own).alias("fetched")) for rows, own in ((stored, 1), (fetched, 0))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy(*STOP_COLUMNS).agg(F.sum("stored").alias("stored"), F.sum("fetched").alias("fetched"))
    months = counts.where("fetched > 0").select("month").distinct()
    return counts.join(F.broadcast(months), "month", "left_semi")


def unmatched_stops(counts: DataFrame) -> DataFrame:
    """Stops of ``compare_with_feed`` without a partner, as often as they lack one, with the ``side`` that holds them."""
    more = F.col("stored") - F.col("fetched")
    side = F.when(more > 0, "store").otherwise("feed")
    return counts.where(more != 0).select(*STOP_COLUMNS, side.alias("side"), F.explode(F.array_repeat(F.lit(True), F.abs(more).cast("int")))).drop("col")


def feed_agreement(counts: DataFrame) -> DataFrame:
    """Per force and month: stops in the store, in the feed, and pairs of equal ones."""
    return counts.groupBy("force_id", "month").agg(
        F.sum("stored").alias("stored"), F.sum("fetched").alias("fetched"), F.sum(F.least("stored", "fetched")).alias("matching")
    )


def build_fetch_requests(forces: DataFrame, first: str, last: str, template: str) -> DataFrame:
    """One request URL per listed force and month in ``[first, last]``, the id percent-encoded."""
    rows = forces.select(F.col("id").alias("force_id"), F.explode(month_sequence(F.lit(first), F.lit(last))).alias("month"))
    url = F.replace(F.lit(template), F.lit("{force}"), percent_encode(F.col("force_id")))
    url = F.replace(url, F.lit("{month}"), F.col("month"))
    return rows.select("force_id", "month", url.alias("url"))


def build_force_requests(forces: DataFrame, template: str) -> DataFrame:
    """One request URL per listed force (detail and people documents), the id percent-encoded."""
    url = F.replace(F.lit(template), F.lit("{force}"), percent_encode(F.col("id")))
    return forces.select(F.col("id").alias("force_id"), url.alias("url"))


def force_month_gaps(forces: DataFrame, history: DataFrame) -> DataFrame:
    """Listed forces and months of the store's span with no stored stop of exactly that force and month.

    The span comes from one scalar subquery (a single scan of the month column), each force expands to the span's months, and an
    anti-join against the store's distinct (force, month) pairs leaves the gaps.
    """
    span = history.select(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    candidates = forces.select(
        F.col("id").alias("force_id"),
        F.explode(month_start_sequence(span.getField("first"), span.getField("last"))).alias("start"),
    ).select("force_id", F.date_format("start", MONTH_FORMAT).alias("month"))
    present = history.select("force_id", "month").distinct()
    return candidates.join(present, on=["force_id", "month"], how="left_anti")


# Parsed payloads: element count for JSON arrays and whether each required key appears somewhere.
_PARSED_PAYLOADS_SQL = """
parsed AS (
  SELECT p.*,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_array_length(body) END AS n
  FROM stop_payloads p
),
elements AS (
  SELECT fetch_id, e.ord - 1 AS record_no, e.elem
  FROM parsed, LATERAL (SELECT unnest(from_json(body, '["JSON"]')) AS elem,
                               generate_subscripts(from_json(body, '["JSON"]'), 1) AS ord) e
  WHERE n IS NOT NULL
),
key_presence AS (
  SELECT fetch_id,
         bool_or(list_contains(json_keys(elem), 'type')) AND bool_or(list_contains(json_keys(elem), 'outcome'))
         AND bool_or(list_contains(json_keys(elem), 'officer_defined_ethnicity'))
         AND bool_or(list_contains(json_keys(elem), 'age_range')) AS has_all
  FROM elements GROUP BY fetch_id
),
statuses AS (
  SELECT parsed.*,
         CASE WHEN body IS NULL THEN 'fetch_error'
              WHEN n IS NULL THEN 'malformed'
              WHEN n = 0 THEN 'empty'
              WHEN NOT coalesce(has_all, false) THEN 'missing_field'
              ELSE 'ok' END AS status
  FROM parsed LEFT JOIN key_presence USING (fetch_id)
)"""

PAYLOAD_STATUSES_SQL = f"""
WITH {_PARSED_PAYLOADS_SQL}
SELECT fetch_id, run_id, force_id, month, status,
       CAST(CASE WHEN status IN ('ok', 'missing_field') THEN n ELSE 0 END AS BIGINT) AS records
FROM statuses
"""

_INGESTED_SQL = f"""{_PARSED_PAYLOADS_SQL},
best AS (
  SELECT month, arg_max(run_id, (run_at, run_id)) AS run_id FROM statuses WHERE status = 'ok' GROUP BY month
),
ingested AS (
  SELECT s.force_id, s.month, e.elem ->> 'type' AS type,
         coalesce(e.elem ->> 'officer_defined_ethnicity', 'Uknown') AS officer_defined_ethnicity,
         coalesce(e.elem ->> 'age_range', 'Uknown') AS age_range,
         CASE WHEN (e.elem ->> 'outcome') IS NOT DISTINCT FROM '' AND json_type(e.elem -> 'outcome') = 'VARCHAR'
              THEN 'No outcome' ELSE 'Outcome' END AS outcome_class
  FROM statuses s JOIN best b ON b.month = s.month AND b.run_id = s.run_id
  JOIN elements e ON e.fetch_id = s.fetch_id
  WHERE s.status = 'ok'
)"""

INGEST_STOP_MONTH_SQL = f"WITH {_INGESTED_SQL} SELECT * FROM ingested"

# Force statistics of each month's latest usable run, over all runs and as of the end of each run month.
_STATS_COLUMNS_SQL = """
       count(*) AS total_starts_and_stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS total_outcomes,
       count(*) FILTER (WHERE type = 'Person search') * 100.0 / count(*) AS person_search_percentage,
       count(*) FILTER (WHERE type = 'Vehicle search') * 100.0 / count(*) AS vehicle_search_percentage,
       count(*) FILTER (WHERE type = 'Person and Vehicle search') * 100.0 / count(*) AS person_vehicle_search_percentage
"""
INGESTED_FORCE_STATS_SQL = f"WITH {_INGESTED_SQL} SELECT force_id, {_STATS_COLUMNS_SQL} FROM ingested GROUP BY force_id"
MONTHLY_SNAPSHOTS_SQL = f"""
WITH {_PARSED_PAYLOADS_SQL},
labels AS (SELECT DISTINCT strftime(run_at, '%Y-%m') AS label FROM stop_payloads),
held AS (
  SELECT label, month, arg_max(run_id, (run_at, run_id)) AS run_id
  FROM statuses JOIN labels ON strftime(run_at, '%Y-%m') <= label WHERE status = 'ok' GROUP BY ALL
),
stops AS (
  SELECT h.label, s.force_id, e.elem ->> 'type' AS type,
         CASE WHEN (e.elem ->> 'outcome') IS NOT DISTINCT FROM '' AND json_type(e.elem -> 'outcome') = 'VARCHAR'
              THEN 'No outcome' ELSE 'Outcome' END AS outcome_class
  FROM statuses s JOIN held h ON h.month = s.month AND h.run_id = s.run_id
  JOIN elements e ON e.fetch_id = s.fetch_id
  WHERE s.status = 'ok'
)
SELECT label, force_id, {_STATS_COLUMNS_SQL} FROM stops GROUP BY label, force_id
"""

RECONCILE_STORE_WITH_FEED_SQL = f"""
WITH {_INGESTED_SQL},
sides AS (
  SELECT force_id, month, type, officer_defined_ethnicity, age_range, outcome_class, 1 AS s, 0 AS f FROM stop_history
  UNION ALL SELECT *, 0, 1 FROM ingested
),
counts AS (SELECT * EXCLUDE (s, f), sum(s) AS s, sum(f) AS f FROM sides GROUP BY ALL)
SELECT force_id, month, CAST(sum(s) AS BIGINT) AS stored, CAST(sum(f) AS BIGINT) AS fetched, CAST(sum(least(s, f)) AS BIGINT) AS matching
FROM counts WHERE month IN (SELECT month FROM ingested) GROUP BY force_id, month
"""

INGEST_RUN_REPORT_SQL = f"""
WITH {_INGESTED_SQL}
SELECT r.run_id, r.month, r.fetches, r.usable, r.records, r.fetches - r.usable AS dropped,
       coalesce(b.run_id = r.run_id, false) AS defines_month
FROM (
  SELECT run_id, min(month) AS month, count(*) AS fetches,
         count(*) FILTER (WHERE status = 'ok') AS usable,
         CAST(coalesce(sum(n) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS records
  FROM statuses GROUP BY run_id
) r LEFT JOIN best b ON b.month = r.month
"""

MERGE_MONTH_INTO_HISTORY_SQL = f"""
WITH {_INGESTED_SQL}
SELECT force_id, month, type, officer_defined_ethnicity, age_range, outcome_class
FROM stop_history WHERE month NOT IN (SELECT month FROM ingested)
UNION ALL
SELECT * FROM ingested
"""

REFRESH_STATS_AFTER_INGEST_SQL = f"""
WITH merged AS ({MERGE_MONTH_INTO_HISTORY_SQL})
SELECT force_id,
       count(*) AS total_starts_and_stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS total_outcomes,
       CAST(count(*) FILTER (WHERE type = 'Person search') AS DOUBLE) * 100 / count(*) AS person_search_percentage,
       CAST(count(*) FILTER (WHERE type = 'Vehicle search') AS DOUBLE) * 100 / count(*) AS vehicle_search_percentage,
       CAST(count(*) FILTER (WHERE type = 'Person and Vehicle search') AS DOUBLE) * 100 / count(*)
         AS person_vehicle_search_percentage
FROM merged GROUP BY force_id
"""

STOP_RECORD_ANOMALIES_SQL = f"""
WITH {_PARSED_PAYLOADS_SQL}
SELECT p.fetch_id, CAST(p.n AS BIGINT) AS records,
       count(e.elem) FILTER (WHERE (substr(e.elem ->> 'datetime', 1, 7) = p.month) IS NOT TRUE) AS outside_month,
       count(e.elem) FILTER (WHERE (e.elem ->> 'location') IS NULL) AS no_location,
       count(e.elem) FILTER (WHERE NOT list_contains(json_keys(e.elem), 'officer_defined_ethnicity')) AS no_ethnicity
FROM parsed p LEFT JOIN elements e ON e.fetch_id = p.fetch_id
WHERE p.n IS NOT NULL
GROUP BY p.fetch_id, p.n
"""

REPORTING_MONTH_SQL = """
SELECT run_id, run_at, month, default_month, coalesce(month = default_month, false) AS on_default FROM (
  SELECT run_id, min(run_at) AS run_at, min(month) AS month,
         strftime(date_trunc('month', min(run_at)) - INTERVAL 2 MONTH, '%Y-%m') AS default_month
  FROM stop_payloads GROUP BY run_id
)
"""

FORCE_MONTH_GAPS_SQL = """
WITH span AS (
  SELECT strftime(d, '%Y-%m') AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM stop_history) s,
       LATERAL unnest(generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH)) t(d)
)
SELECT f.id AS force_id, span.month
FROM force_directory f, span
WHERE NOT EXISTS (SELECT 1 FROM stop_history h WHERE h.force_id = f.id AND h.month = span.month)
"""


def stop_location_density(parsed: DataFrame, per_degree: int = 100) -> DataFrame:
    """Stops per month and grid cell, from the records each month's defining run keeps.

    Only records whose location carries decimal latitude and longitude text are placed; cells
    are computed exactly on that text, as for crimes.
    """
    location = F.from_json(F.col("r").getItem("location"), LOCATION_SCHEMA)
    lat, lng = location.getField("latitude"), location.getField("longitude")
    is_placed = placed(lat, lng)
    counts = count_usable_records(
        parsed,
        lat_cell=F.when(is_placed, grid_cell(lat, per_degree)),
        lng_cell=F.when(is_placed, grid_cell(lng, per_degree)),
    )
    # Unplaced records are dropped only now: a run without any placed one can still define its month.
    cells = of_defining_runs(counts).where(F.col("lat_cell").isNotNull())
    return cells.groupBy("month", "lat_cell", "lng_cell").agg(F.sum("n").alias("stops"))


STOP_LOCATION_DENSITY_SQL = f"""
WITH {_INGESTED_SQL},
located AS (
  SELECT s.month, e.elem -> 'location' ->> 'latitude' AS lat, e.elem -> 'location' ->> 'longitude' AS lng
  FROM statuses s JOIN best b ON b.month = s.month AND b.run_id = s.run_id
  JOIN elements e ON e.fetch_id = s.fetch_id
  WHERE s.status = 'ok'
)
SELECT month,
       CAST(floor(CAST(lat AS DECIMAL(38, 12)) * 100) AS BIGINT) AS lat_cell,
       CAST(floor(CAST(lng AS DECIMAL(38, 12)) * 100) AS BIGINT) AS lng_cell,
       count(*) AS stops
FROM located
WHERE regexp_full_match(lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(lng, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
GROUP BY ALL
"""


def _outcome_rates(parsed: DataFrame, *fields: str) -> DataFrame:
    """Per force and record ``fields``: stops, stops with an outcome and the rate, from defining runs."""
    r = F.col("r")
    counts = count_usable_records(
        parsed, outcome_class=classify_outcome(r.getItem("outcome")), **{field: r.getItem(field) for field in fields}
    )
    return (
        of_defining_runs(counts)
        .groupBy("force_id", *fields)
        .agg(
            F.sum("n").alias("stops"),
            F.sum(F.when(F.col("outcome_class") == OUTCOME, F.col("n")).otherwise(0)).alias("outcomes"),
        )
        .withColumn("outcome_rate", F.col("outcomes") / F.col("stops"))
    )


def stop_outcomes_by_legislation(parsed: DataFrame) -> DataFrame:
    """Outcome rates per force, legislation and object of search (fields the six-column store drops)."""
    return _outcome_rates(parsed, "legislation", "object_of_search")


STOP_OUTCOMES_BY_LEGISLATION_SQL = f"""
WITH {_INGESTED_SQL},
kept AS (
  SELECT s.force_id, e.elem ->> 'legislation' AS legislation, e.elem ->> 'object_of_search' AS object_of_search,
         CASE WHEN (e.elem ->> 'outcome') IS NOT DISTINCT FROM '' AND json_type(e.elem -> 'outcome') = 'VARCHAR'
              THEN 'No outcome' ELSE 'Outcome' END AS outcome_class
  FROM statuses s JOIN best b ON b.month = s.month AND b.run_id = s.run_id
  JOIN elements e ON e.fetch_id = s.fetch_id
  WHERE s.status = 'ok'
)
SELECT force_id, legislation, object_of_search, count(*) AS stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS outcomes,
       CAST(count(*) FILTER (WHERE outcome_class = 'Outcome') AS DOUBLE) / count(*) AS outcome_rate
FROM kept GROUP BY force_id, legislation, object_of_search
"""


FLATTEN_STOP_RECORDS_SQL = f"""
WITH {_PARSED_PAYLOADS_SQL}
SELECT p.fetch_id, CAST(e.record_no AS INT) AS record_no, p.force_id, p.month,
       e.elem ->> 'type' AS type, e.elem ->> 'outcome' AS outcome,
       e.elem ->> 'officer_defined_ethnicity' AS officer_defined_ethnicity, e.elem ->> 'age_range' AS age_range,
       e.elem ->> 'gender' AS gender, e.elem ->> 'legislation' AS legislation,
       e.elem ->> 'object_of_search' AS object_of_search,
       CAST(e.elem ->> 'involved_person' AS BOOLEAN) AS involved_person, e.elem ->> 'datetime' AS datetime,
       e.elem -> 'location' ->> 'latitude' AS latitude, e.elem -> 'location' ->> 'longitude' AS longitude,
       CAST(e.elem -> 'location' -> 'street' ->> 'id' AS BIGINT) AS street_id,
       e.elem -> 'location' -> 'street' ->> 'name' AS street_name
FROM parsed p JOIN elements e ON e.fetch_id = p.fetch_id
"""


def stop_outcomes_by_age_and_gender(parsed: DataFrame) -> DataFrame:
    """Outcome rates per force, age range and gender (gender is one of the fields the store drops)."""
    return _outcome_rates(parsed, "age_range", "gender")


STOP_OUTCOMES_BY_AGE_AND_GENDER_SQL = f"""
WITH {_INGESTED_SQL},
kept AS (
  SELECT s.force_id, e.elem ->> 'age_range' AS age_range, e.elem ->> 'gender' AS gender,
         CASE WHEN (e.elem ->> 'outcome') IS NOT DISTINCT FROM '' AND json_type(e.elem -> 'outcome') = 'VARCHAR'
              THEN 'No outcome' ELSE 'Outcome' END AS outcome_class
  FROM statuses s JOIN best b ON b.month = s.month AND b.run_id = s.run_id
  JOIN elements e ON e.fetch_id = s.fetch_id
  WHERE s.status = 'ok'
)
SELECT force_id, age_range, gender, count(*) AS stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS outcomes,
       CAST(count(*) FILTER (WHERE outcome_class = 'Outcome') AS DOUBLE) / count(*) AS outcome_rate
FROM kept GROUP BY force_id, age_range, gender
"""

MONTH_RESTATEMENTS_SQL = f"""
WITH {_PARSED_PAYLOADS_SQL},
runs AS (
  SELECT month, run_id, lag(run_id) OVER (PARTITION BY month ORDER BY run_at, run_id) AS previous_run_id
  FROM (SELECT DISTINCT month, run_at, run_id FROM statuses WHERE status = 'ok')
),
stops AS (
  SELECT month, run_id, force_id, CAST(sum(n) AS BIGINT) AS n FROM statuses WHERE status = 'ok' GROUP BY ALL
),
pairs AS (
  SELECT r.month, r.run_id, r.previous_run_id, s.force_id,
         CAST(coalesce(sum(s.n) FILTER (WHERE s.run_id = r.previous_run_id), 0) AS BIGINT) AS previous_stops,
         CAST(coalesce(sum(s.n) FILTER (WHERE s.run_id = r.run_id), 0) AS BIGINT) AS stops
  FROM runs r JOIN stops s ON s.month = r.month AND s.run_id IN (r.run_id, r.previous_run_id)
  WHERE r.previous_run_id IS NOT NULL GROUP BY ALL
)
SELECT month, run_id, force_id, previous_run_id, previous_stops, stops, stops - previous_stops AS change FROM pairs
"""
