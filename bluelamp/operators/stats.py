"""Stop-and-search statistics per force (and per force and month).

All reports are single ``groupBy`` aggregates: one scan of the stop store and one shuffle of
partial aggregates, so a hot force never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.functions.months import month_index
from bluelamp.functions.stops import OUTCOME, SEARCH_TYPE_SHARES

STATS_COLUMNS = (
    "total_starts_and_stops",
    "total_outcomes",
    "person_search_percentage",
    "vehicle_search_percentage",
    "person_vehicle_search_percentage",
)


def _stops() -> Column:
    return F.count(F.lit(1))


def _outcomes() -> Column:
    return F.count_if(F.col("outcome_class") == F.lit(OUTCOME))


def stats_aggregates() -> list[Column]:
    """Stops, stops with an outcome and the share of each exact search type among all stops."""
    shares = [
        (F.count_if(F.col("type") == F.lit(label)) * F.lit(100.0) / _stops()).alias(name)
        for name, label in SEARCH_TYPE_SHARES
    ]
    return [_stops().alias("total_starts_and_stops"), _outcomes().alias("total_outcomes"), *shares]


def count_stops(stops: DataFrame, by: str | list[str] = "force_id") -> DataFrame:
    """Stops per key, repeated rows each counting."""
    return stops.groupBy(by).agg(_stops().alias("total_starts_and_stops"))


def count_outcomes(stops: DataFrame, by: str | list[str] = "force_id") -> DataFrame:
    """Stops classed 'Outcome' per key (0 when none)."""
    return stops.groupBy(by).agg(_outcomes().alias("total_outcomes"))


def type_percentages(stops: DataFrame, by: str | list[str] = "force_id") -> DataFrame:
    """Share of each exact search type among all of a key's stops."""
    return stops.groupBy(by).agg(*stats_aggregates()[2:])


def join_metrics(base: DataFrame, *others: DataFrame, on: str | list[str] = "force_id") -> DataFrame:
    """Left-join per-key metric tables onto a base table (each side already aggregated)."""
    out = base
    for other in others:
        out = out.join(other, on=on, how="left")
    return out


def force_stats(stops: DataFrame) -> DataFrame:
    """One row per force over all months; forces without stops are absent."""
    return stops.groupBy("force_id").agg(*stats_aggregates())


def force_stats_of_counts(groups: DataFrame, *by: str) -> DataFrame:
    """``force_stats`` from stops already counted (``n``) per type, outcome class and more; also per ``by``."""
    def counted(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    shares = [
        (counted(F.col("type") == label) * F.lit(100.0) / F.sum("n")).alias(name) for name, label in SEARCH_TYPE_SHARES
    ]
    return groups.groupBy(*by, "force_id").agg(
        F.sum("n").alias("total_starts_and_stops"),
        counted(F.col("outcome_class") == OUTCOME).alias("total_outcomes"),
        *shares,
    )


def stops_per_officer(stops: DataFrame, headcount: DataFrame) -> DataFrame:
    """Stops per officer for each force and month that has stops or a headcount.

    No other month's headcount stands in for a missing one; without officers there is no rate. Repeated
    rows of a force and month are copies.
    """
    counted = stops.groupBy("force_id", "month").agg(_stops().alias("stops"))
    officers = headcount.select("force_id", "month", "officers").dropDuplicates(["force_id", "month"])
    both = counted.join(officers, on=["force_id", "month"], how="full")
    return both.select(
        "force_id",
        "month",
        F.coalesce("stops", F.lit(0)).alias("stops"),
        "officers",
        F.when(F.col("officers") != 0, F.coalesce("stops", F.lit(0)) / F.col("officers")).alias("stops_per_officer"),
    )


STOPS_PER_OFFICER_SQL = """
SELECT force_id, month, coalesce(s.stops, 0) AS stops, h.officers,
       CASE WHEN h.officers <> 0 THEN coalesce(s.stops, 0) / CAST(h.officers AS DOUBLE) END AS stops_per_officer
FROM (SELECT force_id, month, count(*) AS stops FROM stop_history GROUP BY ALL) s
FULL JOIN force_headcount h USING (force_id, month)
"""


def monthly_force_stats(stops: DataFrame) -> DataFrame:
    """The same report per force and month, for trends and restated months."""
    return stops.groupBy("force_id", "month").agg(*stats_aggregates())


def count_forces(stops: DataFrame, key: str = "force_id") -> DataFrame:
    """Number of distinct force ids, compared byte for byte."""
    return stops.select(key).distinct().agg(F.count(F.col(key)).alias("forces"))


def demographic_breakdown(stops: DataFrame) -> DataFrame:
    """Stops per force, ethnicity and age range with each group's share of the force's stops.

    The window runs over the aggregated groups (a few dozen per force), never over raw stops.
    """
    groups = stops.groupBy("force_id", "officer_defined_ethnicity", "age_range").agg(_stops().alias("stops"))
    per_force = Window.partitionBy("force_id")
    return groups.withColumn("share", F.col("stops") * F.lit(100.0) / F.sum("stops").over(per_force))


def outcome_rate_by_type(stops: DataFrame) -> DataFrame:
    """Per force and exact search type: stops, stops with an outcome and the outcome rate."""
    return (
        stops.groupBy("force_id", "type")
        .agg(_stops().alias("stops"), _outcomes().alias("outcomes"))
        .withColumn("outcome_rate", F.col("outcomes") / F.col("stops"))
    )


def stats_document(stats: DataFrame, *keep: str) -> DataFrame:
    """Each statistics row as a JSON document keyed by its force id, nulls written as JSON null; also the columns ``keep``."""
    body = F.struct(
        F.col("total_starts_and_stops"),
        F.col("total_outcomes"),
        F.struct(
            F.col("person_search_percentage").alias("person_search"),
            F.col("vehicle_search_percentage").alias("vehicle_search"),
            F.col("person_vehicle_search_percentage").alias("person_vehicle_search"),
        ).alias("type_percentages"),
    )
    document = F.to_json(F.create_map(F.col("force_id"), body), {"ignoreNullFields": "false"})
    return stats.select(*keep, "force_id", F.when(F.col("force_id").isNotNull(), document).alias("document"))


FORCE_STATS_SQL = """
SELECT force_id,
       count(*) AS total_starts_and_stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS total_outcomes,
       count(*) FILTER (WHERE type = 'Person search') * 100.0 / count(*) AS person_search_percentage,
       count(*) FILTER (WHERE type = 'Vehicle search') * 100.0 / count(*) AS vehicle_search_percentage,
       count(*) FILTER (WHERE type = 'Person and Vehicle search') * 100.0 / count(*) AS person_vehicle_search_percentage
FROM stop_history
GROUP BY force_id
"""

MONTHLY_FORCE_STATS_SQL = """
SELECT force_id, month,
       count(*) AS total_starts_and_stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS total_outcomes,
       count(*) FILTER (WHERE type = 'Person search') * 100.0 / count(*) AS person_search_percentage,
       count(*) FILTER (WHERE type = 'Vehicle search') * 100.0 / count(*) AS vehicle_search_percentage,
       count(*) FILTER (WHERE type = 'Person and Vehicle search') * 100.0 / count(*) AS person_vehicle_search_percentage
FROM stop_history
GROUP BY force_id, month
"""

COUNT_FORCES_SQL = "SELECT count(DISTINCT force_id) AS forces FROM stop_history"

DEMOGRAPHIC_BREAKDOWN_SQL = """
SELECT force_id, officer_defined_ethnicity, age_range, count(*) AS stops,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY force_id) AS share
FROM stop_history
GROUP BY force_id, officer_defined_ethnicity, age_range
"""

OUTCOME_RATE_BY_TYPE_SQL = """
SELECT force_id, type, count(*) AS stops,
       count(*) FILTER (WHERE outcome_class = 'Outcome') AS outcomes,
       CAST(count(*) FILTER (WHERE outcome_class = 'Outcome') AS DOUBLE) / count(*) AS outcome_rate
FROM stop_history
GROUP BY force_id, type
"""


def stop_trends(stops: DataFrame) -> DataFrame:
    """Per force and month: stops, stops in the calendar month before (null when none were
    stored) and the change. Both sides of the join are already aggregated per force and month."""
    monthly = stops.groupBy("force_id", "month").agg(_stops().alias("stops")).withColumn(
        "_m", month_index(F.col("month"))
    )
    previous = monthly.select("force_id", (F.col("_m") + 1).alias("_m"), F.col("stops").alias("previous_stops"))
    return monthly.join(previous, on=["force_id", "_m"], how="left").select(
        "force_id", "month", "stops", "previous_stops", (F.col("stops") - F.col("previous_stops")).alias("change")
    )


STOP_TRENDS_SQL = """
WITH monthly AS (
  SELECT force_id, month, count(*) AS stops,
         CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT) AS m
  FROM stop_history GROUP BY force_id, month
)
SELECT a.force_id, a.month, a.stops, b.stops AS previous_stops, a.stops - b.stops AS change
FROM monthly a LEFT JOIN monthly b ON b.force_id = a.force_id AND b.m = a.m - 1
"""
