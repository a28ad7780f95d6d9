"""Crime search and crime analytics jobs over ``crime_reports`` and ``crime_outcomes``.

Area searches take their parameters as arguments; the defaults describe a 1 km circle and a
concave boundary around one city centre, used when a job is run without arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.operators import clustering, crime_documents, places
from bluelamp.operators import crimes as ops
from bluelamp.operators import ingest as ingest_ops
from bluelamp.session import path_exists, run_dir, shared_dir
from bluelamp.sources.crime_store import scan_crimes_by_place, sink_crimes_by_place
from bluelamp.sources.tables import read_table

# Default search point (decimal degrees) and radius in metres.
DEFAULT_LAT = 52.63
DEFAULT_LNG = -1.13
DEFAULT_RADIUS_M = 1000.0

# Default search boundary: a concave pentagon of (lat, lng) vertices, closed implicitly.
DEFAULT_POLYGON = (
    (52.6100003, -1.1500007),
    (52.6100003, -1.1100001),
    (52.6500009, -1.1100001),
    (52.6300002, -1.1300004),
    (52.6500009, -1.1500007),
)


def _crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_reports")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_outcomes")


def place_ordered_crimes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """All crimes from a store in order of place, which is written once and then reused.

    ``crimes_near_point``, ``crimes_in_polygon``, ``crime_search`` and ``outcomes_in_area`` of
    ``bluelamp.operators.crimes`` read only the searched area of it.
    """
    store = store or f"{run_dir(spark, 'place_ordered_crimes')}/crimes"
    if not path_exists(spark, f"{store}/_SUCCESS"):
        sink_crimes_by_place(_crimes(spark, data_dir), store)
    return scan_crimes_by_place(spark, store)


def search_stored_crimes(
    spark: SparkSession, data_dir: str, lat: float = DEFAULT_LAT, lng: float = DEFAULT_LNG,
    radius_m: float = DEFAULT_RADIUS_M, store: str | None = None,
) -> DataFrame:
    """``crimes_near_point`` over the place-ordered store: repeated searches skip most of the crimes."""
    return ops.crimes_near_point(place_ordered_crimes(spark, data_dir, store), lat, lng, radius_m)


def crimes_by_month(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Crimes of one month (exact text), or every crime when no month is given."""
    return ops.crimes_by_month(_crimes(spark, data_dir), date)


def crimes_near_point(
    spark: SparkSession, data_dir: str, lat: float = DEFAULT_LAT, lng: float = DEFAULT_LNG,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Placed crimes within ``radius_m`` metres (haversine) of the point, with their distance."""
    return ops.crimes_near_point(_crimes(spark, data_dir), lat, lng, radius_m)


def crimes_in_polygon(spark: SparkSession, data_dir: str, poly=DEFAULT_POLYGON) -> DataFrame:
    """Placed crimes inside the boundary by the even-odd rule on planar coordinates."""
    return ops.crimes_in_polygon(_crimes(spark, data_dir), poly)


def crime_search(spark: SparkSession, data_dir: str, lat=None, lng=None, radius_m=None, poly=None,
                 date=None) -> DataFrame:
    """The crime-list endpoint in bulk: optional point, boundary and month filters, combined with AND."""
    return ops.crime_search(_crimes(spark, data_dir), lat, lng, radius_m, poly, date)


def outcomes_by_month(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Outcome rows of their own month (all when absent), each carrying its crime's fields."""
    return ops.outcomes_by_month(_outcomes(spark, data_dir), _crimes(spark, data_dir), date)


def outcomes_in_area(
    spark: SparkSession, data_dir: str, lat: float | None = DEFAULT_LAT, lng: float | None = DEFAULT_LNG,
    radius_m: float | None = DEFAULT_RADIUS_M, poly=None, date: str | None = None,
) -> DataFrame:
    """Outcomes whose placed crime lies near the point (default) or inside ``poly``."""
    if poly is not None:
        lat = lng = radius_m = None
    return ops.outcomes_in_area(_outcomes(spark, data_dir), _crimes(spark, data_dir), lat, lng, radius_m, poly, date)


def crime_counts_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per month and category."""
    return ops.crime_counts_by_category_month(_crimes(spark, data_dir))


def outcome_lag_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime category: outcomes and their lag in months after the crime's month."""
    return ops.outcome_lag_by_category(_outcomes(spark, data_dir), _crimes(spark, data_dir))


def approx_outcome_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile outcome lag per crime category."""
    return ops.approx_outcome_lag_quantiles(_outcomes(spark, data_dir), _crimes(spark, data_dir))


def latest_outcome_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime's current outcome and the number of its outcome rows."""
    return ops.latest_outcome_per_crime(_outcomes(spark, data_dir))


def crimes_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes with no outcome row at all."""
    return ops.crimes_without_outcome(_crimes(spark, data_dir), _outcomes(spark, data_dir))


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows whose crime is missing, per crime id."""
    return ops.orphan_outcomes(_outcomes(spark, data_dir), _crimes(spark, data_dir))


def street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten streets with most crimes in each month."""
    return ops.street_hotspots(_crimes(spark, data_dir))


def crime_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed crimes per month on a 0.01-degree grid."""
    return ops.crime_grid_density(_crimes(spark, data_dir))


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct streets with crimes per month (sketch, exact for small months)."""
    return ops.approx_distinct_streets(_crimes(spark, data_dir))


_PLACED_SQL = """regexp_full_match(latitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(longitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"""

# Haversine distance from the default point, for crimes with placed coordinates.
CRIMES_NEAR_DEFAULT_POINT_SQL = f"""
SELECT id, month, distance_m FROM (
  SELECT id, month,
         2 * 6371008.8 * asin(sqrt(
             pow(sin(radians(CAST(latitude AS DOUBLE) - {DEFAULT_LAT}) / 2), 2)
           + cos(radians(CAST(latitude AS DOUBLE))) * cos(radians({DEFAULT_LAT}))
             * pow(sin(radians(CAST(longitude AS DOUBLE) - ({DEFAULT_LNG})) / 2), 2))) AS distance_m
  FROM crime_reports WHERE {_PLACED_SQL}
) WHERE distance_m <= {DEFAULT_RADIUS_M}
"""


def _polygon_sql(poly) -> str:
    terms = []
    n = len(poly)
    for i, (alat, alng) in enumerate(poly):
        blat, blng = poly[(i + 1) % n]
        if alat == blat:
            continue
        terms.append(
            f"CASE WHEN (({alat} > lat) <> ({blat} > lat)) AND "
            f"({alng} + (lat - {alat}) * ({blng} - ({alng})) / ({blat} - {alat}) > lng) THEN 1 ELSE 0 END"
        )
    return " + ".join(terms)


# Even-odd rule over the default boundary's edges.
CRIMES_IN_DEFAULT_POLYGON_SQL = f"""
SELECT id, month FROM (
  SELECT id, month, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lng
  FROM crime_reports WHERE {_PLACED_SQL}
) WHERE ({_polygon_sql(DEFAULT_POLYGON)}) % 2 = 1
"""

OUTCOMES_BY_MONTH_SQL = """
SELECT o.crime_id, o.category_code, o.category_name, o.date, o.person_id,
       c.category AS crime_category, c.month AS crime_month, c.latitude, c.longitude,
       c.street_id, c.street_name, c.persistent_id
FROM crime_outcomes o LEFT JOIN crime_reports c ON c.id = o.crime_id
"""

# Outcomes whose crime lies within the default circle.
OUTCOMES_NEAR_DEFAULT_POINT_SQL = f"""
SELECT o.crime_id, o.category_code, o.category_name, o.date, o.person_id,
       c.category AS crime_category, c.month AS crime_month, c.latitude, c.longitude,
       c.street_id, c.street_name, c.persistent_id
FROM crime_outcomes o JOIN crime_reports c ON c.id = o.crime_id
WHERE c.id IN (SELECT id FROM ({CRIMES_NEAR_DEFAULT_POINT_SQL}))
"""


def crime_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 5, iterations: int = 10) -> DataFrame:
    """k-means hotspots per month; iterations checkpoint into the shared folder."""
    shared_dir(spark)
    return clustering.crime_hotspot_clusters(_crimes(spark, data_dir), k, iterations)


def crime_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime category, outcome rows per outcome category and their share."""
    return ops.crime_outcome_mix(_outcomes(spark, data_dir), _crimes(spark, data_dir))


def outcome_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime category and outcome month, how outcome rows split over outcome categories."""
    return ops.outcome_mix_by_month(_outcomes(spark, data_dir), _crimes(spark, data_dir))


def near_repeat_crimes(spark: SparkSession, data_dir: str, radius_m: float = 200.0) -> DataFrame:
    """For each crime, the previous month's crimes of its category close by."""
    return ops.near_repeat_crimes(_crimes(spark, data_dir), radius_m)


def crimes_awaiting_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month, the crimes still waiting for their first outcome."""
    return ops.crimes_awaiting_outcome(_crimes(spark, data_dir), _outcomes(spark, data_dir))


def publish_crime_documents(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every crime and outcome as one JSON document per line; return the published documents.

    One job writes ``kind=crime``, ``kind=outcome`` and, set aside, ``kind=unknown_crime`` for outcomes whose crime
    is missing.
    """
    root = output_root or run_dir(spark, "publish_crime_documents")
    made = crime_documents.crime_documents(_crimes(spark, data_dir), _outcomes(spark, data_dir))
    made.withColumnRenamed("document", "value").write.mode("errorifexists").partitionBy("kind").text(f"{root}/documents")
    published = read_crime_documents(spark, f"{root}/documents").where(F.col("kind") != crime_documents.UNKNOWN_CRIME)
    is_crime = F.col("kind") == crime_documents.CRIME

    def value(of_crime: str, of_outcome: str) -> Column:
        return F.when(is_crime, F.get_json_object("document", of_crime)).otherwise(F.get_json_object("document", of_outcome))

    return published.select("kind", value("$.month", "$.date").alias("month"), value("$.id", "$.crime.id").cast("long").alias("crime_id"), "document")


def read_crime_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ``kind`` and ``document`` of every published line."""
    return spark.read.schema("value STRING, kind STRING").text(path).select("kind", F.col("value").alias("document"))


def crime_series(spark: SparkSession, data_dir: str, radius_m: float = 100.0) -> DataFrame:
    """Near-repeat crimes joined into series through place and time."""
    shared_dir(spark)
    return places.crime_series(_crimes(spark, data_dir), radius_m)


def assign_crimes_to_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crime with the force whose stops lie nearest."""
    shared_dir(spark)
    stops = ingest_ops.stop_places(ingest_ops.parse_payloads(read_table(spark, data_dir, "stop_payloads")))
    return places.nearest_force(_crimes(spark, data_dir), stops)
