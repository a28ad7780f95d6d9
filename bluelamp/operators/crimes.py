"""Street-level crime search and crime/outcome analytics.

Filters are column predicates applied before any join; joins between crimes and outcomes are
equi-joins on the crime id (crime ids are unique, so outcomes never multiply). Per-month
rankings aggregate first and keep a partial top-k per partition before the shuffle by month,
so no month's streets meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.functions.geo import coordinate, grid_cell, haversine_m, inside_polygon, join_near, near_bounding_box, placed
from bluelamp.functions.months import MONTH_FORMAT, month_index, month_start_sequence, months_between_text

CRIME_COLUMNS = (
    "id",
    "category",
    "location_type",
    "latitude",
    "longitude",
    "street_id",
    "street_name",
    "context",
    "outcome_status",
    "persistent_id",
    "location_subtype",
    "month",
)

OUTCOME_COLUMNS = ("crime_id", "category_code", "category_name", "date", "person_id")

# Fields of the crime embedded in each outcome row, named as they appear there.
EMBEDDED_CRIME = (
    ("category", "crime_category"),
    ("month", "crime_month"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("street_id", "street_id"),
    ("street_name", "street_name"),
    ("persistent_id", "persistent_id"),
)

Polygon = Sequence[tuple[float, float]]


def _lat() -> Column:
    return coordinate(F.col("latitude"))


def _lng() -> Column:
    return coordinate(F.col("longitude"))


def is_placed() -> Column:
    """Both coordinates parse as decimal numbers."""
    return placed(F.col("latitude"), F.col("longitude"))


#: Number columns of a store laid out by place, null for crimes without a place.
STORED_PLACE = ("lat", "lng")


def stored_place(crimes: DataFrame) -> tuple[Column, Column] | None:
    """The coordinates as numbers, if ``crimes`` has them stored."""
    return tuple(map(F.col, STORED_PLACE)) if set(STORED_PLACE) <= set(crimes.columns) else None


def near_point(lat: float, lng: float, radius_m: float, at: tuple[Column, Column] | None = None) -> Column:
    """Placed and within ``radius_m`` metres (haversine) of the point; a box test runs first.

    Coordinates ``at`` hand, if stored as numbers, let the scan skip what lies outside the box.
    """
    own = at or (_lat(), _lng())
    near = near_bounding_box(*own, lat, lng, radius_m) & (haversine_m(*own, lat, lng) <= F.lit(float(radius_m)))
    return near if at else is_placed() & near


def in_polygon(poly: Polygon, at: tuple[Column, Column] | None = None) -> Column:
    """Placed and inside the boundary (even-odd rule, box test first)."""
    if at is None:
        return is_placed() & inside_polygon(_lat(), _lng(), poly)
    west = min(lng for _, lng in poly)
    return (at[1] >= F.lit(west - 1e-9)) & inside_polygon(*at, poly)


def crimes_by_month(crimes: DataFrame, date: str | None = None) -> DataFrame:
    """Crimes of one month (exact text match, pushed into the scan), or all when ``date`` is None."""
    return crimes if date is None else crimes.where(F.col("month") == F.lit(date))


def crimes_near_point(crimes: DataFrame, lat: float, lng: float, radius_m: float) -> DataFrame:
    """Id, month and haversine distance of placed crimes within ``radius_m`` of the point."""
    at = stored_place(crimes)
    distance = haversine_m(*(at or (_lat(), _lng())), lat, lng)
    return crimes.where(near_point(lat, lng, radius_m, at)).select("id", "month", distance.alias("distance_m"))


def crimes_in_polygon(crimes: DataFrame, poly: Polygon) -> DataFrame:
    """Id and month of placed crimes inside the boundary."""
    return crimes.where(in_polygon(poly, stored_place(crimes))).select("id", "month")


def search_predicate(
    lat: float | None = None,
    lng: float | None = None,
    radius_m: float | None = None,
    poly: Polygon | None = None,
    date: str | None = None,
    at: tuple[Column, Column] | None = None,
) -> Column:
    """AND of the given filters; no filter keeps every crime."""
    pred = F.lit(True)
    if lat is not None or lng is not None or radius_m is not None:
        if lat is None or lng is None or radius_m is None:
            raise ValueError("a point filter needs lat, lng and radius_m")
        pred = pred & near_point(lat, lng, radius_m, at)
    if poly is not None:
        pred = pred & in_polygon(poly, at)
    if date is not None:
        pred = pred & (F.col("month") == F.lit(date))
    return pred


def crime_search(crimes: DataFrame, lat=None, lng=None, radius_m=None, poly=None, date=None) -> DataFrame:
    """Crimes passing every given filter, columns unchanged; no filter keeps all."""
    return crimes.where(search_predicate(lat, lng, radius_m, poly, date, stored_place(crimes))).select(*CRIME_COLUMNS)


def _embedded(crimes: DataFrame) -> DataFrame:
    return crimes.select(F.col("id").alias("crime_id"), *[F.col(src).alias(dst) for src, dst in EMBEDDED_CRIME])


def outcomes_by_month(outcomes: DataFrame, crimes: DataFrame, date: str | None = None) -> DataFrame:
    """Outcome rows of their own month ``date`` (all when None), each with its crime's fields."""
    rows = outcomes if date is None else outcomes.where(F.col("date") == F.lit(date))
    return rows.select(*OUTCOME_COLUMNS).join(_embedded(crimes), on="crime_id", how="left")


def outcomes_in_area(
    outcomes: DataFrame,
    crimes: DataFrame,
    lat: float | None = None,
    lng: float | None = None,
    radius_m: float | None = None,
    poly: Polygon | None = None,
    date: str | None = None,
) -> DataFrame:
    """Outcomes whose placed crime is near the point or inside the polygon; optional outcome month."""
    if (poly is None) == (lat is None):
        raise ValueError("give either lat, lng and radius_m, or poly")
    at = stored_place(crimes)
    area = near_point(lat, lng, radius_m, at) if poly is None else in_polygon(poly, at)
    rows = outcomes if date is None else outcomes.where(F.col("date") == F.lit(date))
    return rows.select(*OUTCOME_COLUMNS).join(_embedded(crimes.where(area)), on="crime_id", how="inner")


def crime_counts_by_category_month(crimes: DataFrame) -> DataFrame:
    """Crimes per (month, category), compared byte for byte."""
    return crimes.groupBy("month", "category").agg(F.count(F.lit(1)).alias("crimes"))


def _crime_months(crimes: DataFrame) -> DataFrame:
    return crimes.select(F.col("id").alias("crime_id"), "category", F.col("month").alias("crime_month"))


def _lags(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """One row per outcome row whose crime exists: its crime's category and the lag in months."""
    joined = outcomes.select("crime_id", "date").join(_crime_months(crimes), on="crime_id", how="inner")
    return joined.select("category", months_between_text(F.col("crime_month"), F.col("date")).alias("lag"))


def outcome_lag_by_category(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per crime category: outcomes and their lag in calendar months after the crime's month.

    Outcome rows are counted per (crime, outcome month) before the join, so a crime with very
    many outcome rows reaches the join as a handful of weighted rows.
    """
    weighted = outcomes.groupBy("crime_id", "date").agg(F.count(F.lit(1)).alias("n"))
    joined = weighted.join(_crime_months(crimes), on="crime_id", how="inner").withColumn(
        "lag", months_between_text(F.col("crime_month"), F.col("date"))
    )
    return joined.groupBy("category").agg(
        F.sum("n").alias("outcomes"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum(F.when(F.col("lag").isNotNull(), F.col("n")))).alias("mean_lag"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def approx_outcome_lag_quantiles(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Median and 90th percentile outcome lag per crime category.

    Lags are whole months within the store's span, so a per-(category, lag) histogram is tiny:
    outcome rows are counted per (crime, month) before the join, then per (category, lag), and
    each quantile is the least lag whose running count reaches its share of the category's rows.
    The result is exact, which is well inside the allowed rank error, and no step holds more
    than one category's histogram.
    """
    weighted = outcomes.groupBy("crime_id", "date").agg(F.count(F.lit(1)).alias("n"))
    lags = weighted.join(_crime_months(crimes), on="crime_id", how="inner").select(
        "category", months_between_text(F.col("crime_month"), F.col("date")).alias("lag"), "n"
    )
    hist = lags.where(F.col("lag").isNotNull()).groupBy("category", "lag").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("category").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumns(
        {"cum": F.sum("n").over(running), "total": F.sum("n").over(Window.partitionBy("category"))}
    )
    return ranked.groupBy("category").agg(
        F.min(F.when(F.col("cum") >= F.col("total") * 0.5, F.col("lag"))).cast("int").alias("median_lag"),
        F.min(F.when(F.col("cum") >= F.col("total") * 0.9, F.col("lag"))).cast("int").alias("p90_lag"),
    )


def latest_outcome_per_crime(outcomes: DataFrame) -> DataFrame:
    """Each crime's latest outcome (greatest date; then least category_code; then least person_id,
    null last) and the number of its outcome rows. One partial aggregate, safe under hot crimes."""
    # Newest month first; text that is not yyyy-MM sorts after every real month.
    order = F.struct(
        F.coalesce(-month_index(F.col("date")), F.lit(1 << 40)).alias("newest"),
        F.col("date").alias("date_text"),
        F.col("category_code"),
        F.col("person_id").isNull().alias("no_person"),
        F.col("person_id"),
        F.col("category_name"),
    )
    chosen = F.struct("category_code", "category_name", "date", "person_id")
    agg = outcomes.groupBy("crime_id").agg(
        F.min_by(chosen, order).alias("c"), F.count(F.lit(1)).alias("outcome_rows")
    )
    return agg.select("crime_id", "c.category_code", "c.category_name", "c.date", "c.person_id", "outcome_rows")


def crimes_without_outcome(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Crimes whose id appears in no outcome row."""
    ids = outcomes.select(F.col("crime_id").alias("id")).distinct()
    return crimes.select("id", "category", "month").join(ids, on="id", how="left_anti")


def orphan_outcomes(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Outcome rows whose crime is missing, aggregated per crime id before the anti-join."""
    per_crime = outcomes.groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("outcome_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_crime.join(crimes.select(F.col("id").alias("crime_id")), on="crime_id", how="left_anti")


def street_hotspots(crimes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` streets by crimes in each month (ties by street id), with the least street name.

    Streets are aggregated per month first; the rank filter lets Spark insert a partial
    group limit before the shuffle by month, so each month's final window receives at most
    ``top`` rows from every partition, however many streets the month has.
    """
    per_street = (
        crimes.where(F.col("street_id").isNotNull())
        .groupBy("month", "street_id")
        .agg(F.count(F.lit(1)).alias("crimes"), F.min("street_name").alias("street_name"))
    )
    order = [F.col("crimes").desc(), F.col("street_id").asc()]
    ranked = per_street.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "street_id", "street_name", "crimes")


def crime_grid_density(crimes: DataFrame, per_degree: int = 100) -> DataFrame:
    """Placed crimes per month and grid cell, cells computed exactly on the decimal text."""
    cells = crimes.where(is_placed()).select(
        "month", grid_cell(F.col("latitude"), per_degree).alias("lat_cell"),
        grid_cell(F.col("longitude"), per_degree).alias("lng_cell"),
    )
    return cells.groupBy("month", "lat_cell", "lng_cell").agg(F.count(F.lit(1)).alias("crimes"))


def approx_distinct_streets(crimes: DataFrame) -> DataFrame:
    """Distinct streets per month, with no error: partial aggregation shrinks every partition to its
    distinct (month, street) pairs first, so an exact count costs one scan and little shuffling."""
    return (
        crimes.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count_distinct("street_id").alias("streets"))
    )


CRIMES_BY_MONTH_SQL = "SELECT * FROM crime_reports"

CRIME_COUNTS_BY_CATEGORY_MONTH_SQL = """
SELECT month, category, count(*) AS crimes FROM crime_reports GROUP BY month, category
"""

CRIMES_WITHOUT_OUTCOME_SQL = """
SELECT id, category, month FROM crime_reports c
WHERE NOT EXISTS (SELECT 1 FROM crime_outcomes o WHERE o.crime_id = c.id)
"""

ORPHAN_OUTCOMES_SQL = """
SELECT crime_id, count(*) AS outcome_rows, min(date) AS first_date, max(date) AS last_date
FROM crime_outcomes o
WHERE NOT EXISTS (SELECT 1 FROM crime_reports c WHERE c.id = o.crime_id)
GROUP BY crime_id
"""

OUTCOME_LAG_BY_CATEGORY_SQL = """
WITH lags AS (
  SELECT c.category,
         (CAST(substr(o.date, 1, 4) AS INT) * 12 + CAST(substr(o.date, 6, 2) AS INT))
       - (CAST(substr(c.month, 1, 4) AS INT) * 12 + CAST(substr(c.month, 6, 2) AS INT)) AS lag
  FROM crime_outcomes o JOIN crime_reports c ON c.id = o.crime_id
)
SELECT category, count(*) AS outcomes, avg(lag) AS mean_lag, min(lag) AS min_lag, max(lag) AS max_lag
FROM lags GROUP BY category
"""

LATEST_OUTCOME_PER_CRIME_SQL = """
SELECT crime_id, category_code, category_name, date, person_id, outcome_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY crime_id) AS outcome_rows,
         row_number() OVER (PARTITION BY crime_id
                            ORDER BY date DESC, category_code, person_id NULLS LAST, category_name) AS rn
  FROM crime_outcomes
) WHERE rn = 1
"""

STREET_HOTSPOTS_SQL = """
SELECT month, rank, street_id, street_name, crimes FROM (
  SELECT month, street_id, min(street_name) AS street_name, count(*) AS crimes,
         CAST(row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, street_id) AS INT) AS rank
  FROM crime_reports WHERE street_id IS NOT NULL
  GROUP BY month, street_id
) WHERE rank <= 10
"""

CRIME_GRID_DENSITY_SQL = """
SELECT month,
       CAST(floor(CAST(latitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS lat_cell,
       CAST(floor(CAST(longitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS lng_cell,
       count(*) AS crimes
FROM crime_reports
WHERE regexp_full_match(latitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(longitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
GROUP BY ALL
"""

APPROX_DISTINCT_STREETS_SQL = """
SELECT month, count(DISTINCT street_id) AS streets FROM crime_reports GROUP BY month
"""


def crime_outcome_mix(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per crime category, how its outcome rows split over outcome categories (share in percent).

    Outcome rows are first counted per (crime, outcome category), so the join to crimes carries
    one row per pair instead of every repeated outcome row.
    """
    per_crime = outcomes.groupBy("crime_id", "category_code").agg(F.count(F.lit(1)).alias("n"))
    crime_side = crimes.select(F.col("id").alias("crime_id"), "category")
    mix = per_crime.join(crime_side, on="crime_id", how="inner").groupBy("category", "category_code").agg(
        F.sum("n").alias("outcomes")
    )
    return mix.withColumn(
        "share", F.col("outcomes") * F.lit(100.0) / F.sum("outcomes").over(Window.partitionBy("category"))
    )


CRIME_OUTCOME_MIX_SQL = """
SELECT c.category, o.category_code, count(*) AS outcomes,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY c.category) AS share
FROM crime_outcomes o JOIN crime_reports c ON c.id = o.crime_id
GROUP BY c.category, o.category_code
"""


def outcome_mix_by_month(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per crime category and outcome month: outcome rows per outcome category and their share.

    Outcome rows are counted per (crime, month, outcome category) before the join to crimes.
    """
    per_crime = outcomes.groupBy("crime_id", "date", "category_code").agg(F.count(F.lit(1)).alias("n"))
    crime_side = crimes.select(F.col("id").alias("crime_id"), "category")
    mix = per_crime.join(crime_side, on="crime_id", how="inner").groupBy("category", "date", "category_code").agg(
        F.sum("n").alias("outcomes")
    )
    group = Window.partitionBy("category", "date")
    return mix.select(
        "category", F.col("date").alias("month"), "category_code", "outcomes",
        (F.col("outcomes") * F.lit(100.0) / F.sum("outcomes").over(group)).alias("share"),
    )


OUTCOME_MIX_BY_MONTH_SQL = """
SELECT c.category, o.date AS month, o.category_code, count(*) AS outcomes,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY c.category, o.date) AS share
FROM crime_outcomes o JOIN crime_reports c ON c.id = o.crime_id
GROUP BY c.category, o.date, o.category_code
"""


def near_repeat_crimes(crimes: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """For each placed crime, the previous month's crimes of its category within ``radius_m`` metres.

    Crimes are published at shared street points, so pairs are formed between distinct points with their
    counts, never between crimes.
    """
    located = crimes.where(is_placed()).select(
        "id", "category", "month", month_index(F.col("month")).alias("m"), _lat().alias("lat"), _lng().alias("lng")
    )
    points = located.groupBy("category", "m", "lat", "lng").agg(F.count(F.lit(1)).alias("n"))
    earlier = points.select("category", (F.col("m") + 1).alias("m"), "n", F.col("lat").alias("other_lat"), F.col("lng").alias("other_lng"))
    found = (
        join_near(points.drop("n"), earlier, ["category", "m"], radius_m)
        .groupBy("category", "m", "lat", "lng")
        .agg(F.sum("n").alias("earlier_crimes"), F.min("distance_m").alias("nearest_m"))
    )
    return located.join(found.hint("merge"), on=["category", "m", "lat", "lng"], how="left").select(
        "id", "category", "month", F.coalesce("earlier_crimes", F.lit(0)).alias("earlier_crimes"), "nearest_m"
    )


def crimes_awaiting_outcome(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per category and month: crimes recorded, first outcomes, and crimes still waiting at its end.

    Crimes are counted per category, month and month of first outcome; the running totals are taken over
    those few counts.
    """
    first = outcomes.groupBy(F.col("crime_id").alias("id")).agg(F.min("date").alias("first_date"))
    dated = crimes.where(F.col("month").isNotNull()).select("id", "category", "month")
    counts = (
        dated.join(first, on="id", how="left")
        .withColumn("answered", F.when(F.col("first_date").isNotNull(), F.greatest("first_date", "month")))
        .groupBy("category", "month", "answered")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    zero = F.lit(0).cast("bigint")
    changes = counts.select(
        "category",
        F.explode(
            F.array(
                F.struct(F.col("month"), F.col("n").alias("recorded"), zero.alias("first_outcomes")),
                F.struct(F.col("answered").alias("month"), zero.alias("recorded"), F.col("n").alias("first_outcomes")),
            )
        ).alias("c"),
    ).select("category", "c.*")
    span = dated.select(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    starts = F.explode(month_start_sequence(span.getField("first"), span.getField("last")))
    every = dated.select("category").distinct().select("category", starts.alias("start")).select(
        "category",
        F.date_format("start", MONTH_FORMAT).alias("month"),
        zero.alias("recorded"),
        zero.alias("first_outcomes"),
    )
    monthly = (
        changes.where(F.col("month") <= span.getField("last"))
        .unionByName(every)
        .groupBy("category", "month")
        .agg(F.sum("recorded").alias("recorded"), F.sum("first_outcomes").alias("first_outcomes"))
    )
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("awaiting", F.sum(F.col("recorded") - F.col("first_outcomes")).over(so_far))


CRIMES_AWAITING_OUTCOME_SQL = """
WITH firsts AS (
  SELECT c.category, c.month, greatest(o.first_date, c.month) AS answered, o.first_date
  FROM crime_reports c
  LEFT JOIN (SELECT crime_id, min(date) AS first_date FROM crime_outcomes GROUP BY crime_id) o ON o.crime_id = c.id
),
months AS (
  SELECT strftime(d, '%Y-%m') AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM crime_reports) s,
       LATERAL unnest(generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH)) t(d)
)
SELECT k.category, m.month,
       count(*) FILTER (WHERE f.month = m.month) AS recorded,
       count(*) FILTER (WHERE f.first_date IS NOT NULL AND f.answered = m.month) AS first_outcomes,
       count(*) FILTER (WHERE f.month <= m.month AND (f.first_date IS NULL OR f.answered > m.month)) AS awaiting
FROM (SELECT DISTINCT category FROM crime_reports) k, months m, firsts f
WHERE f.category IS NOT DISTINCT FROM k.category
GROUP BY k.category, m.month
"""

NEAR_REPEAT_CRIMES_SQL = r"""
WITH located AS (
  SELECT id, category, month, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lng,
         CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT) AS m
  FROM crime_reports
  WHERE regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
pairs AS (
  SELECT a.id, 2 * 6371008.8 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2))) AS d
  FROM located a JOIN located b ON b.category = a.category AND b.m = a.m - 1 AND abs(a.lat - b.lat) < 0.01
)
SELECT l.id, l.category, l.month, count(p.d) AS earlier_crimes, min(p.d) AS nearest_m
FROM located l LEFT JOIN pairs p ON p.id = l.id AND p.d <= 200
GROUP BY l.id, l.category, l.month
"""


def stop_location_hotspots(stops: DataFrame, crimes: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` densest stop cells and ``k`` densest crime cells, with both counts and ranks.

    ``stops`` holds stops per month and cell. Equal counts share a rank, so ties may give more than
    ``k`` cells. Ranks run over cells, whose number is bounded by the map, not by the crimes.
    """
    cells = stops.join(crime_grid_density(crimes), on=["month", "lat_cell", "lng_cell"], how="full")

    def rank(count: str) -> Column:
        densest_first = Window.partitionBy("month").orderBy(F.col(count).desc_nulls_last())
        return F.when(F.col(count).isNotNull(), F.rank().over(densest_first))

    ranked = cells.withColumn("stop_rank", rank("stops")).withColumn("crime_rank", rank("crimes"))
    return ranked.where((F.col("stop_rank") <= k) | (F.col("crime_rank") <= k)).select(
        "month",
        "lat_cell",
        "lng_cell",
        F.coalesce("stops", F.lit(0)).alias("stops"),
        "stop_rank",
        F.coalesce("crimes", F.lit(0)).alias("crimes"),
        "crime_rank",
    )
