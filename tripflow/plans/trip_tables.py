"""Jobs over the labelled and unlabelled trip tables: profiles, enrichment and dashboard totals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import (
    calendar_parts,
    haversine_km,
    month_name_tr,
    normalize_id,
    travel_speed,
    trip_date,
    weekday_name_tr,
)
from tripflow.operators import enrich, profile, rollups, zones
from tripflow.operators.summaries import daily_summaries, range_totals
from tripflow.plans.sql_snippets import (
    sql_month_tr,
    sql_nan_null,
    sql_speed,
    sql_trip_km,
    sql_weekday,
    sql_weekday_tr,
    trips_wallclock,
)
from tripflow.session import use_utc, written
from tripflow.sources import read_table


def _trips(spark: SparkSession, tables_dir: str, name: str = "trips") -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- profiles


def trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct ids, earliest and latest pickup of the labelled trips."""
    return profile.trip_profile(_trips(spark, tables_dir))


TRIP_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS row_count,
       (count(DISTINCT id) + CASE WHEN count(*) > count(id) THEN 1 ELSE 0 END)::BIGINT AS distinct_ids,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup
FROM ({trips_wallclock()})
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts of every column of the labelled trips."""
    return profile.null_profile(_trips(spark, tables_dir))


_TRIP_COLUMNS = [
    ("id", False), ("vendor_id", False), ("pickup_datetime", False), ("dropoff_datetime", False),
    ("passenger_count", False), ("pickup_longitude", True), ("pickup_latitude", True),
    ("dropoff_longitude", True), ("dropoff_latitude", True), ("store_and_fwd_flag", False),
    ("trip_duration", False),
]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count, "
    + (f"count_if(isnan({c}))::BIGINT" if is_double else "0::BIGINT")
    + f" AS nan_count, count(*)::BIGINT AS row_count FROM trips"
    for c, is_double in _TRIP_COLUMNS
)


def trip_sample(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` labelled trips in a fixed order, for export or inspection."""
    return profile.trip_sample(_trips(spark, tables_dir), n)


TRIP_SAMPLE_SQL = f"""
SELECT * FROM ({trips_wallclock()})
ORDER BY id ASC NULLS LAST, vendor_id ASC NULLS LAST, pickup_datetime ASC NULLS LAST,
         dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST, pickup_longitude ASC NULLS LAST,
         pickup_latitude ASC NULLS LAST, dropoff_longitude ASC NULLS LAST, dropoff_latitude ASC NULLS LAST,
         store_and_fwd_flag ASC NULLS LAST, trip_duration ASC NULLS LAST
LIMIT 1000
"""


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids found in several rows, and whether their copies agree."""
    return profile.duplicate_trip_ids(_trips(spark, tables_dir))


DUPLICATE_TRIP_IDS_SQL = """
SELECT id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions, count(*) > 1 AS conflicting
FROM (SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
             pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration,
             count(*) AS copies
      FROM trips GROUP BY ALL)
GROUP BY id HAVING sum(copies) > 1
"""


def implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that cannot be right, with the first check each one fails."""
    return profile.implausible_trips(_trips(spark, tables_dir))


def _off(c: str, lo: float, hi: float) -> str:
    return f"({c} IS NULL OR isnan({c}) OR {c} < {lo} OR {c} > {hi})"


IMPLAUSIBLE_TRIPS_SQL = f"""
SELECT id, trip_duration, reason FROM (
  SELECT id, trip_duration,
    CASE WHEN trip_duration <= 0 THEN 'zero_duration'
         WHEN trip_duration > 86400 THEN 'over_day'
         WHEN dropoff_datetime < pickup_datetime THEN 'time_order'
         WHEN {_off('pickup_longitude', -80, -70)} OR {_off('pickup_latitude', 35, 45)}
           OR {_off('dropoff_longitude', -80, -70)} OR {_off('dropoff_latitude', 35, 45)} THEN 'off_map'
         WHEN passenger_count IS NULL OR passenger_count = 0 OR passenger_count > 6 THEN 'passengers'
    END AS reason
  FROM trips) WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- per-trip fields


def trip_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates of each trip's pickup and dropoff."""
    t = _trips(spark, tables_dir)
    return t.select(
        "id",
        trip_date(F.col("pickup_datetime")).alias("pickup_date"),
        trip_date(F.col("dropoff_datetime")).alias("dropoff_date"),
    )


TRIP_DATES_SQL = f"""
SELECT id, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date
FROM ({trips_wallclock()})
"""


def pickup_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, weekday (Sunday = 1) and hour of each pickup."""
    t = _trips(spark, tables_dir)
    return t.select("id", *[c.alias(n) for n, c in calendar_parts(F.col("pickup_datetime"), "pickup").items()])


PICKUP_CALENDAR_PARTS_SQL = f"""
SELECT id, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       {sql_weekday('pickup_datetime')} AS pickup_dayofweek, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour
FROM ({trips_wallclock()})
"""


def calendar_names_tr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turkish pickup weekday and month names of each trip."""
    t = _trips(spark, tables_dir)
    return t.select(
        "id",
        weekday_name_tr(F.dayofweek("pickup_datetime")).alias("pickupDayofWeek_TR"),
        month_name_tr(F.month("pickup_datetime")).alias("pickupMonth_TR"),
    )


CALENDAR_NAMES_TR_SQL = f"""
SELECT id, {sql_weekday_tr('(dayofweek(pickup_datetime) + 1)')} AS pickupDayofWeek_TR,
       {sql_month_tr('month(pickup_datetime)')} AS pickupMonth_TR
FROM ({trips_wallclock()})
"""


def normalize_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip id of both trip tables with the letters 'i' and 'd' removed."""
    ids = _trips(spark, tables_dir).select("id").unionAll(read_table(spark, tables_dir, "unlabelled_trips").select("id"))
    return ids.select("id", normalize_id(F.col("id")).alias("clean_id"))


NORMALIZE_TRIP_IDS_SQL = """
SELECT id, regexp_replace(id, '[id]', '', 'g') AS clean_id FROM trips
UNION ALL
SELECT id, regexp_replace(id, '[id]', '', 'g') AS clean_id FROM unlabelled_trips
"""


def _km():
    return haversine_km(
        F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude")
    )


def haversine_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle kilometres between each trip's pickup and dropoff."""
    return _trips(spark, tables_dir).select("id", _km().alias("haversine_distance_km"))


HAVERSINE_DISTANCE_SQL = f"SELECT id, {sql_trip_km()} AS haversine_distance_km FROM trips"


def travel_speed_mps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed of each trip in metres per second."""
    return _trips(spark, tables_dir).select("id", travel_speed(_km(), F.col("trip_duration")).alias("travel_speed"))


TRAVEL_SPEED_SQL = f"SELECT id, {sql_speed(sql_trip_km(), 'trip_duration')} AS travel_speed FROM trips"


def geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff points as [longitude, latitude] lists."""
    return enrich.geo_points(_trips(spark, tables_dir))


GEO_POINTS_SQL = """
SELECT id, [pickup_longitude, pickup_latitude] AS pickup_location,
       [dropoff_longitude, dropoff_latitude] AS dropoff_location
FROM trips
"""


def enrich_both_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled trip with calendar parts and names of both ends, a cleaned id and the distance."""
    return enrich.enrich_both_ends(_trips(spark, tables_dir))


def _parts_sql(end: str) -> str:
    ts = f"{end}_datetime"
    return (
        f"CAST(year({ts}) AS INTEGER) AS {end}_year, CAST(month({ts}) AS INTEGER) AS {end}_month, "
        f"{sql_weekday(ts)} AS {end}_dayofweek, CAST(hour({ts}) AS INTEGER) AS {end}_hour"
    )


ENRICH_BOTH_ENDS_SQL = f"""
SELECT *, {sql_weekday_tr('pickup_dayofweek')} AS pickupDayofWeek_TR, {sql_month_tr('pickup_month')} AS pickupMonth_TR,
       {sql_weekday_tr('dropoff_dayofweek')} AS dropoffDayofWeek_TR, {sql_month_tr('dropoff_month')} AS dropoffMonth_TR,
       regexp_replace(id, '[id]', '', 'g') AS clean_id, {sql_trip_km()} AS haversine_distance_km
FROM (SELECT *, {_parts_sql('pickup')}, {_parts_sql('dropoff')} FROM ({trips_wallclock()}))
"""


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model features and the label of every labelled trip."""
    return enrich.trip_features(_trips(spark, tables_dir))


TRIP_FEATURES_SQL = f"""
SELECT id, vendor_id, passenger_count, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       {sql_weekday('pickup_datetime')} AS pickup_dayofweek, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       {sql_trip_km()} AS haversine_distance_km, trip_duration AS label
FROM ({trips_wallclock()})
"""

# ---------------------------------------------------------------- dashboard totals


def trip_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and means by hour, weekday, month, vendor, passengers and flag."""
    return rollups.trip_rollup(_trips(spark, tables_dir))


def _rollup_branch(dim: str, expr: str) -> str:
    return (
        f"SELECT '{dim}' AS dimension, CAST({expr} AS VARCHAR) AS value, count(*)::BIGINT AS trips, "
        f"avg(trip_duration)::DOUBLE AS avg_duration, avg({sql_nan_null('km')})::DOUBLE AS avg_distance_km, "
        f"avg({sql_nan_null('speed')})::DOUBLE AS avg_speed FROM base GROUP BY 1, 2"
    )


TRIP_ROLLUP_SQL = (
    f"WITH k AS (SELECT *, {sql_trip_km()} AS km FROM ({trips_wallclock()})), "
    f"base AS (SELECT *, {sql_speed('km', 'trip_duration')} AS speed FROM k)\n"
    + "\nUNION ALL\n".join(
        [
            _rollup_branch("pickup_hour", "hour(pickup_datetime)"),
            _rollup_branch("pickup_dayofweek", "dayofweek(pickup_datetime) + 1"),
            _rollup_branch("pickup_month", "month(pickup_datetime)"),
            _rollup_branch("vendor_id", "vendor_id"),
            _rollup_branch("passenger_count", "passenger_count"),
            _rollup_branch("store_and_fwd_flag", "store_and_fwd_flag"),
        ]
    )
)


def geo_density(spark: SparkSession, tables_dir: str, cell_degrees: float = rollups.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Trips and mean duration per pickup grid cell."""
    return rollups.geo_density(_trips(spark, tables_dir), cell_degrees)


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def _cell(c: str) -> str:
    return f"CAST(floor({c} / 0.01::DOUBLE) AS BIGINT)"


GEO_DENSITY_SQL = f"""
SELECT {_cell('pickup_longitude')} AS cell_x, {_cell('pickup_latitude')} AS cell_y, count(*)::BIGINT AS trips,
       avg(trip_duration)::DOUBLE AS avg_duration
FROM trips WHERE {_ok('pickup_longitude')} AND {_ok('pickup_latitude')}
GROUP BY 1, 2
"""


def od_cell_flows(spark: SparkSession, tables_dir: str, cell_degrees: float = rollups.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Trips and mean duration between pickup and dropoff grid cells."""
    return rollups.od_cell_flows(_trips(spark, tables_dir), cell_degrees)


OD_CELL_FLOWS_SQL = f"""
SELECT {_cell('pickup_longitude')} AS pickup_cell_x, {_cell('pickup_latitude')} AS pickup_cell_y,
       {_cell('dropoff_longitude')} AS dropoff_cell_x, {_cell('dropoff_latitude')} AS dropoff_cell_y,
       count(*)::BIGINT AS trips, avg(trip_duration)::DOUBLE AS avg_duration
FROM trips
WHERE {_ok('pickup_longitude')} AND {_ok('pickup_latitude')} AND {_ok('dropoff_longitude')} AND {_ok('dropoff_latitude')}
GROUP BY 1, 2, 3, 4
"""


def cell_hour_speed(spark: SparkSession, tables_dir: str, cell_degrees: float = rollups.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Mean travel speed per pickup grid cell and pickup hour."""
    return rollups.cell_hour_speed(_trips(spark, tables_dir), cell_degrees)


CELL_HOUR_SPEED_SQL = f"""
SELECT {_cell('pickup_longitude')} AS cell_x, {_cell('pickup_latitude')} AS cell_y,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*)::BIGINT AS trips,
       avg({sql_nan_null(sql_speed(sql_trip_km(), 'trip_duration'))})::DOUBLE AS avg_speed
FROM ({trips_wallclock()})
WHERE {_ok('pickup_longitude')} AND {_ok('pickup_latitude')} AND pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""


def duration_percentiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup hour."""
    return rollups.duration_percentiles_by_hour(_trips(spark, tables_dir))


def vendor_hour_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's share of trips per pickup weekday and hour, for fleet balance panels."""
    return rollups.vendor_hour_share(_trips(spark, tables_dir))


VENDOR_HOUR_SHARE_SQL = f"""
WITH c AS (SELECT {sql_weekday('pickup_datetime')} AS pickup_dayofweek, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
                  vendor_id, count(*)::BIGINT AS trips
           FROM ({trips_wallclock()}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_dayofweek, pickup_hour)::DOUBLE AS share FROM c
"""


def hot_cell_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips from and to the busiest pickup grid cell (an airport in practice), for queue planning."""
    return rollups.hot_cell_hourly(_trips(spark, tables_dir))


HOT_CELL_HOURLY_SQL = f"""
WITH t AS (SELECT * FROM ({trips_wallclock()})),
d AS (SELECT {_cell('pickup_longitude')} AS cx, {_cell('pickup_latitude')} AS cy, count(*) AS n FROM t
      WHERE {_ok('pickup_longitude')} AND {_ok('pickup_latitude')} GROUP BY 1, 2),
hot AS (SELECT cx, cy FROM d ORDER BY n DESC, cx, cy LIMIT 1),
m AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, trip_duration,
             CASE WHEN {_ok('pickup_longitude')} AND {_ok('pickup_latitude')}
                  THEN {_cell('pickup_longitude')} = (SELECT cx FROM hot) AND {_cell('pickup_latitude')} = (SELECT cy FROM hot)
                  ELSE false END AS f,
             CASE WHEN {_ok('dropoff_longitude')} AND {_ok('dropoff_latitude')}
                  THEN {_cell('dropoff_longitude')} = (SELECT cx FROM hot) AND {_cell('dropoff_latitude')} = (SELECT cy FROM hot)
                  ELSE false END AS tt
      FROM t WHERE pickup_datetime IS NOT NULL)
SELECT pickup_hour, count_if(f)::BIGINT AS trips_from, avg(CASE WHEN f THEN trip_duration END)::DOUBLE AS avg_duration_from,
       count_if(tt)::BIGINT AS trips_to, avg(CASE WHEN tt THEN trip_duration END)::DOUBLE AS avg_duration_to
FROM m WHERE f OR tt GROUP BY 1
"""


def date_range_totals(spark: SparkSession, tables_dir: str, ranges: list[tuple[date, date]] | None = None) -> DataFrame:
    """Totals for ranges of dates from stored daily summaries; by default each month of 2016 and the whole year."""
    if ranges is None:
        starts = [date(2016, month, 1) for month in range(1, 13)] + [date(2017, 1, 1)]
        ranges = [(start, after - timedelta(days=1)) for start, after in zip(starts, starts[1:])]
        ranges.append((ranges[0][0], ranges[-1][1]))
    return range_totals(written(daily_summaries(_trips(spark, tables_dir)), "daily-summaries"), ranges)


def hot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy pickup cells with the zones they form."""
    return zones.hot_zones(_trips(spark, tables_dir))


def next_pickup_places(spark: SparkSession, tables_dir: str, count: int = 3) -> DataFrame:
    """The busy pickup places nearest to each dropoff."""
    trips, size = _trips(spark, tables_dir), zones.HOT_CELL_DEGREES
    places = zones.hot_cells(trips).select("cell_x", "cell_y", ((F.col("cell_x") + 0.5) * size).alias("longitude"),
                                           ((F.col("cell_y") + 0.5) * size).alias("latitude"))
    dropoffs = trips.select("id", "dropoff_longitude", "dropoff_latitude")
    return zones.nearest_places(dropoffs, places, "dropoff_longitude", "dropoff_latitude", count).select(
        "id", "dropoff_longitude", "dropoff_latitude", "rank", "cell_x", "cell_y", "distance_km")
