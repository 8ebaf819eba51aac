"""Jobs that compare trips with airports, past trips, the model's training trips and other stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import history, records
from tripflow.operators.enrich import trip_features
from tripflow.plans.sql_snippets import parsed_labelled, sql_haversine, sql_trip_km, sql_weekday, trips_wallclock
from tripflow.schemas import FEATURES, LABELLED, LABELLED_TOPIC
from tripflow.session import run_dir, use_utc
from tripflow.sources import read_landed_topic, read_table


def airport_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from and to each airport per hour, with mean durations, to plan taxi queues there."""
    use_utc(spark)
    return history.airport_trips(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "airports"))


AIRPORT_TRIPS_SQL = f"""
WITH t AS ({trips_wallclock()}),
e AS (SELECT 'from' AS direction, pickup_longitude AS lon, pickup_latitude AS lat, hour(pickup_datetime) AS h, trip_duration FROM t
      UNION ALL
      SELECT 'to', dropoff_longitude, dropoff_latitude, hour(dropoff_datetime), trip_duration FROM t)
SELECT airport_id, name, direction, CAST(h AS INTEGER) AS hour, count(*)::BIGINT AS trips, avg(trip_duration)::DOUBLE AS avg_duration
FROM e, airports
WHERE h IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(longitude) AND NOT isnan(latitude) AND NOT isnan(radius_km)
  AND {sql_haversine('lon', 'lat', 'longitude', 'latitude')} <= radius_km
GROUP BY ALL
"""


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far has each feature of the trips to be scored drifted from the trips the model learned from?"""
    use_utc(spark)
    counts = history.value_counts(trip_features(read_table(spark, tables_dir, "trips"), label=False),
                                  trip_features(read_table(spark, tables_dir, "unlabelled_trips"), label=False))
    ordered, path = history.in_value_order(counts), f"{run_dir(spark, 'feature_drift')}/values"
    ordered.write.parquet(path)
    return history.distribution_gaps(spark.read.schema(ordered.schema).parquet(path))


def _feature_values_sql(table: str, train: int) -> str:
    columns = {"pickup_month": "month(pickup_datetime)", "pickup_dayofweek": sql_weekday("pickup_datetime"),
               "pickup_hour": "hour(pickup_datetime)", "haversine_distance_km": sql_trip_km()}
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({columns.get(f, f)} AS DOUBLE) AS v, {train} AS train FROM ({trips_wallclock(table)})"
        for f in FEATURES)


FEATURE_DRIFT_SQL = f"""
WITH a AS ({_feature_values_sql('trips', 1)} UNION ALL {_feature_values_sql('unlabelled_trips', 0)}),
r AS (SELECT feature, CASE WHEN NOT isnan(v) THEN v END AS v, train FROM a),
n AS (SELECT feature, count(v) FILTER (train = 1) AS train_rows, count(v) FILTER (train = 0) AS score_rows,
             count(*) FILTER (train = 1 AND v IS NULL) AS train_missing, count(*) FILTER (train = 0 AND v IS NULL) AS score_missing
      FROM r GROUP BY feature),
c AS (SELECT feature, sum(train) OVER w AS up_to_train, sum(1 - train) OVER w AS up_to_score
      FROM r WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT n.*, max(abs(up_to_train / NULLIF(train_rows, 0)::DOUBLE - up_to_score / NULLIF(score_rows, 0)::DOUBLE)) AS drift
FROM n LEFT JOIN c USING (feature) GROUP BY ALL
"""


def history_based_eta(spark: SparkSession, tables_dir: str, min_trips: int = 5) -> DataFrame:
    """Estimate unlabelled trips from past trips on the same route and hour, a yardstick for the trained model."""
    use_utc(spark)
    return history.history_based_eta(read_table(spark, tables_dir, "unlabelled_trips"), read_table(spark, tables_dir, "trips"),
                                     min_trips)


def _route_sql(table: str, columns: str) -> str:
    cells = ", ".join(
        f"CASE WHEN NOT isnan({end}_{axis}) THEN CAST(floor({end}_{axis} / 0.01::DOUBLE) AS BIGINT) END AS {end[0]}{axis[:3]}"
        for end in ("pickup", "dropoff") for axis in ("longitude", "latitude"))
    km = f"CASE WHEN NOT isnan({sql_trip_km()}) THEN floor({sql_trip_km()}) END"
    return f"SELECT {columns}, {cells}, hour(pickup_datetime) AS h, {km} AS km FROM ({trips_wallclock(table)})"


HISTORY_BASED_ETA_SQL = f"""
WITH p AS (SELECT * FROM ({_route_sql('trips', 'trip_duration AS d')}) WHERE d IS NOT NULL),
rh AS (SELECT plon, plat, dlon, dlat, h, count(*) AS n, median(d) AS m FROM p GROUP BY ALL HAVING count(*) >= 5),
ro AS (SELECT plon, plat, dlon, dlat, count(*) AS n, median(d) AS m FROM p GROUP BY ALL HAVING count(*) >= 5),
di AS (SELECT km, count(*) AS n, median(d) AS m FROM p GROUP BY ALL HAVING count(*) >= 5),
al AS (SELECT count(*) AS n, median(d) AS m FROM p)
SELECT id, CASE WHEN rh.n > 0 THEN 'route_hour' WHEN ro.n > 0 THEN 'route' WHEN di.n > 0 THEN 'distance' ELSE 'all' END AS level,
       coalesce(rh.n, ro.n, di.n, al.n) AS past_trips, coalesce(rh.m, ro.m, di.m, al.m)::DOUBLE AS eta
FROM ({_route_sql('unlabelled_trips', 'id')}) u LEFT JOIN rh USING (plon, plat, dlon, dlat, h)
LEFT JOIN ro ON (u.plon, u.plat, u.dlon, u.dlat) = (ro.plon, ro.plat, ro.dlon, ro.dlat)
            AND u.plon + u.plat + u.dlon + u.dlat IS NOT NULL
LEFT JOIN di ON u.km = di.km CROSS JOIN al
"""


def reconcile_trip_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trips do the trip table, the message log and the search index lack, and where do they disagree?"""
    use_utc(spark)
    log = read_landed_topic(spark, f"{tables_dir.rstrip('/')}/trip_messages.parquet", LABELLED_TOPIC)
    return history.reconcile_stores(read_table(spark, tables_dir, "trips"), records.parse_messages(log, LABELLED),
                                    read_table(spark, tables_dir, "indexed_trips"))


RECONCILE_TRIP_STORES_SQL = f"""
WITH r AS (SELECT id, trip_duration AS d, CAST(pickup_datetime AS DATE) AS day, 't' AS store FROM ({trips_wallclock()})
           UNION ALL SELECT id, trip_duration, CAST(pickup_datetime AS DATE), 'l' FROM ({parsed_labelled()})
           UNION ALL SELECT id, trip_duration, CAST(pickup_datetime AS DATE), 'i' FROM indexed_trips)
SELECT id, bool_or(store = 't') AS in_table, bool_or(store = 'l') AS in_log, bool_or(store = 'i') AS in_index,
       count(DISTINCT d) AS durations, count(DISTINCT day) AS pickup_dates, count(DISTINCT d) <= 1 AND count(DISTINCT day) <= 1 AS agree
FROM r WHERE id NOT IN ('', 'id') GROUP BY id
"""
