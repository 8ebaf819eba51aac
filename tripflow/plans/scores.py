"""Jobs over earlier duration scores: routing, filtering, error metrics and prediction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import scores
from tripflow.operators.records import encode_calendar, to_messages
from tripflow.plans.sql_snippets import sql_trip_km, sql_weekday, trips_wallclock
from tripflow.schemas import LONG_TRIP_TOPIC, SHORT_TRIP_TOPIC
from tripflow.session import run_dir, use_utc
from tripflow.sinks import write_landed_topic
from tripflow.sources import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def route_scored_trips(spark: SparkSession, tables_dir: str, ties: str = "short", out: str | None = None) -> DataFrame:
    """Route earlier scores to the long-trip or short-trip topic at 700 seconds.

    All routed rows go out in one write, each to the topic in its ``topic``
    column (key = trip id, value = prediction); the result is read back from
    what was written.
    """
    routed = scores.route(_table(spark, tables_dir, "duration_scores"), ties=ties)
    out = out or f"{run_dir(spark, 'route_scored_trips')}/topics"
    write_landed_topic(
        routed.select(
            F.col("id").alias("key"), F.col("prediction").cast("string").alias("value"), "topic", "id",
            "model_version", "prediction",
        ),
        out,
    )
    return spark.read.schema("id string, model_version string, prediction double, topic string").parquet(out).select(
        "id", "model_version", "prediction", "topic")


ROUTE_SCORED_TRIPS_SQL = f"""
SELECT id, model_version, prediction,
       CASE WHEN prediction > 700 THEN '{LONG_TRIP_TOPIC}' ELSE '{SHORT_TRIP_TOPIC}' END AS topic
FROM duration_scores WHERE prediction IS NOT NULL AND NOT isnan(prediction)
"""


def long_trip_filter(spark: SparkSession, tables_dir: str, threshold: float = 700.0) -> DataFrame:
    """Scored trips predicted to last longer than ``threshold`` seconds."""
    return scores.long_trips(_table(spark, tables_dir, "duration_scores"), threshold)


LONG_TRIP_FILTER_SQL = """
SELECT id, model_version, prediction, timezone('UTC', scored_at) AS scored_at
FROM duration_scores WHERE prediction > 700 AND NOT isnan(prediction)
"""


def evaluate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE of earlier scores against true durations, per model version."""
    return scores.evaluate_scores(_table(spark, tables_dir, "duration_scores"), _table(spark, tables_dir, "trips"))


_LABELS = """
SELECT id, max(trip_duration) AS label FROM trips WHERE trip_duration IS NOT NULL AND id IS NOT NULL
GROUP BY id HAVING min(trip_duration) = max(trip_duration)
"""
_SCORES = """
SELECT DISTINCT id, model_version, prediction, scored_at FROM duration_scores
WHERE prediction IS NOT NULL AND NOT isnan(prediction)
"""

EVALUATE_SCORES_SQL = f"""
SELECT model_version, count(*)::BIGINT AS pairs, sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       avg(abs(prediction - label)) AS mae
FROM ({_SCORES}) s JOIN ({_LABELS}) l USING (id) GROUP BY model_version
"""


def score_error_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score error and bias per model version and pickup hour."""
    return scores.score_error_by_hour(_table(spark, tables_dir, "duration_scores"), _table(spark, tables_dir, "trips"))


SCORE_ERROR_BY_HOUR_SQL = f"""
WITH l AS (
  SELECT id, max(trip_duration) AS label, min(pu) AS p0
  FROM (SELECT id, trip_duration, timezone('UTC', pickup_datetime) AS pu FROM trips
        WHERE trip_duration IS NOT NULL AND id IS NOT NULL)
  GROUP BY id
  HAVING min(trip_duration) = max(trip_duration)
     AND ((count_if(pu IS NULL) = 0 AND min(pu) = max(pu)) OR count_if(pu IS NULL) = count(*))
)
SELECT model_version, CAST(hour(p0) AS INTEGER) AS pickup_hour, count(*)::BIGINT AS pairs,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(abs(prediction - label)) AS mae,
       avg(prediction - label) AS bias
FROM ({_SCORES}) s JOIN l USING (id) WHERE p0 IS NOT NULL GROUP BY 1, 2
"""


def score_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly score error and bias per model version, to spot model drift over the year."""
    return scores.score_drift_by_week(_table(spark, tables_dir, "duration_scores"), _table(spark, tables_dir, "trips"))


SCORE_DRIFT_BY_WEEK_SQL = f"""
WITH l AS (
  SELECT id, max(trip_duration) AS label, min(pu) AS p0
  FROM (SELECT id, trip_duration, timezone('UTC', pickup_datetime) AS pu FROM trips
        WHERE trip_duration IS NOT NULL AND id IS NOT NULL)
  GROUP BY id
  HAVING min(trip_duration) = max(trip_duration)
     AND ((count_if(pu IS NULL) = 0 AND min(pu) = max(pu)) OR count_if(pu IS NULL) = count(*))
)
SELECT model_version, CAST(date_trunc('week', p0) AS DATE) AS week_start, count(*)::BIGINT AS pairs,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(abs(prediction - label)) AS mae,
       avg(prediction - label) AS bias
FROM ({_SCORES}) s JOIN l USING (id) WHERE p0 IS NOT NULL GROUP BY 1, 2
"""


def encode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each earlier score as a keyed prediction message with its trip's calendar, vendor and distance."""
    return scores.prediction_messages(
        _table(spark, tables_dir, "duration_scores"), _table(spark, tables_dir, "unlabelled_trips")
    )


def _txt(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), '')"


ENCODE_PREDICTIONS_SQL = f"""
WITH u AS (SELECT id, vendor_id, month(pickup_datetime) AS m, {sql_weekday('pickup_datetime')} AS d,
                  hour(pickup_datetime) AS h, {sql_trip_km()} AS km
           FROM ({trips_wallclock('unlabelled_trips')}))
SELECT s.id AS key, s.model_version,
       {_txt('u.m')} || ',' || {_txt('u.d')} || ',' || {_txt('u.h')} || ',' || {_txt('u.vendor_id')} || ','
       || (CASE WHEN isnan(u.km) THEN 'NaN' ELSE {_txt('u.km')} END) || ','
       || (CASE WHEN isnan(s.prediction) THEN 'NaN' ELSE {_txt('s.prediction')} END) AS value
FROM duration_scores s JOIN u ON s.id = u.id
"""


def encode_calendar_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar message values of each trip's pickup, in the fixed and the packed layout."""
    t = _table(spark, tables_dir, "trips")
    return t.select("id", encode_calendar(t).alias("value"), encode_calendar(t, packed=True).alias("value_packed"))


ENCODE_CALENDAR_SQL = f"""
SELECT id,
  strftime(p, '%Y-%m-%d %H:%M:%S') || ',' || year(p) || ',' || month(p) || ',' || (dayofweek(p) + 1) || ',' || hour(p) AS value,
  strftime(p, '%Y-%m-%d %H:%M:%S') || ',' || year(p) || month(p) || ',' || (dayofweek(p) + 1) || hour(p) AS value_packed
FROM (SELECT id, pickup_datetime AS p FROM ({trips_wallclock()}))
"""


def trips_to_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Labelled trips as keyed wire records, published to the labelled topic and read back."""
    msgs = to_messages(_table(spark, tables_dir, "trips"))
    out = out or f"{run_dir(spark, 'trips_to_messages')}/topics"
    write_landed_topic(msgs, out, topic="trips-labelled")
    return spark.read.schema("key string, value string").parquet(out).select("key", "value")


def _field(x: str, kind: str) -> str:
    if kind == "time":
        return f"coalesce(strftime({x}, '%Y-%m-%d %H:%M:%S'), '')"
    if kind == "double":
        return f"(CASE WHEN isnan({x}) THEN 'NaN' ELSE {_txt(x)} END)"
    return _txt(x)


TRIPS_TO_MESSAGES_SQL = "SELECT id AS key, " + " || ',' || ".join(
    _field(c, k)
    for c, k in [
        ("id", "text"), ("vendor_id", "int"), ("pickup_datetime", "time"), ("dropoff_datetime", "time"),
        ("passenger_count", "int"), ("pickup_longitude", "double"), ("pickup_latitude", "double"),
        ("dropoff_longitude", "double"), ("dropoff_latitude", "double"), ("store_and_fwd_flag", "text"),
        ("trip_duration", "int"),
    ]
) + f" AS value FROM ({trips_wallclock()})"
