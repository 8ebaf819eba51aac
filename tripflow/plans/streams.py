"""Streaming jobs run over the landed message log.

Each function starts its streaming query on the landed ``trip_messages`` log
with an available-now trigger (everything present is processed, then the query
stops), in a fresh run folder with its own checkpoint, and returns the job's
result read back from what the query wrote.  In production the same job
functions in :mod:`tripflow.streaming.jobs` run on a Kafka stream with their
processing-time triggers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.models import duration
from tripflow.models.versions import ModelVersions
from tripflow.operators import search
from tripflow.operators.enrich import trip_features
from tripflow.operators.records import distinct_deliveries, parse_messages
from tripflow.plans.models import fit_and_save, trained_model
from tripflow.plans.sql_snippets import (
    parsed_labelled,
    sql_month_tr,
    sql_nan_null,
    sql_speed,
    sql_trip_km,
    sql_weekday,
    sql_weekday_tr,
)
from tripflow.schemas import LABELLED, LABELLED_TOPIC, UNLABELLED_TOPIC
from tripflow.session import run_dir, use_utc
from tripflow.sources import read_landed_topic, read_table, stream_files
from tripflow.streaming import jobs
from tripflow.streaming.runner import AVAILABLE_NOW


def _stream(spark: SparkSession, tables_dir: str, topic: str | None) -> DataFrame:
    use_utc(spark)
    return read_landed_topic(spark, f"{tables_dir.rstrip('/')}/trip_messages.parquet", topic, stream=True)


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def live_trip_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream labelled messages into the live index and return the merged index, one row per trip id."""
    out, cp = _folders(spark, "live_trip_index")
    mapping = search.load_mapping(read_table(spark, tables_dir, "index_mappings"), "trips-live")
    jobs.live_index(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, mapping, trigger=AVAILABLE_NOW)
    return jobs.live_index_view(spark, out, read_table(spark, tables_dir, "indexed_trips"))


def calendar_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay labelled messages as calendar records keyed like the source message."""
    out, cp = _folders(spark, "calendar_relay")
    jobs.calendar_relay(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, trigger=AVAILABLE_NOW)
    return jobs.calendar_relay_view(spark, out)


CALENDAR_RELAY_SQL = f"""
WITH m AS (SELECT DISTINCT partition, "offset", key, string_split(decode(value), ',') AS t
           FROM trip_messages WHERE topic = '{LABELLED_TOPIC}'),
p AS (SELECT partition, "offset", decode(key) AS key,
             CASE WHEN regexp_full_match(t[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(t[3], '%Y-%m-%d %H:%M:%S') END AS ts FROM m)
SELECT partition, "offset", key,
       strftime(ts, '%Y-%m-%d %H:%M:%S') || ',' || year(ts) || ',' || month(ts) || ',' || (dayofweek(ts) + 1)
       || ',' || hour(ts) AS value
FROM p
"""


def tail_trip_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages of both topics as they arrive; each micro-batch is also printed."""
    out, cp = _folders(spark, "tail_trip_topic")
    jobs.tail_topic(_stream(spark, tables_dir, None), out, cp, trigger=AVAILABLE_NOW)
    return jobs.tail_view(spark, out)


TAIL_TRIP_TOPIC_SQL = """
SELECT DISTINCT decode(key) AS key, decode(value) AS value, topic, partition, "offset",
       timezone('UTC', "timestamp") AS "timestamp"
FROM trip_messages
"""


def stream_score_trips(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score unlabelled messages as a stream with the saved model, loaded once."""
    model = trained_model(spark, tables_dir, "stream_score_trips", model_path)
    out, cp = _folders(spark, "stream_score_trips")
    stream = _stream(spark, tables_dir, UNLABELLED_TOPIC)
    jobs.stream_score(stream, model, out, cp, trigger=AVAILABLE_NOW)
    schema = duration.score(model, jobs.feature_stream(spark.createDataFrame([], stream.schema))).select(
        *jobs.SCORED_COLUMNS
    ).schema
    return jobs.stream_score_view(spark, out, schema)


def live_duration_routing(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score unlabelled messages and route each to the long-trip or short-trip topic at 700 seconds."""
    model = trained_model(spark, tables_dir, "live_duration_routing", model_path)
    out, cp = _folders(spark, "live_duration_routing")
    jobs.live_eta(_stream(spark, tables_dir, UNLABELLED_TOPIC), model, out, cp, trigger=AVAILABLE_NOW)
    return jobs.live_eta_view(spark, out)


def live_model_handover(spark: SparkSession, tables_dir: str,
                        takeovers: tuple[str, ...] = ("2016-04-01", "2016-07-01", "2016-10-01")) -> DataFrame:
    """Score unlabelled messages while retrained models take over: each scores from its day on, learnt from earlier pickups."""
    use_utc(spark)
    versions = ModelVersions(spark, f"{run_dir(spark, 'live_model_handover')}/models")
    rows = duration.training_rows(trip_features(read_table(spark, tables_dir, "trips"), keep=("pickup_datetime",))).persist()
    try:
        for version, day in enumerate(takeovers, 1):
            earlier = rows.where(F.col("pickup_datetime") < F.lit(day).cast("timestamp"))
            if not earlier.isEmpty():
                versions.publish(version, datetime.fromisoformat(day), duration.fit_model(earlier, persisted=True))
    finally:
        rows.unpersist()
    out, cp = _folders(spark, "live_model_handover")
    jobs.score_with_versions(_stream(spark, tables_dir, UNLABELLED_TOPIC), versions, out, cp, trigger=AVAILABLE_NOW)
    return jobs.score_with_versions_view(spark, out)


def live_score_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each predicted duration with the finished trip, to watch live errors and collect training data."""
    out, cp = _folders(spark, "live_score_feedback")
    schema = read_table(spark, tables_dir, "duration_scores").schema
    predictions = stream_files(spark, f"{tables_dir.rstrip('/')}/duration_scores.parquet", schema)
    jobs.score_feedback(predictions, _stream(spark, tables_dir, LABELLED_TOPIC), out, cp, AVAILABLE_NOW)
    return jobs.score_feedback_view(spark, out)


LIVE_SCORE_FEEDBACK_SQL = f"""
SELECT DISTINCT s.id, model_version, timezone('UTC', scored_at) AS scored_at, prediction, trip_duration,
       prediction - trip_duration AS error
FROM duration_scores s JOIN ({parsed_labelled()}) p ON s.id = p.id AND s.id <> '' AND NOT isnan(prediction) AND trip_duration IS NOT NULL
 AND p."timestamp" BETWEEN timezone('UTC', scored_at) - INTERVAL 7 DAY AND timezone('UTC', scored_at) + INTERVAL 7 DAY
"""


def live_platform_run(spark: SparkSession, tables_dir: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Run the live index, calendar relay, duration routing and tail side by side; report what each read and wrote.

    Every job has its own checkpoint below ``out``, so a later call with the same folder goes on
    where the jobs stopped.  The duration model is loaded from ``model_path``, or else trained and saved first.
    """
    out = out or run_dir(spark, "live_platform_run")
    if model_path is None:
        model_path = f"{fit_and_save(spark, tables_dir, 'live_platform_run')[1]}/model"
    model = duration.load_model(spark, model_path)
    mapping = search.load_mapping(read_table(spark, tables_dir, "index_mappings"), "trips-live")
    labelled, unlabelled = (_stream(spark, tables_dir, t) for t in (LABELLED_TOPIC, UNLABELLED_TOPIC))
    starts = {
        "live_index": lambda *to: jobs.live_index(labelled, *to, mapping, trigger=AVAILABLE_NOW),
        "calendar_relay": lambda *to: jobs.calendar_relay(labelled, *to, trigger=AVAILABLE_NOW),
        "live_eta": lambda *to: jobs.live_eta(unlabelled, model, *to, trigger=AVAILABLE_NOW),
        "tail": lambda *to: jobs.tail_topic(_stream(spark, tables_dir, None), *to, trigger=AVAILABLE_NOW),
    }
    with ThreadPoolExecutor(len(starts)) as side_by_side:
        for running in [side_by_side.submit(start, f"{out}/{job}/out", f"{out}/{job}/checkpoint") for job, start in starts.items()]:
            running.result()

    log = read_landed_topic(spark, f"{tables_dir.rstrip('/')}/trip_messages.parquet", LABELLED_TOPIC)
    no_id = F.coalesce(F.col("id") == "", F.lit(True))
    without_id = distinct_deliveries(parse_messages(log, LABELLED).select("partition", "offset", no_id.alias("left_out")))
    indexed = jobs.live_documents(spark, f"{out}/live_index/out").read().select("id")
    routed = jobs.live_eta_view(spark, f"{out}/live_eta/out").select(F.lit(False).alias("left_out"))
    dropped = jobs.live_eta_dropped(spark, f"{out}/live_eta/out").select(F.lit(True).alias("left_out"))
    handled = {
        "live_index": without_id,
        "calendar_relay": jobs.calendar_relay_view(spark, f"{out}/calendar_relay/out").withColumn("left_out", F.lit(False)),
        "live_eta": routed.unionByName(dropped),
        "tail": jobs.tail_view(spark, f"{out}/tail/out").withColumn("left_out", F.lit(False)),
    }
    report = [
        rows.agg(F.lit(job).alias("job"), F.count(F.lit(1)).alias("messages_read"), F.count_if("left_out").alias("messages_left_out"))
        .withColumn("records_written", indexed.agg(F.count(F.lit(1))).scalar() if job == "live_index"
                    else F.col("messages_read") - F.col("messages_left_out"))
        for job, rows in handled.items()
    ]
    return reduce(DataFrame.unionByName, report)


def live_window_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickup-window totals per vendor, kept current as labelled messages stream in."""
    out, cp = _folders(spark, "live_window_rollup")
    jobs.live_window_rollup(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, trigger=AVAILABLE_NOW)
    return jobs.live_window_rollup_view(spark, out)


LIVE_WINDOW_ROLLUP_SQL = f"""
WITH p AS ({parsed_labelled(True)})
SELECT time_bucket(INTERVAL 1 HOUR, pickup_datetime) AS window_start, vendor_id, count(*)::BIGINT AS trips,
       avg(trip_duration)::DOUBLE AS avg_duration, avg({sql_nan_null(sql_trip_km())})::DOUBLE AS avg_distance_km
FROM p WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def live_geo_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup grid-cell counts kept current as labelled messages stream in."""
    out, cp = _folders(spark, "live_geo_density")
    jobs.live_geo_density(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, trigger=AVAILABLE_NOW)
    return jobs.live_geo_density_view(spark, out)


LIVE_GEO_DENSITY_SQL = f"""
WITH p AS ({parsed_labelled(True)})
SELECT CAST(floor(pickup_longitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
       CAST(floor(pickup_latitude / 0.01::DOUBLE) AS BIGINT) AS cell_y, count(*)::BIGINT AS trips
FROM p WHERE pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
         AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
GROUP BY 1, 2
"""


def terminal_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sending terminal was busy, with how many trips and for how long."""
    out, cp = _folders(spark, "terminal_sessions")
    jobs.terminal_sessions(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, trigger=AVAILABLE_NOW)
    return jobs.terminal_sessions_table(spark, out).read()


TERMINAL_SESSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT decode(m.key) AS terminal, p.id, p.pickup_datetime, p.trip_duration
           FROM ({parsed_labelled(True)}) p JOIN (SELECT DISTINCT partition, "offset", key FROM trip_messages
                WHERE topic = '{LABELLED_TOPIC}' AND key IS NOT NULL) m USING (partition, "offset")
           WHERE p.pickup_datetime IS NOT NULL),
s AS (SELECT *, CASE WHEN pickup_datetime <= lag(pickup_datetime) OVER (PARTITION BY terminal ORDER BY pickup_datetime)
                          + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM p),
r AS (SELECT *, sum(starts) OVER (PARTITION BY terminal ORDER BY pickup_datetime ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT terminal, min(pickup_datetime) AS session_start, max(pickup_datetime) AS last_pickup, count(*)::BIGINT AS trips,
       sum(trip_duration)::BIGINT AS busy_seconds
FROM r GROUP BY terminal, run
"""


def dedupe_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per trip id from the labelled stream: its earliest message."""
    out, cp = _folders(spark, "dedupe_trip_messages")
    jobs.dedupe_messages(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, trigger=AVAILABLE_NOW)
    return jobs.dedupe_messages_view(spark, out)


DEDUPE_TRIP_MESSAGES_SQL = f"""
WITH p AS (SELECT partition, "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value) AS value,
                  trim(string_split(decode(value), ',')[1], ' ') AS id
           FROM trip_messages WHERE topic = '{LABELLED_TOPIC}')
SELECT id, arg_min(partition, ("timestamp", partition, "offset")) AS partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS "offset",
       min("timestamp") AS "timestamp", arg_min(value, ("timestamp", partition, "offset")) AS value
FROM p WHERE id IS NOT NULL AND id <> '' GROUP BY id
"""


def micro_batch_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch of enriched trips previewed and written to the index and topic outputs; rows per output."""
    out, cp = _folders(spark, "micro_batch_fanout")
    jobs.micro_batch_fanout(_stream(spark, tables_dir, LABELLED_TOPIC), out, cp, trigger=AVAILABLE_NOW)
    return jobs.micro_batch_fanout_view(spark, out)


def _live_docs_sql() -> str:
    return f"""
SELECT id, vendor_id, CAST(pickup_datetime AS DATE) AS pickup_datetime, CAST(dropoff_datetime AS DATE) AS dropoff_datetime,
       passenger_count, store_and_fwd_flag, trip_duration, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, {sql_weekday('pickup_datetime')} AS pickup_dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       {sql_weekday_tr('(dayofweek(pickup_datetime) + 1)')} AS pickupDayofWeek_TR,
       {sql_month_tr('month(pickup_datetime)')} AS pickupMonth_TR,
       {sql_trip_km()} AS haversine_distance_km, {sql_speed(sql_trip_km(), 'trip_duration')} AS travel_speed,
       [pickup_longitude, pickup_latitude] AS pickup_location, [dropoff_longitude, dropoff_latitude] AS dropoff_location,
       "timestamp", partition, "offset"
FROM ({parsed_labelled(True)}) WHERE id IS NOT NULL AND id <> ''
"""


LIVE_TRIP_INDEX_SQL = f"""
WITH s AS (SELECT * EXCLUDE ("timestamp", partition, "offset") FROM ({_live_docs_sql()})
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1),
e AS (SELECT * EXCLUDE (indexed_at) FROM indexed_trips
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY indexed_at DESC) = 1)
SELECT * FROM s
UNION ALL
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = e.id)
"""
