"""Jobs over the landed message log: decoding, parsing, audits and the weekday-hour summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import messages as msg_ops
from tripflow.operators import records, rollups, totals
from tripflow.plans.sql_snippets import (
    labelled_fields,
    parsed_labelled,
    parsed_unlabelled,
    sql_int,
    sql_nan_null,
    sql_speed,
    sql_time,
    sql_trip_km,
    sql_weekday,
)
from tripflow.schemas import LABELLED, LABELLED_TOPIC, PICKUP_ONLY, UNLABELLED, UNLABELLED_TOPIC, Layout
from tripflow.session import run_dir, use_utc
from tripflow.sources import read_landed_topic, read_table


def _messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    use_utc(spark)
    return read_landed_topic(spark, f"{tables_dir.rstrip('/')}/trip_messages.parquet", topic)


def weekday_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips start in each weekday and hour, and how far and fast they go.

    Labelled messages are counted once per message position, parsed, and rolled
    up by pickup weekday (Sunday = 1) and hour.
    """
    parsed = records.parse_messages(_messages(spark, tables_dir, LABELLED_TOPIC), LABELLED)
    needed = parsed.select(
        "partition", "offset", "pickup_datetime", "trip_duration",
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    )
    return rollups.weekday_hour_summary(records.distinct_deliveries(needed))


WEEKDAY_HOUR_SUMMARY_SQL = f"""
WITH p AS ({parsed_labelled(True)}),
k AS (SELECT *, {sql_trip_km()} AS km FROM p WHERE pickup_datetime IS NOT NULL)
SELECT {sql_weekday('pickup_datetime')} AS pickup_dayofweek, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*)::BIGINT AS trips, avg(trip_duration)::DOUBLE AS avg_duration,
       avg({sql_nan_null('km')})::DOUBLE AS avg_distance_km,
       avg({sql_nan_null(sql_speed('km', 'trip_duration'))})::DOUBLE AS avg_speed
FROM k GROUP BY 1, 2
"""


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys and values as text, with position and time."""
    return records.decode_messages(_messages(spark, tables_dir))


DECODE_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM trip_messages
"""


def parse_labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled message values parsed into typed trip columns."""
    return records.parse_messages(_messages(spark, tables_dir, LABELLED_TOPIC), LABELLED)


PARSE_LABELLED_RECORDS_SQL = (
    f"SELECT partition, \"offset\", {labelled_fields('t')} FROM "
    f"(SELECT *, string_split(decode(value), ',') AS t FROM trip_messages WHERE topic = '{LABELLED_TOPIC}')"
)


def parse_unlabelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled message values parsed into typed columns for scoring."""
    return records.parse_messages(_messages(spark, tables_dir, UNLABELLED_TOPIC), UNLABELLED)


PARSE_UNLABELLED_RECORDS_SQL = (
    "SELECT partition, \"offset\", id, vendor_id, pickup_datetime, passenger_count, pickup_longitude, "
    "pickup_latitude, dropoff_longitude, dropoff_latitude FROM ("
    + parsed_unlabelled(False)
    + ")"
)


def parse_pickup_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip id, vendor and pickup time of labelled messages, with the message key."""
    return records.parse_messages(
        _messages(spark, tables_dir, LABELLED_TOPIC), PICKUP_ONLY, keep=("partition", "offset", "key")
    )


PARSE_PICKUP_FIELDS_SQL = f"""
SELECT partition, "offset", decode(key) AS key, trim(t[1], ' ') AS id, {sql_int('t[2]')} AS vendor_id,
       {sql_time('t[3]')} AS pickup_datetime
FROM (SELECT *, string_split(decode(value), ',') AS t FROM trip_messages WHERE topic = '{LABELLED_TOPIC}')
"""


def parse_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff times of labelled messages; NULL for any text not in the strict format."""
    layout = Layout("times", 11, [f for f in LABELLED.fields if f[1] in ("pickup_datetime", "dropoff_datetime")])
    return records.parse_messages(_messages(spark, tables_dir, LABELLED_TOPIC), layout)


PARSE_TRIP_TIMES_SQL = f"""
SELECT partition, "offset", {sql_time('t[3]')} AS pickup_datetime, {sql_time('t[4]')} AS dropoff_datetime
FROM (SELECT *, string_split(decode(value), ',') AS t FROM trip_messages WHERE topic = '{LABELLED_TOPIC}')
"""


def distinct_trips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trip ids per pickup date in the labelled messages."""
    parsed = records.parse_messages(_messages(spark, tables_dir, LABELLED_TOPIC), PICKUP_ONLY)
    return rollups.distinct_ids_by_day(parsed)


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range, repeats, gaps and time range."""
    return msg_ops.partition_offset_audit(_messages(spark, tables_dir))


PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, partition, count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS distinct_offsets,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeated, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS gaps,
       timezone('UTC', min("timestamp")) AS min_ts, timezone('UTC', max("timestamp")) AS max_ts
FROM trip_messages GROUP BY topic, partition
"""


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and event date: messages, late arrivals and the largest lag."""
    return msg_ops.late_message_report(_messages(spark, tables_dir))


LATE_MESSAGE_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", timezone('UTC', "timestamp") AS ts,
                  string_split(decode(value), ',') AS t FROM trip_messages),
e AS (SELECT topic, ts, CASE WHEN topic = '{LABELLED_TOPIC}' THEN {sql_time('t[4]')}
                             WHEN topic = '{UNLABELLED_TOPIC}' THEN {sql_time('t[3]')} END AS ev FROM m),
l AS (SELECT topic, CAST(ev AS DATE) AS event_date, epoch_us(ts) - epoch_us(ev) AS lag_us FROM e WHERE ev IS NOT NULL)
SELECT topic, event_date, count(*)::BIGINT AS messages, count_if(lag_us > 3600000000)::BIGINT AS late,
       CAST(trunc(max(lag_us) / 1000000) AS BIGINT) AS max_lag_s
FROM l GROUP BY 1, 2
"""


def late_share_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending terminal: messages, late arrivals (over an hour after the trip time) and their share."""
    return msg_ops.late_share_by_terminal(_messages(spark, tables_dir))


LATE_SHARE_BY_TERMINAL_SQL = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", timezone('UTC', "timestamp") AS ts, decode(key) AS key,
                  string_split(decode(value), ',') AS t FROM trip_messages),
e AS (SELECT key, ts, CASE WHEN topic = '{LABELLED_TOPIC}' THEN {sql_time('t[4]')}
                           WHEN topic = '{UNLABELLED_TOPIC}' THEN {sql_time('t[3]')} END AS ev FROM m)
SELECT key, count(*)::BIGINT AS messages, count_if(epoch_us(ts) - epoch_us(ev) > 3600000000)::BIGINT AS late,
       count_if(epoch_us(ts) - epoch_us(ev) > 3600000000) / count(*)::DOUBLE AS late_share
FROM e WHERE ev IS NOT NULL GROUP BY key
"""


def top_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terminals sending most messages, with their share of all messages."""
    return msg_ops.top_terminals(_messages(spark, tables_dir))


TOP_TERMINALS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", decode(key) AS key FROM trip_messages),
c AS (SELECT key, count(*)::BIGINT AS messages FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM d)::DOUBLE AS share
FROM c ORDER BY messages DESC, key ASC LIMIT 10
"""


def resume_live_index(spark: SparkSession, tables_dir: str, query_name: str = "live_index") -> DataFrame:
    """Messages the stopped live-index query must still process when it restarts."""
    checkpoints = read_table(spark, tables_dir, "stream_checkpoints")
    return msg_ops.pending_messages(_messages(spark, tables_dir), checkpoints, query_name)


RESUME_LIVE_INDEX_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM trip_messages WHERE topic = '{LABELLED_TOPIC}'),
c AS (SELECT partition, committed_offset FROM stream_checkpoints
      WHERE query_name = 'live_index' AND topic = '{LABELLED_TOPIC}')
SELECT m.topic, m.partition, m."offset", decode(m.key) AS key, decode(m.value) AS value,
       timezone('UTC', m."timestamp") AS "timestamp"
FROM m LEFT JOIN c ON m.partition = c.partition
WHERE c.committed_offset IS NULL OR m."offset" > c.committed_offset
"""


def refresh_daily_totals(spark: SparkSession, tables_dir: str, state: str | None = None, out: str | None = None) -> DataFrame:
    """Bring stored trip totals per pickup date up to date from messages that they do not hold yet.

    ``state`` is the folder an earlier run wrote to its ``out``.  The first run has none and begins
    with the messages that the live index has committed.
    """
    log = _messages(spark, tables_dir, LABELLED_TOPIC)
    out = out or f"{run_dir(spark, 'refresh_daily_totals')}/updated"
    if state is None:
        state = f"{run_dir(spark, 'refresh_daily_totals')}/committed"
        committed = msg_ops.committed_offsets(read_table(spark, tables_dir, "stream_checkpoints"), "live_index")
        totals.update_totals(spark, log, None, state, upto=committed)
    return totals.update_totals(spark, log, state, out)


_NEWEST_SQL = """SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*)::BIGINT AS trips, sum(trip_duration)::BIGINT AS total_duration
FROM (SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1)
WHERE pickup_datetime IS NOT NULL GROUP BY 1"""
REFRESH_DAILY_TOTALS_SQL = f"""
WITH p AS (SELECT * FROM ({parsed_labelled()}) WHERE id <> ''),
c AS (SELECT p.* FROM p JOIN stream_checkpoints c ON p.partition = c.partition AND "offset" <= committed_offset
      AND query_name = 'live_index' AND topic = '{LABELLED_TOPIC}'),
new AS ({_NEWEST_SQL.format(rows='p')}), old AS ({_NEWEST_SQL.format(rows='c')})
SELECT new.*, (old.trips, old.total_duration) IS DISTINCT FROM (new.trips, new.total_duration) AS changed
FROM new LEFT JOIN old USING (pickup_date)
"""


def quarantine_bad_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split labelled messages into accepted trips and quarantined records with their first failing check.

    Accepted records are parsed and appended to a trip table (``out/trips``);
    quarantined ones keep their raw text and reason (``out/quarantine``,
    partitioned by reason); the counts per reason are written to
    ``out/counts``.  The decisions are computed once and persisted for the
    three outputs.  Returns every message position with its reason (NULL when
    accepted), read back from the written outputs.
    """
    from pyspark import StorageLevel

    out = out or run_dir(spark, "quarantine_bad_records")
    decided = msg_ops.quarantine_decisions(_messages(spark, tables_dir, LABELLED_TOPIC)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        decided.filter(F.col("reason").isNull()).select(*LABELLED.names).write.mode("overwrite").parquet(f"{out}/trips")
        decided.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason").write.mode(
            "overwrite"
        ).partitionBy("reason").parquet(f"{out}/quarantine")
        decided.groupBy("reason").agg(F.count(F.lit(1)).alias("messages")).write.mode("overwrite").parquet(
            f"{out}/counts"
        )
        decided.filter(F.col("reason").isNull()).select(
            "partition", "offset", "value", F.lit(None).cast("string").alias("reason")
        ).write.mode("overwrite").parquet(f"{out}/accepted_positions")
    finally:
        decided.unpersist()
    # Either output may be empty, so neither schema is left to inference.
    written = spark.read.schema("partition int, offset long, value string, reason string")
    return written.parquet(f"{out}/accepted_positions").unionByName(written.parquet(f"{out}/quarantine"))


QUARANTINE_DECISIONS_SQL = f"""
WITH m AS (SELECT DISTINCT partition, "offset", decode(value) AS value FROM trip_messages WHERE topic = '{LABELLED_TOPIC}'),
p AS (SELECT partition, "offset", value, len(string_split(regexp_replace(value, '\\r$', ''), ',')) AS n,
             {labelled_fields("string_split(value, ',')")} FROM m)
SELECT partition, "offset", value,
  CASE WHEN value IS NULL OR value = '' THEN 'null_value'
       WHEN n <> 11 THEN 'field_count'
       WHEN id = '' OR id = 'id' THEN 'bad_id'
       WHEN vendor_id IS NULL OR passenger_count IS NULL OR trip_duration IS NULL OR pickup_longitude IS NULL
         OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL THEN 'bad_number'
       WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'bad_time'
  END AS reason
FROM p
"""
