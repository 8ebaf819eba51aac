"""Message-log audits: delivery gaps, lateness, hot keys, resume points and bad records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import parse_time
from tripflow.operators.records import distinct_deliveries, parse_fields
from tripflow.schemas import LABELLED, LABELLED_TOPIC, UNLABELLED_TOPIC

# Which topic each streaming job reads.
QUERY_TOPICS = {
    "live_index": LABELLED_TOPIC,
    "calendar_relay": LABELLED_TOPIC,
    "live_eta": UNLABELLED_TOPIC,
}

LATE_AFTER_S = 3600


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, repeats, offset range, gaps and time range.

    Offsets are first reduced to one row per (topic, partition, offset) with their
    copy count, then rolled up per partition; both steps aggregate map-side.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("_t0").alias("min_ts"),
            F.max("_t1").alias("max_ts"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "distinct_offsets",
            (F.col("rows") - F.col("distinct_offsets")).alias("repeated"),
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("gaps"),
            "min_ts",
            "max_ts",
        )
    )


def _with_event(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct message positions with their event time and lag; rows without a readable event time dropped.

    The event time is the dropoff time of labelled records and the pickup time
    of unlabelled ones; the lag is the broker time minus the event time, in
    microseconds.
    """
    tokens = F.split(F.col("value").cast("string"), ",", -1)
    event = F.when(F.col("topic") == LABELLED_TOPIC, parse_time(F.get(tokens, 3))).when(
        F.col("topic") == UNLABELLED_TOPIC, parse_time(F.get(tokens, 2))
    )
    positions = distinct_deliveries(
        messages.select("topic", "partition", "offset", "timestamp", *keep, event.alias("_event"))
    )
    return positions.filter(F.col("_event").isNotNull()).withColumn(
        "_lag_us", F.unix_micros("timestamp") - F.unix_micros(F.col("_event"))
    )


def late_message_report(messages: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per topic and event date: messages, how many arrived over an hour late, and the largest lag."""
    return (
        _with_event(messages)
        .groupBy("topic", F.to_date("_event").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_lag_us") > late_after_s * 1_000_000).alias("late"),
            F.max("_lag_us").alias("_max_us"),
        )
        .select(
            "topic",
            "event_date",
            "messages",
            "late",
            F.expr("_max_us div 1000000").cast("bigint").alias("max_lag_s"),
        )
    )


def late_share_by_terminal(messages: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per sending terminal: messages with a readable event time, how many arrived late, and the late share.

    Event times are those of :func:`late_message_report`.  A terminal whose
    messages are often late is buffering or has a wrong clock.  NULL keys form
    one group.
    """
    return (
        _with_event(messages.select("topic", "partition", "offset", "timestamp", "key", "value"), keep=("key",))
        .groupBy(F.col("key").cast("string").alias("key"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_lag_us") > late_after_s * 1_000_000).alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("messages"))
    )


def top_terminals(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys sending most messages, ranked, with their share of all messages.

    Counting aggregates map-side, so the hot key costs one partial row per task.
    One rollup counts each key and all messages, so the log is read once, and the
    ranking keeps only ``k`` keys and the total before a single small merge.
    """
    counts = (
        distinct_deliveries(messages.select("topic", "partition", "offset", "key"))
        .select(F.col("key").cast("string").alias("key"))
        .rollup("key")
        .agg(F.count(F.lit(1)).alias("messages"), F.grouping("key").alias("_total"))
        .filter((F.col("_total") == 1) | F.col("key").isNotNull())
    )
    order = [F.desc("_total"), F.desc("messages"), F.asc("key")]
    ranked = Window.orderBy(*order)  # the total comes first, as rank 0
    return counts.orderBy(*order).limit(k + 1).select(
        (F.row_number().over(ranked) - 1).cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / F.first("messages").over(ranked)).cast("double").alias("share"),
    ).filter("rank > 0")


def committed_offsets(checkpoints: DataFrame, query_name: str) -> dict[int, int]:
    """The last offset a query has committed in each partition of its topic; one row per partition is read."""
    rows = (
        checkpoints.filter((F.col("query_name") == query_name) & (F.col("topic") == QUERY_TOPICS[query_name]))
        .groupBy("partition")
        .agg(F.max("committed_offset").alias("committed"))
        .collect()
    )
    return {r["partition"]: r["committed"] for r in rows}


def is_pending(committed: dict[int, int]) -> Column:
    """True for messages after the committed offset of their partition, and for those of other partitions."""
    if not committed:
        return F.lit(True)
    known = F.create_map(*[c for p, o in committed.items() for c in (F.lit(p), F.lit(o).cast("bigint"))])
    return F.col("offset") > F.coalesce(F.try_element_at(known, F.col("partition")), F.lit(-1))


def pending_messages(messages: DataFrame, checkpoints: DataFrame, query_name: str = "live_index") -> DataFrame:
    """Messages a stopped streaming query still has to process after a restart.

    A message is pending when its offset is above the query's committed offset for
    its partition, or when the partition has no committed offset at all.
    """
    pending = messages.filter(
        (F.col("topic") == QUERY_TOPICS[query_name]) & is_pending(committed_offsets(checkpoints, query_name)))
    return distinct_deliveries(pending.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp"))


def starting_offsets(checkpoints: DataFrame, query_name: str, partitions: list[int] | None = None) -> str:
    """Kafka ``startingOffsets`` JSON that resumes a query right after its last committed offsets.

    Partitions listed in ``partitions`` without a committed offset start from the earliest offset (-2).
    """
    import json

    offsets = {str(p): o + 1 for p, o in committed_offsets(checkpoints, query_name).items()}
    for p in partitions or []:
        offsets.setdefault(str(p), -2)
    return json.dumps({QUERY_TOPICS[query_name]: dict(sorted(offsets.items(), key=lambda kv: int(kv[0])))})


QUARANTINE_REASONS = ["null_value", "field_count", "bad_id", "bad_number", "bad_time"]


def quarantine_decisions(messages: DataFrame) -> DataFrame:
    """Each labelled message with its raw text and the first failing check (NULL when it passes).

    Checks, in order: empty or NULL value; not exactly 11 fields once a trailing
    carriage return is removed; an id that is empty or the header's 'id'; a number
    that does not parse; a time that does not parse.  NaN coordinates pass.
    """
    decoded = distinct_deliveries(
        messages.select("partition", "offset", F.col("value").cast("string").alias("value"))
    )
    v = F.col("value")
    trimmed = F.regexp_replace(v, "\r$", "")
    numbers = ["vendor_id", "passenger_count", "trip_duration", "pickup_longitude", "pickup_latitude",
               "dropoff_longitude", "dropoff_latitude"]
    parsed = decoded.select("partition", "offset", "value", F.size(F.split(trimmed, ",", -1)).alias("_n"),
                            *parse_fields(v, LABELLED))
    bad_number = F.lit(False)
    for n in numbers:
        bad_number = bad_number | F.col(n).isNull()
    reason = (
        F.when(v.isNull() | (v == ""), "null_value")
        .when(F.col("_n") != LABELLED.width, "field_count")
        .when((F.col("id") == "") | (F.col("id") == "id"), "bad_id")
        .when(bad_number, "bad_number")
        .when(F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull(), "bad_time")
    )
    return parsed.withColumn("reason", reason)
