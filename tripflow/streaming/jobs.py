"""Streaming trip jobs.

Every job takes a message stream (Kafka or a landed log read as a stream); the
same transforms work on a bounded table, which keeps batch and stream results
identical.  A message position delivered twice is handled in one of two ways:

* Jobs whose output is keyed by message position or trip id (calendar relay,
  tail, scoring, routing, live index, fan-out) remove copies inside each micro-batch with
  a ``distinct`` that combines map-side, and their views remove copies that
  landed in different micro-batches on read.  They keep no de-duplication state.
* Jobs that count (window rollup, grid cells) need every position exactly once across
  micro-batches.  They remember the positions they counted as ranges of offsets, a few
  rows per topic partition (:mod:`tripflow.streaming.positions`).

Each job writes through ``foreachBatch`` under the micro-batch's id, so a micro-batch
replayed after a failure changes nothing; the ``*_view`` functions read the outputs
back as the job's current result.  What grows for as long as a job runs, the live index
and all counts, is merged level by level (:mod:`tripflow.streaming.deltas`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import grid_cell, haversine_km
from tripflow.functions.geo import valid_coordinate
from tripflow.models import duration
from tripflow.models.versions import ModelVersions
from tripflow.operators import enrich, records, rollups, scores, search
from tripflow.operators.enrich import trip_features
from tripflow.schemas import FEATURES, LABELLED, LIVE_DOCUMENT_COLUMNS, MESSAGE_SCHEMA, PICKUP_ONLY, UNLABELLED
from tripflow.sinks import write_landed_index, write_landed_topic
from tripflow.sinks.index import VERSION_FIELD
from tripflow.sinks.topics import landed_publisher
from tripflow.streaming.deltas import DeltaTable, batch_key
from tripflow.streaming.positions import handled_positions, not_in, offset_ranges
from tripflow.streaming.runner import Trigger, batch_writer, read_batches, run

VERSION = ["timestamp", "partition", "offset"]
CALENDAR_TOPIC = "trips-calendar"


def deliveries(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each message position once."""
    return messages.dropDuplicates(["topic", "partition", "offset"]) if dedupe else messages


def once_per_batch(write):
    """Wrap a ``foreachBatch`` writer so copies of a row inside one micro-batch are written once.

    The micro-batch is a static DataFrame, so ``distinct`` combines copies
    map-side before its shuffle: a heavily repeated message costs one row per task.
    """

    def write_distinct(df: DataFrame, batch_id: int) -> None:
        write(df.distinct(), batch_id)

    return write_distinct


def output_schema(spark: SparkSession, transform):
    """Schema of a transform's output, found by applying it to an empty message table."""
    return transform(spark.createDataFrame([], MESSAGE_SCHEMA)).schema


# ---------------------------------------------------------------- live index


def live_document_stream(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Labelled messages as live search documents, with the message position kept as version."""
    parsed = records.parse_messages(deliveries(messages, dedupe), LABELLED, keep=tuple(VERSION))
    parsed = parsed.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    return enrich.live_documents(parsed, keep=tuple(VERSION))


def message_version():
    """The message's place in time as one number: its timestamp in microseconds, then its partition.

    Messages of one partition with equal timestamps get equal numbers; they arrive in the order of
    their offsets, and the index lets the later of two equal versions win.
    """
    return F.unix_micros("timestamp") * 1024 + F.pmod(F.col("partition"), F.lit(1024))


def newest_documents(docs: DataFrame) -> DataFrame:
    """Of each trip's documents, the one whose message came last, with that message's version."""
    payload = [c for c in docs.columns if c not in ("id", *VERSION)]
    best = F.max(F.struct(*VERSION, F.struct(*payload).alias("row")))
    return docs.groupBy("id").agg(best.alias("best")).select("id", *(f"best.{v}" for v in VERSION), "best.row.*")


def live_documents(spark: SparkSession, out: str) -> DeltaTable:
    """The documents that :func:`live_index` has written to ``out``, one per trip id."""
    return DeltaTable(spark, f"{out}/docs", output_schema(spark, live_document_stream), newest_documents)


def live_index(messages: DataFrame, out: str, checkpoint: str, mapping: dict[str, str] | None = None,
               trigger: Trigger = Trigger(processing_time="10 seconds"), dedupe: bool = False, publish=None):
    """Index labelled messages as enriched documents, one per trip id, every 10 seconds.

    Each micro-batch keeps the newest document per trip id (greatest message
    timestamp, partition, offset) and writes it twice: to the document store
    (``out/docs``) that :func:`live_index_view` reads, and as JSON bodies
    conformed to the index mapping with the index's field names (``out/bodies``),
    which is what the search index receives, keyed by trip id.  ``publish`` (for
    example :func:`tripflow.sinks.index.index_publisher`) additionally sends the
    conformed documents to a live search index.
    """
    docs = live_documents(messages.sparkSession, out)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        newest = newest_documents(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            docs.append(newest, batch_key(df.sparkSession, batch_id))
            body = newest.select(*LIVE_DOCUMENT_COLUMNS, message_version().alias(VERSION_FIELD))
            if mapping:
                body = search.conform_to_mapping(body, mapping)
            write_landed_index(body.drop(VERSION_FIELD), f"{out}/bodies", batch_id)
            if publish is not None:
                publish(body, batch_id)
        finally:
            newest.unpersist()

    return run(live_document_stream(messages, dedupe), on_batch, checkpoint, trigger)


def live_index_view(spark: SparkSession, out: str, existing: DataFrame) -> DataFrame:
    """The index after the stream: a streamed document replaces the indexed one; the newest message wins."""
    streamed = live_documents(spark, out).read()
    return search.merge_documents(existing, streamed, VERSION, ["indexed_at"], LIVE_DOCUMENT_COLUMNS)


# ---------------------------------------------------------------- calendar relay


def calendar_stream(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Each labelled message as a calendar record keyed like the source message."""
    parsed = records.parse_messages(deliveries(messages, dedupe), PICKUP_ONLY, keep=("partition", "offset", "key"))
    return parsed.select("partition", "offset", "key", records.encode_calendar(parsed).alias("value"))


def calendar_relay(messages: DataFrame, out: str, checkpoint: str, topic: str = CALENDAR_TOPIC,
                   trigger: Trigger = Trigger(), dedupe: bool = False, publish=None):
    """Relay labelled messages as calendar records to a second topic, message keys unchanged.

    Records go to the landed topic folder ``out``, or to ``publish`` (for example
    :func:`tripflow.sinks.topics.kafka_publisher`) when one is given.  Copies of a
    position inside a micro-batch are sent once.
    """
    publish = publish or landed_publisher(out, topic)
    return run(calendar_stream(messages, dedupe), once_per_batch(publish), checkpoint, trigger)


def calendar_relay_view(spark: SparkSession, out: str) -> DataFrame:
    """The relayed records, one per message position."""
    schema = output_schema(spark, calendar_stream)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames()).distinct()


# ---------------------------------------------------------------- tail


def tail_topic(messages: DataFrame, out: str, checkpoint: str, rows: int = 20,
               trigger: Trigger = Trigger(processing_time="2 seconds"), dedupe: bool = False):
    """Print up to ``rows`` decoded messages of every micro-batch, untruncated, and keep them in ``out``.

    Only ``rows`` rows per batch reach the driver for printing; the full batch
    is written by the executors.
    """
    write = batch_writer(out)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            print(f"-- micro-batch {batch_id}")
            df.show(rows, truncate=False)
            write(df, batch_id)
        finally:
            df.unpersist()

    return run(records.decode_messages(deliveries(messages, dedupe)), on_batch, checkpoint, trigger)


def tail_view(spark: SparkSession, out: str) -> DataFrame:
    """Every decoded message shown, one per message position."""
    schema = output_schema(spark, records.decode_messages)
    return read_batches(spark, out, schema).drop("batch_id").distinct()


# ---------------------------------------------------------------- scoring


def feature_stream(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Unlabelled messages as the six model features, with position and trip id."""
    parsed = records.parse_messages(deliveries(messages, dedupe), UNLABELLED)
    return trip_features(parsed, label=False, keep=("partition", "offset", "id"))


SCORED_COLUMNS = ["partition", "offset", "id", *FEATURES, "prediction"]


def stream_score(messages: DataFrame, model, out: str, checkpoint: str, trigger: Trigger = Trigger(),
                 dedupe: bool = False):
    """Score unlabelled messages with a model loaded once by the caller.

    Each micro-batch's feature rows are persisted, de-duplicated (copies are
    scored once), filtered to rows with six valid features and scored.  The
    validity filter runs on the persisted columns: left in the streaming plan,
    the optimizer would push it below the parsing and re-derive the distance
    from the raw text for every condition it appears in.
    """
    write = batch_writer(out)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = rows.filter(duration.features_valid())
            write(duration.score(model, valid).select(*SCORED_COLUMNS), batch_id)
        finally:
            rows.unpersist()

    return run(feature_stream(messages, dedupe), on_batch, checkpoint, trigger)


def stream_score_view(spark: SparkSession, out: str, schema) -> DataFrame:
    """The scored messages, one per message position (scoring is deterministic, so copies are equal)."""
    return read_batches(spark, out, schema).drop("batch_id").distinct()


HANDOVER = "partition int, offset long, id string, model_version int, prediction double"


def score_with_versions(messages: DataFrame, versions: ModelVersions, out: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Score unlabelled messages with the model version of their time; every micro-batch looks for new versions."""
    write = batch_writer(out, T.StructType.fromDDL(HANDOVER).fieldNames())

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(versions.score(rows.filter(duration.features_valid())), batch_id)
        finally:
            rows.unpersist()

    position = ("partition", "offset", "timestamp")
    parsed = records.parse_messages(messages, UNLABELLED, keep=position)
    return run(trip_features(parsed, label=False, keep=(*position, "id")), on_batch, checkpoint, trigger)


def score_with_versions_view(spark: SparkSession, out: str) -> DataFrame:
    """The scored messages, one per message position."""
    return read_batches(spark, out, T.StructType.fromDDL(HANDOVER)).drop("batch_id").distinct()


ROUTED_COLUMNS = ["partition", "offset", "id", "topic", "value", "prediction"]


def live_eta(messages: DataFrame, model, out: str, checkpoint: str, trigger: Trigger = Trigger(),
             ties: str = "short", dedupe: bool = False, publish=None):
    """Score unlabelled messages and route each to the long-trip or short-trip topic at 700 seconds.

    Each micro-batch notes the positions of messages dropped for invalid features (in
    ``out/dropped``) and their number (:func:`live_eta_report`), scores the rest, and publishes every prediction in one
    write to the topic chosen per row, keyed by trip id (``out/topics``, or
    ``publish`` such as :func:`tripflow.sinks.topics.kafka_publisher`).  The
    model is loaded once by the caller and shipped with the plan.
    """
    publish = publish or landed_publisher(f"{out}/topics")
    drop = batch_writer(f"{out}/dropped", ["partition", "offset"])
    report = batch_writer(f"{out}/report")
    valid = duration.features_valid()

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            drop(df.filter(~valid), batch_id)
            report(df.agg(F.count_if(valid).alias("scored"), F.count_if(~valid).alias("dropped")), batch_id)
            scored = duration.score(model, df.filter(valid))
            routed = scores.route(scored, ties=ties).withColumn("value", records.encode_prediction(scored))
            publish(
                routed.select(F.col("id").alias("key"), "value", "topic", "partition", "offset", "id", "prediction"),
                batch_id,
            )
        finally:
            df.unpersist()

    return run(feature_stream(messages, dedupe), on_batch, checkpoint, trigger)


def live_eta_view(spark: SparkSession, out: str) -> DataFrame:
    """The routed predictions, one per message position."""
    schema = "partition int, offset long, id string, topic string, value string, prediction double"
    return spark.read.schema(schema).parquet(f"{out}/topics").select(*ROUTED_COLUMNS).distinct()


def live_eta_dropped(spark: SparkSession, out: str) -> DataFrame:
    """Positions of the messages that could not be scored."""
    return spark.read.schema("partition int, offset long").parquet(f"{out}/dropped").select("partition", "offset").distinct()


def live_eta_report(spark: SparkSession, out: str) -> DataFrame:
    """Per micro-batch, how many messages were scored and how many dropped for invalid features."""
    return read_batches(spark, f"{out}/report", T.StructType.fromDDL("scored long, dropped long")).select("batch_id", "scored", "dropped")


# ---------------------------------------------------------------- feedback on scores


def score_feedback_stream(predictions: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """Pair predictions with the finished trips whose message came at most ``days`` before or after.

    Either may arrive first.  Each waits until the newest times of both streams are ``2 * days``
    and the window itself later, so the state stays bounded.  Copies are removed before they pair up.
    """
    wait = f"{2 * days} days"
    made = (
        predictions.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
        .select("id", "model_version", "scored_at", "prediction")
        .withWatermark("scored_at", wait)
        .dropDuplicates()
    )
    finished = (
        records.parse_messages(messages, LABELLED, keep=("timestamp",))
        .filter("id <> '' AND trip_duration IS NOT NULL")
        .select(F.col("id").alias("trip"), F.col("timestamp").alias("finished_at"), "trip_duration")
        .withWatermark("finished_at", wait)
        .dropDuplicates()
    )
    near = F.expr(f"id = trip AND finished_at BETWEEN scored_at - INTERVAL {days} DAYS AND scored_at + INTERVAL {days} DAYS")
    return made.join(finished, near).select(
        "id", "model_version", "scored_at", "prediction", "trip_duration", (F.col("prediction") - F.col("trip_duration")).alias("error"))


FEEDBACK = "id string, model_version string, scored_at timestamp, prediction double, trip_duration int, error double"


def score_feedback(predictions: DataFrame, messages: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Write each prediction with the true duration once its trip is known."""
    return run(score_feedback_stream(predictions, messages), once_per_batch(batch_writer(out)), checkpoint, trigger)


def score_feedback_view(spark: SparkSession, out: str) -> DataFrame:
    """Each pair once, also where a trip was sent again."""
    return spark.read.schema(FEEDBACK).parquet(out).drop("batch_id").distinct()


# ---------------------------------------------------------------- stateful aggregates


def with_unseen(seen: DeltaTable, df: DataFrame, key: str, count) -> None:
    """Call ``count`` with the messages of a micro-batch that no earlier one held, then remember their positions.

    Copies inside the micro-batch are combined before the shuffle.  The positions are noted last: a
    micro-batch that failed before that is counted again, into tables that take it in only once.
    """
    rows = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count(rows if seen.has(key) else not_in(rows, seen.read()))
        seen.append(offset_ranges(rows), key)
    finally:
        rows.unpersist()


WINDOW = ["window_start", "window_end", "vendor_id"]
WINDOW_TOTALS = ("window_start timestamp, window_end timestamp, vendor_id int, trips long, durations long, seconds long, "
                 "distances long, km double")


def add_up(keys: list[str]):
    """A merge that adds up all columns but ``keys``."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in df.columns if c not in keys))

    return merge


def window_totals(spark: SparkSession, out: str) -> DeltaTable:
    return DeltaTable(spark, f"{out}/windows", WINDOW_TOTALS, add_up(WINDOW))


def window_means(totals: DataFrame) -> DataFrame:
    return totals.select("window_start", "vendor_id", "trips", F.try_divide("seconds", "durations").alias("avg_duration"),
                         F.try_divide("km", "distances").alias("avg_distance_km"))


def live_window_rollup(messages: DataFrame, out: str, checkpoint: str, window: str = "1 hour",
                       lateness: str = "6 hours", trigger: Trigger = Trigger(), emit: str = "update"):
    """Trips, mean duration and distance per tumbling pickup-time window and vendor.

    A row is late, and left out, when its pickup time is more than ``lateness`` older than the
    newest one of all earlier micro-batches.  :func:`live_window_rollup_view` has all windows, those
    still open included.  ``emit="closed"`` also writes each window once, to ``out/closed``, as soon
    as no row can be in time for it (:func:`closed_windows_view`).
    """
    if emit not in ("update", "closed"):
        raise ValueError("emit must be 'update' or 'closed'")
    spark = messages.sparkSession
    totals, seen = window_totals(spark, out), handled_positions(spark, f"{out}/seen")
    newest = DeltaTable(spark, f"{out}/newest", "pickup long", lambda df: df.agg(F.max("pickup").alias("pickup")))
    write_closed = batch_writer(f"{out}/closed")
    km = rollups.finite_or_null(F.col("km"))
    counted = [F.count("*").alias("trips"), F.count("trip_duration").alias("durations"), F.sum("trip_duration").alias("seconds"),
               F.count(km).alias("distances"), F.sum(km).alias("km")]

    def limit(pickup: int | None):
        """Rows before this time are late; none are while no pickup time is known."""
        return F.coalesce(F.timestamp_micros(F.lit(pickup)) - F.expr(f"INTERVAL {lateness}"), F.lit("0001-01-01").cast("timestamp"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        key = batch_key(df.sparkSession, batch_id)
        if newest.has(key):  # a replay of a micro-batch whose outputs are all written
            return
        before = newest.read().first().pickup

        def count(rows: DataFrame) -> None:
            start = F.window("pickup_datetime", window)
            totals.append(
                rows.where(F.col("pickup_datetime") >= limit(before))
                .groupBy(start.start.alias("window_start"), start.end.alias("window_end"), "vendor_id").agg(*counted), key)
            after = rows.agg(F.max(F.unix_micros("pickup_datetime"))).first()[0]
            after = max((pickup for pickup in (before, after) if pickup is not None), default=None)
            if emit == "closed":
                end = F.col("window_end")
                write_closed(window_means(totals.read().where((end > limit(before)) & (end <= limit(after)))), batch_id)
            latest.append((after,))

        latest: list[tuple] = []
        with_unseen(seen, df, key, count)
        newest.append(spark.createDataFrame(latest, newest.schema), key)

    parsed = records.parse_messages(messages, LABELLED, keep=("topic", "partition", "offset"))
    distance = haversine_km(*(F.col(c) for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")))
    rows = parsed.select("topic", "partition", "offset", "pickup_datetime", "vendor_id", "trip_duration", distance.alias("km"))
    return run(rows, on_batch, checkpoint, trigger)


def live_window_rollup_view(spark: SparkSession, out: str) -> DataFrame:
    return window_means(window_totals(spark, out).read())


def closed_windows_view(spark: SparkSession, out: str) -> DataFrame:
    """The windows that ``emit="closed"`` has written, each once."""
    schema = window_means(spark.createDataFrame([], WINDOW_TOTALS)).schema
    return read_batches(spark, f"{out}/closed", schema).drop("batch_id")


def cell_counts(spark: SparkSession, out: str) -> DeltaTable:
    return DeltaTable(spark, f"{out}/cells", "cell_x long, cell_y long, trips long", add_up(["cell_x", "cell_y"]))


def live_geo_density(messages: DataFrame, out: str, checkpoint: str,
                     cell_degrees: float = rollups.DEFAULT_CELL_DEGREES, trigger: Trigger = Trigger()):
    """Keep pickup-cell trip counts current for the live map; every message position counts once."""
    spark = messages.sparkSession
    counts, seen = cell_counts(spark, out), handled_positions(spark, f"{out}/seen")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        key = batch_key(df.sparkSession, batch_id)
        with_unseen(seen, df, key, lambda rows: counts.append(
            rows.where("cell_x IS NOT NULL").groupBy("cell_x", "cell_y").agg(F.count("*").alias("trips")), key))

    parsed = records.parse_messages(messages, LABELLED, keep=("topic", "partition", "offset"))
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    valid = valid_coordinate(lon) & valid_coordinate(lat)
    cells = [F.when(valid, grid_cell(c, cell_degrees)).alias(name) for c, name in ((lon, "cell_x"), (lat, "cell_y"))]
    return run(parsed.select("topic", "partition", "offset", *cells), on_batch, checkpoint, trigger)


def live_geo_density_view(spark: SparkSession, out: str) -> DataFrame:
    return cell_counts(spark, out).read()


def first_message_stream(messages: DataFrame) -> DataFrame:
    """Per trip id, the earliest message (smallest timestamp, partition, offset) seen so far.

    A streaming aggregation: partial minimums are combined map-side and the state
    keeps one small row per trip id.  Copies of a position share the same
    (timestamp, partition, offset), so re-deliveries cannot change the result.
    """
    parsed = records.parse_messages(messages, LABELLED, keep=("partition", "offset", "timestamp", "value"))
    first = F.min(F.struct("timestamp", "partition", "offset", "value"))
    return (
        parsed.filter(F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy("id")
        .agg(first.alias("_m"))
        .select("id", "_m.partition", "_m.offset", "_m.timestamp", "_m.value")
    )


def dedupe_messages(messages: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Reduce the labelled stream to one record per trip id, dropping re-sent and replayed copies."""
    return run(first_message_stream(messages), batch_writer(out), checkpoint, trigger, output_mode="update")


def dedupe_messages_view(spark: SparkSession, out: str) -> DataFrame:
    schema = output_schema(spark, first_message_stream)
    rows = read_batches(spark, out, schema)
    first = F.min(F.struct("timestamp", "partition", "offset", "value"))
    return rows.groupBy("id").agg(first.alias("_m")).select("id", "_m.partition", "_m.offset", "_m.timestamp", "_m.value")


# ---------------------------------------------------------------- terminal sessions


SESSION = "terminal string, session_start timestamp, last_pickup timestamp, trips long, busy_seconds long"


def join_sessions(minutes: int):
    """A merge that joins a terminal's sessions when at most ``minutes`` lie between them."""

    def merge(sessions: DataFrame, within: tuple[str, ...] = ("terminal",)) -> DataFrame:
        order = W.partitionBy(*within).orderBy("session_start", "last_pickup")
        reached = F.max("last_pickup").over(order.rowsBetween(W.unboundedPreceding, -1))
        starts = F.when(F.col("session_start") <= reached + F.expr(f"INTERVAL {minutes} MINUTES"), 0).otherwise(1)
        run = sessions.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
        return run.groupBy(*within, "run").agg(
            F.min("session_start").alias("session_start"), F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"), F.sum("busy_seconds").alias("busy_seconds"),
        ).select(*T.StructType.fromDDL(SESSION).fieldNames())

    return merge


def terminal_sessions_table(spark: SparkSession, out: str, minutes: int = 30) -> DeltaTable:
    return DeltaTable(spark, f"{out}/sessions", SESSION, join_sessions(minutes))


def terminal_sessions(messages: DataFrame, out: str, checkpoint: str, minutes: int = 30, days: int = 7, trigger: Trigger = Trigger()):
    """Follow each terminal's sessions: runs of trips whose pickups are at most ``minutes`` apart.

    Every micro-batch turns its new trips into small sessions, which join those around them when tables are merged; a late
    trip so joins two sessions.  To tell new trips from re-sent ones, the job remembers the trips of the last ``days`` before
    the newest pickup.  Older ones that arrive after that are left out, so what it remembers stays bounded.
    """
    spark = messages.sparkSession
    trip = ["terminal", "id", "pickup_datetime", "trip_duration"]
    sessions = terminal_sessions_table(spark, out, minutes)

    def recent(trips: DataFrame) -> DataFrame:
        oldest = trips.agg((F.max("pickup_datetime") - F.expr(f"INTERVAL {days} DAYS")).alias("oldest"))
        return trips.distinct().join(F.broadcast(oldest), F.col("pickup_datetime") >= F.col("oldest")).drop("oldest")

    seen = DeltaTable(spark, f"{out}/seen", "terminal string, id string, pickup_datetime timestamp, trip_duration int", recent)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        key = batch_key(df.sparkSession, batch_id)
        if seen.has(key):  # a replay of a micro-batch whose outputs are all written
            return
        known = seen.read().persist(StorageLevel.MEMORY_AND_DISK)
        trips = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = known.agg(F.max(F.unix_micros("pickup_datetime"))).first()[0]
            if newest is not None:
                fresh = F.unix_micros("pickup_datetime") >= newest - days * 86_400_000_000
                same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in trip]
                new = trips.where(fresh).alias("new").join(known.alias("known"), same, "left_anti")
            else:
                new = trips
            single = new.select("terminal", F.col("pickup_datetime").alias("session_start"), F.col("pickup_datetime").alias("last_pickup"),
                                F.lit(1).cast("long").alias("trips"), F.col("trip_duration").cast("long").alias("busy_seconds"))
            # Within days first, so a terminal that sends a large share of all trips spreads over tasks.
            by_day = single.withColumn("day", F.to_date("session_start"))
            sessions.append(sessions.merge(sessions.merge(by_day, ("terminal", "day"))), key)
            seen.append(trips, key)
        finally:
            trips.unpersist()
            known.unpersist()

    parsed = records.parse_messages(messages, LABELLED, keep=("key",)).withColumnRenamed("key", "terminal")
    return run(parsed.where("terminal IS NOT NULL AND pickup_datetime IS NOT NULL").select(*trip), on_batch, checkpoint, trigger)


# ---------------------------------------------------------------- fan-out


def micro_batch_fanout(messages: DataFrame, out: str, checkpoint: str, preview_rows: int = 5,
                       trigger: Trigger = Trigger(processing_time="10 seconds"), dedupe: bool = False):
    """Send each micro-batch of enriched trips to several outputs at once.

    The batch is persisted once and reused for a preview, the index output
    (JSON bodies keyed by trip id) and the topic output (calendar records keyed by
    trip id); the row count of each output is recorded per batch in ``out/stats``.
    A micro-batch is listed as complete after all its outputs are written, and
    :func:`fanout_output` reads only what is listed: all outputs of a micro-batch or none.
    """
    complete = complete_batches(messages.sparkSession, out)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            df.show(preview_rows, truncate=False)
            # The index keeps one document per trip: the newest message of the batch.
            docs = search.newest_per_key(df, "id", VERSION, [c for c in df.columns if c != "id"]).select(*LIVE_DOCUMENT_COLUMNS)
            write_landed_index(docs, f"{out}/index", batch_id)
            cal = df.select(F.col("id").alias("key"), records.encode_calendar(df, ts="_pickup_ts").alias("value"))
            write_landed_topic(cal, f"{out}/topic", topic=CALENDAR_TOPIC, batch_id=batch_id)
            n = df.count()
            spark = df.sparkSession
            spark.createDataFrame(
                [(batch_id, "preview", min(n, preview_rows)), (batch_id, "index", docs.count()), (batch_id, "topic", n)],
                "batch_id long, output string, rows long",
            ).write.mode("overwrite").parquet(f"{out}/stats/batch_id={batch_id}")
            done = spark.createDataFrame([("batches", 0, batch_id, batch_id)], complete.schema)
            complete.append(done, batch_key(spark, batch_id))
        finally:
            df.unpersist()

    parsed = records.parse_messages(deliveries(messages, dedupe), LABELLED, keep=tuple(VERSION))
    parsed = parsed.filter(F.col("id").isNotNull() & (F.col("id") != "")).withColumn("_pickup_ts", F.col("pickup_datetime"))
    docs = enrich.live_documents(parsed, keep=("_pickup_ts", *VERSION))
    return run(docs, on_batch, checkpoint, trigger)


def complete_batches(spark: SparkSession, out: str) -> DeltaTable:
    """The micro-batches with all outputs written: ids come one after the other, so they take one range."""
    return handled_positions(spark, f"{out}/complete")


def fanout_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The ``index``, ``topic`` or ``stats`` output of all complete micro-batches."""
    listed = F.lit(False)
    for batches in complete_batches(spark, out).read().collect():
        listed |= F.col("batch_id").between(batches.first, batches.last)
    return spark.read.parquet(f"{out}/{name}").where(listed)


def micro_batch_fanout_view(spark: SparkSession, out: str) -> DataFrame:
    return fanout_output(spark, out, "stats").select(F.col("batch_id").cast("long").alias("batch_id"), "output", "rows")
