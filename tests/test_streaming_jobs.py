"""Streaming jobs: results equal equivalent SQL over the same log, and a restarted query resumes cleanly."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripflow.plans import streams
from tripflow.schemas import LABELLED_TOPIC, MESSAGE_SCHEMA
from tripflow.sources import read_landed_topic, stream_files
from tripflow.streaming import jobs
from tripflow.streaming.runner import AVAILABLE_NOW

CASES = [
    (streams.live_trip_index, streams.LIVE_TRIP_INDEX_SQL),
    (streams.calendar_relay, streams.CALENDAR_RELAY_SQL),
    (streams.tail_trip_topic, streams.TAIL_TRIP_TOPIC_SQL),
    (streams.live_window_rollup, streams.LIVE_WINDOW_ROLLUP_SQL),
    (streams.live_geo_density, streams.LIVE_GEO_DENSITY_SQL),
    (streams.dedupe_trip_messages, streams.DEDUPE_TRIP_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stream_matches_equivalent_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _split_log(spark, tables_dir, parts):
    """Copy the message log into ``parts`` files split by offset, to feed a stream in steps."""
    src = spark.read.parquet(f"{tables_dir}/trip_messages.parquet")
    folder = tempfile.mkdtemp(prefix="tripflow-log-")
    chunks = []
    for i in range(parts):
        chunk = src.filter(F.pmod(F.col("offset"), F.lit(parts)) == i)
        path = os.path.join(folder, f"part{i}")
        chunk.write.parquet(path)
        chunks.append(path)
    return folder, chunks


def test_calendar_relay_resumes_without_loss_or_repeats(spark, small_dir):
    """Stop after the first files, add the rest, restart on the same checkpoint: every position once."""
    _, chunks = _split_log(spark, small_dir, 3)
    landing = tempfile.mkdtemp(prefix="tripflow-landing-")
    run = tempfile.mkdtemp(prefix="tripflow-relay-")
    out, cp = f"{run}/out", f"{run}/cp"

    def land(i):
        for f in os.listdir(chunks[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunks[i], f), os.path.join(landing, f"{i}-{f}"))

    land(0)
    stream = read_landed_topic(spark, landing, LABELLED_TOPIC, stream=True)
    jobs.calendar_relay(stream, out, cp, trigger=AVAILABLE_NOW)
    first = jobs.calendar_relay_view(spark, out).count()
    land(1)
    land(2)
    jobs.calendar_relay(read_landed_topic(spark, landing, LABELLED_TOPIC, stream=True), out, cp, trigger=AVAILABLE_NOW)
    result = jobs.calendar_relay_view(spark, out)
    expected = (
        spark.read.parquet(f"{small_dir}/trip_messages.parquet")
        .filter(F.col("topic") == LABELLED_TOPIC)
        .select("partition", "offset")
        .distinct()
        .count()
    )
    assert 0 < first < expected
    assert result.count() == expected
    assert result.select("partition", "offset").distinct().count() == expected


def test_live_index_replay_adds_no_documents(spark, small_dir):
    """Running the index job twice over the same log (new checkpoint) leaves one document per id."""
    run = tempfile.mkdtemp(prefix="tripflow-index-")
    stream = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", LABELLED_TOPIC, stream=True)
    jobs.live_index(stream, f"{run}/out", f"{run}/cp1", trigger=AVAILABLE_NOW)
    stream = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", LABELLED_TOPIC, stream=True)
    jobs.live_index(stream, f"{run}/out", f"{run}/cp2", trigger=AVAILABLE_NOW)
    view = jobs.live_index_view(spark, f"{run}/out", spark.read.parquet(f"{small_dir}/indexed_trips.parquet"))
    assert view.count() == view.select("id").distinct().count()


def test_closed_windows_are_emitted_once_and_final(spark, small_dir):
    """Fed in three steps, closed windows appear once each and equal the final per-window totals."""
    _, chunks = _split_log(spark, small_dir, 3)
    landing = tempfile.mkdtemp(prefix="tripflow-landing-")
    run = tempfile.mkdtemp(prefix="tripflow-windows-")
    for i, chunk in enumerate(chunks):
        for f in os.listdir(chunk):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunk, f), os.path.join(landing, f"{i}-{f}"))
    stream = read_landed_topic(spark, landing, LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    jobs.live_window_rollup(stream, f"{run}/closed", f"{run}/cp1", trigger=AVAILABLE_NOW, emit="closed")
    stream = read_landed_topic(spark, landing, LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    jobs.live_window_rollup(stream, f"{run}/update", f"{run}/cp2", trigger=AVAILABLE_NOW)
    closed = jobs.closed_windows_view(spark, f"{run}/closed")
    final = jobs.live_window_rollup_view(spark, f"{run}/update")
    keys = ["window_start", "vendor_id"]
    assert closed.count() > 0
    assert closed.count() == closed.select(*keys).distinct().count()
    assert closed.exceptAll(final).count() == 0


def _landing_with_three_files(spark, tables_dir):
    _, chunks = _split_log(spark, tables_dir, 3)
    landing = tempfile.mkdtemp(prefix="tripflow-landing-")
    for i, chunk in enumerate(chunks):
        for f in os.listdir(chunk):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunk, f), os.path.join(landing, f"{i}-{f}"))
    return landing


MULTI = [
    ("live_index", streams.LIVE_TRIP_INDEX_SQL),
    ("live_geo_density", streams.LIVE_GEO_DENSITY_SQL),
    ("dedupe_messages", streams.DEDUPE_TRIP_MESSAGES_SQL),
    ("calendar_relay", streams.CALENDAR_RELAY_SQL),
]


@pytest.mark.parametrize("job,sql", MULTI, ids=[m[0] for m in MULTI])
def test_several_micro_batches_equal_the_whole_table(spark, odd_dir, job, sql):
    landing = _landing_with_three_files(spark, odd_dir)
    run = tempfile.mkdtemp(prefix="tripflow-multi-")
    out, cp = f"{run}/out", f"{run}/cp"
    stream = read_landed_topic(spark, landing, LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    if job == "live_index":
        jobs.live_index(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.live_index_view(spark, out, spark.read.parquet(f"{odd_dir}/indexed_trips.parquet"))
    elif job == "live_geo_density":
        jobs.live_geo_density(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.live_geo_density_view(spark, out)
    elif job == "dedupe_messages":
        jobs.dedupe_messages(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.dedupe_messages_view(spark, out)
    else:
        jobs.calendar_relay(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.calendar_relay_view(spark, out)
    written = {"live_index": f"{out}/docs", "live_geo_density": f"{out}/cells"}.get(job, out)
    assert len([part for part in os.listdir(written) if not part.startswith(("_", "."))]) == 3
    assert_same_rows(result, odd_dir, sql)


def test_pending_and_committed_split_the_topic(spark, odd_dir):
    from tripflow.plans import messages as message_jobs

    for query, topic in [("live_index", "trips-labelled"), ("live_eta", "trips-unlabelled"),
                         ("calendar_relay", "trips-labelled")]:
        pending = message_jobs.resume_live_index(spark, odd_dir, query).select("partition", "offset")
        msgs = spark.read.parquet(f"{odd_dir}/trip_messages.parquet").filter(F.col("topic") == topic)
        cps = spark.read.parquet(f"{odd_dir}/stream_checkpoints.parquet").filter(F.col("query_name") == query)
        committed = msgs.join(cps.select("partition", "committed_offset"), "partition").filter(
            F.col("offset") <= F.col("committed_offset")).select("partition", "offset").distinct()
        everything = msgs.select("partition", "offset").distinct()
        assert pending.count() == pending.distinct().count()
        assert pending.intersect(committed).count() == 0
        assert pending.unionByName(committed).exceptAll(everything).count() == 0
        assert everything.exceptAll(pending.unionByName(committed)).count() == 0


def test_empty_micro_batch_leaves_the_index_unchanged(spark, odd_dir):
    from tripflow.schemas import MESSAGE_SCHEMA

    landing = tempfile.mkdtemp(prefix="tripflow-empty-")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("overwrite").parquet(f"{landing}/part0")
    run = tempfile.mkdtemp(prefix="tripflow-empty-run-")
    stream = read_landed_topic(spark, f"{landing}/part0", LABELLED_TOPIC, stream=True)
    jobs.live_index(stream, f"{run}/out", f"{run}/cp", trigger=AVAILABLE_NOW)
    existing = spark.read.parquet(f"{odd_dir}/indexed_trips.parquet")
    view = jobs.live_index_view(spark, f"{run}/out", existing)
    assert view.count() == existing.select("id").distinct().count()
    assert view.select("id").distinct().count() == view.count()


@pytest.mark.parametrize("job,sql", MULTI, ids=[m[0] for m in MULTI])
def test_copies_in_different_micro_batches_count_once(spark, odd_dir, job, sql):
    """The whole log landed twice, one copy per micro-batch: results equal the whole table once."""
    landing = tempfile.mkdtemp(prefix="tripflow-twice-")
    src = os.path.join(odd_dir, "trip_messages.parquet")
    shutil.copyfile(src, os.path.join(landing, "first.parquet"))
    shutil.copyfile(src, os.path.join(landing, "second.parquet"))
    run = tempfile.mkdtemp(prefix="tripflow-twice-run-")
    out, cp = f"{run}/out", f"{run}/cp"
    stream = read_landed_topic(spark, landing, LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    if job == "live_index":
        jobs.live_index(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.live_index_view(spark, out, spark.read.parquet(f"{odd_dir}/indexed_trips.parquet"))
    elif job == "live_geo_density":
        jobs.live_geo_density(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.live_geo_density_view(spark, out)
    elif job == "dedupe_messages":
        jobs.dedupe_messages(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.dedupe_messages_view(spark, out)
    else:
        jobs.calendar_relay(stream, out, cp, trigger=AVAILABLE_NOW)
        result = jobs.calendar_relay_view(spark, out)
    assert_same_rows(result, odd_dir, sql)


def message_at(offset: int, pickup: str, n: int):
    """A made-up labelled message whose trip starts at ``pickup``."""
    value = f"id{n:07d},1,{pickup},2016-03-01 23:59:00,1,-73.98,40.75,-73.95,40.78,N,600"
    return (b"trm-1", value.encode(), LABELLED_TOPIC, 0, offset, datetime.datetime(2016, 3, 2, 0, offset))


def landed(spark, batches: list[list[tuple]], schema=MESSAGE_SCHEMA) -> str:
    """A landing folder with one file per micro-batch, in order."""
    folder, made = tempfile.mkdtemp(prefix="tripflow-landed-"), tempfile.mkdtemp(prefix="tripflow-made-")
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{made}/{k}")
        part = next(f for f in os.listdir(f"{made}/{k}") if f.startswith("part-"))
        shutil.copyfile(f"{made}/{k}/{part}", f"{folder}/{k}.parquet")
        os.utime(f"{folder}/{k}.parquet", (1_000_000 + k, 1_000_000 + k))
    return folder


def test_late_rows_are_discarded_while_their_window_is_open(spark):
    batches = [[message_at(0, "2016-03-01 12:40:00", 1)], [message_at(1, "2016-03-01 12:41:00", 2)],
               # The limit is now 06:41: one row is just in time, one is late, one is a copy.
               [message_at(2, "2016-03-01 06:41:01", 3), message_at(3, "2016-03-01 06:05:00", 4), message_at(1, "2016-03-01 12:41:00", 2)]]
    run = tempfile.mkdtemp(prefix="tripflow-late-")
    stream = read_landed_topic(spark, landed(spark, batches), LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    jobs.live_window_rollup(stream, f"{run}/out", f"{run}/cp", trigger=AVAILABLE_NOW)
    rows = jobs.live_window_rollup_view(spark, f"{run}/out").collect()
    assert sorted((r.window_start.hour, r.trips) for r in rows) == [(6, 1), (12, 2)]


def test_outputs_may_be_empty(spark):
    from tripflow.plans import messages

    tables = tempfile.mkdtemp(prefix="tripflow-clean-")
    os.rename(landed(spark, [[message_at(0, "2016-03-01 12:40:00", 1)]]), f"{tables}/trip_messages.parquet")
    assert [r.reason for r in messages.quarantine_bad_records(spark, tables).collect()] == [None]
    run = tempfile.mkdtemp(prefix="tripflow-none-")
    none = read_landed_topic(spark, f"{tables}/trip_messages.parquet", "trips-unlabelled", stream=True)
    jobs.calendar_relay(none, f"{run}/out", f"{run}/cp", trigger=AVAILABLE_NOW)
    assert jobs.calendar_relay_view(spark, f"{run}/out").count() == 0


def test_feedback_pairs_across_micro_batches(spark):
    """A score finds its trip in whichever order they come, once, and only within a week."""
    day = datetime.timedelta(days=1)
    sent = datetime.datetime(2016, 3, 2)  # message_at sends within this hour
    trips = [[message_at(0, "2016-03-01 12:00:00", 1), message_at(1, "2016-03-01 12:00:00", 3)],
             [message_at(2, "2016-03-01 12:00:00", 2), message_at(0, "2016-03-01 12:00:00", 1)]]
    # Made-up scores: trip 2 before its message, trip 1 after it, trip 3 a minute too late.
    made = [[("id0000002", "v1", sent - 6 * day, 650.0), ("id0000009", "v1", sent, 1.0)],
            [("id0000001", "v1", sent + day, 500.0), ("id0000001", "v1", sent + day, 500.0), ("id0000001", "v1", sent, None),
             ("id0000003", "v1", sent + 7 * day + datetime.timedelta(minutes=2), 600.0)]]
    columns = "id string, model_version string, scored_at timestamp, prediction double"
    run = tempfile.mkdtemp(prefix="tripflow-feedback-")
    predictions = stream_files(spark, landed(spark, made, columns), spark.createDataFrame([], columns).schema, 1)
    messages = read_landed_topic(spark, landed(spark, trips), LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    jobs.score_feedback(predictions, messages, f"{run}/out", f"{run}/cp", AVAILABLE_NOW)
    rows = jobs.score_feedback_view(spark, f"{run}/out").collect()
    assert sorted((r.id, r.error) for r in rows) == [("id0000001", -100.0), ("id0000002", 50.0)]
