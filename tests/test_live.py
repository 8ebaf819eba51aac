"""Live jobs started from the command line, and what the Kafka reader and writer are told, without a broker."""

from __future__ import annotations

import tempfile

import pytest

from tripflow import live
from tripflow.sinks import kafka_publisher, landed_publisher
from tripflow.sources import read_landed_topic, read_topic
from tripflow.streaming import jobs


class Recorder:
    """Stands in for a Spark reader or writer and notes its options."""

    def __init__(self):
        self.options = {}
        self.read = self.readStream = self.write = self

    def option(self, name, value):
        self.options[name] = value
        return self

    def format(self, name):
        return self.option("format", name)

    def load(self):
        return self

    def select(self, *columns):
        return self.option("columns", columns)

    def save(self):
        self.options["saved"] = True


def test_kafka_reader_options():
    seen = read_topic(Recorder(), "broker:9092", "trips-labelled", max_offsets_per_trigger=500).options
    assert seen["format"] == "kafka" and seen["kafka.bootstrap.servers"] == "broker:9092"
    assert seen["subscribe"] == "trips-labelled" and seen["startingOffsets"] == "latest" and seen["maxOffsetsPerTrigger"] == "500"
    batch = read_topic(Recorder(), "broker:9092", "trips-labelled", max_offsets_per_trigger=500, stream=False).options
    assert batch["startingOffsets"] == "earliest" and "maxOffsetsPerTrigger" not in batch


def test_kafka_writer_options():
    fixed, per_row = Recorder(), Recorder()
    kafka_publisher("broker:9092", "trips-calendar")(fixed, 0)
    kafka_publisher("broker:9092")(per_row, 0)
    assert fixed.options["topic"] == "trips-calendar" and fixed.options["columns"] == ("key", "value")
    assert "topic" not in per_row.options and per_row.options["columns"] == ("key", "value", "topic")
    assert all(w.options["format"] == "kafka" and w.options["saved"] for w in (fixed, per_row))


def test_live_options():
    args = live.options(["relay", "--servers", "broker:9092", "--out", "/shared/relay"])
    assert (args.topic, args.every, args.once) == (None, "10 seconds", False)
    for missing in (["routing"], ["index"]):
        with pytest.raises(SystemExit):
            live.options([*missing, "--servers", "broker:9092", "--out", "/shared/x"])


def test_relay_runs_from_the_command_line(spark, small_dir, monkeypatch):
    out, asked = tempfile.mkdtemp(prefix="tripflow-live-"), []

    def landed(session, servers, topic, starting_offsets, max_offsets):
        asked.append((servers, topic, max_offsets))
        return read_landed_topic(session, f"{small_dir}/trip_messages.parquet", topic, stream=True)

    monkeypatch.setattr(live, "read_topic", landed)
    monkeypatch.setattr(live, "kafka_publisher", lambda servers, topic: landed_publisher(f"{out}/sent", topic))
    live.start(spark, live.options(["relay", "--servers", "broker:9092", "--out", out, "--max-offsets", "9", "--once"]))
    assert asked == [("broker:9092", "trips-labelled", 9)]
    log = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", "trips-labelled")
    assert jobs.calendar_relay_view(spark, f"{out}/sent").count() == log.select("partition", "offset").distinct().count()
