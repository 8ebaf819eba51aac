"""Outputs become visible together, and models take over while messages are scored."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from tripflow.operators.enrich import trip_features
from tripflow.plans import streams
from tripflow.schemas import LABELLED_TOPIC, UNLABELLED_TOPIC
from tripflow.sources import read_landed_topic
from tripflow.streaming import jobs
from tripflow.streaming.runner import AVAILABLE_NOW


def counts(df):
    return {r.output: (r.rows_read, r.rows_left_out, r.rows_written) for r in df.collect()}


def test_outputs_of_a_micro_batch_that_stopped_are_not_read(spark, small_dir, monkeypatch):
    """The job stops between its index and topic outputs, and then goes on."""
    run = tempfile.mkdtemp(prefix="tripflow-fanout-")

    def start():
        stream = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", LABELLED_TOPIC, stream=True)
        jobs.micro_batch_fanout(stream, f"{run}/out", f"{run}/cp", trigger=AVAILABLE_NOW)

    with monkeypatch.context() as stop:
        stop.setattr(jobs, "write_landed_topic", lambda *_, **__: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            start()
    assert os.path.exists(f"{run}/out/index/batch_id=0") and jobs.fanout_output(spark, f"{run}/out", "index").count() == 0
    start()
    rows = {r.output: r.rows for r in jobs.micro_batch_fanout_view(spark, f"{run}/out").collect()}
    assert {name: jobs.fanout_output(spark, f"{run}/out", name).count() for name in ("index", "topic")} == {
        name: rows[name] for name in ("index", "topic")}


def unlabelled(offset: int, sent: datetime.datetime):
    """A made-up message with a trip to be scored."""
    value = f"id{offset:07d},1,2016-03-01 12:00:00,1,-73.98,40.75,-73.95,40.78,N"
    return (b"trm-1", value.encode(), UNLABELLED_TOPIC, 0, offset, sent)


def test_handover_query(spark, small_dir):
    rows = streams.live_model_handover(spark, small_dir)
    assert rows.count() == rows.select("partition", "offset").distinct().count() > 0
    log = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", UNLABELLED_TOPIC).select("partition", "offset", "timestamp").distinct()
    month = F.date_format("timestamp", "yyyy-MM")
    expected = F.when(month < "2016-07", 1).when(month < "2016-10", 2).otherwise(3)
    assert rows.join(log, ["partition", "offset"]).where(F.col("model_version") != expected).count() == 0
