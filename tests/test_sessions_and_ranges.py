"""Sessions over micro-batches against the whole log, and duration ranges against one tree worked out by hand."""

from __future__ import annotations

import datetime
import tempfile

import numpy as np
import pytest

from tests.conftest import assert_same_rows
from tests.test_streaming_jobs import _landing_with_three_files, landed
from tripflow.models.ranges import  row_quantiles
from tripflow.operators.enrich import trip_features
from tripflow.plans import streams
from tripflow.schemas import LABELLED_TOPIC
from tripflow.sources import read_landed_topic
from tripflow.streaming import jobs
from tripflow.streaming.runner import AVAILABLE_NOW


def run_sessions(spark, folder):
    run = tempfile.mkdtemp(prefix="tripflow-sessions-")
    stream = read_landed_topic(spark, folder, LABELLED_TOPIC, stream=True, max_files_per_trigger=1)
    jobs.terminal_sessions(stream, f"{run}/out", f"{run}/cp", trigger=AVAILABLE_NOW)
    return jobs.terminal_sessions_table(spark, f"{run}/out").read()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_sessions_of_the_whole_log(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(streams.terminal_sessions(spark, tables), tables, streams.TERMINAL_SESSIONS_SQL)


def trip(offset: int, pickup: str, terminal: bytes | None = b"t", seconds: int = 60, n: int | None = None):
    """A made-up message about a trip that starts at ``pickup``."""
    value = f"id{offset if n is None else n:07d},1,{pickup},2016-03-01 23:59:00,1,-73.98,40.75,-73.95,40.78,N,{seconds}"
    return (terminal, value.encode(), LABELLED_TOPIC, 0, offset, datetime.datetime(2016, 3, 2, 0, offset))


def test_late_trips_join_sessions_and_copies_add_nothing(spark):
    batches = [
        [trip(0, "2016-03-01 10:00:00"), trip(1, "2016-03-01 11:00:00"), trip(2, "2016-03-01 12:00:01"), trip(3, "2016-03-01 10:00:00", None)],
        [trip(4, "2016-03-01 10:30:00"), trip(5, "2016-03-01 10:00:00", n=0), trip(6, "2016-03-01 11:30:00", b"T")],
        [trip(7, "2016-03-09 00:00:00")],
        [trip(8, "2016-03-01 11:30:00"), trip(9, "2016-03-02 00:00:00")],
    ]
    got = {(r.terminal, str(r.session_start), str(r.last_pickup), r.trips, r.busy_seconds)
           for r in run_sessions(spark, landed(spark, batches)).selectExpr(
               "terminal", "string(session_start)", "string(last_pickup)", "trips", "busy_seconds").collect()}
    assert got == {
        ("t", "2016-03-01 10:00:00", "2016-03-01 11:00:00", 3, 180), ("t", "2016-03-01 12:00:01", "2016-03-01 12:00:01", 1, 60),
        ("T", "2016-03-01 11:30:00", "2016-03-01 11:30:00", 1, 60), ("t", "2016-03-02 00:00:00", "2016-03-02 00:00:00", 1, 60),
        ("t", "2016-03-09 00:00:00", "2016-03-09 00:00:00", 1, 60)}


def test_quantiles_of_many_rows():
    values = np.random.default_rng(3).integers(0, 900, (500, 40)).astype(float)
    values[::3, 10:20], values[7] = np.nan, np.nan
    values[8, 1:] = np.nan
    places = [0.0, 0.1, 0.5, 0.9, 1.0]
    known = np.arange(500) != 7
    assert np.allclose(row_quantiles(values, places)[known], np.nanquantile(values[known], places, axis=1).T, rtol=1e-12)
    assert np.isnan(row_quantiles(values, places)[7]).all()
