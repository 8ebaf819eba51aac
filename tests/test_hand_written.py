"""Aggregates and audits on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tripflow.operators import history, messages, profile, rollups, scores
from tripflow.schemas import LABELLED_SCHEMA, LABELLED_TOPIC, MESSAGE_SCHEMA, UNLABELLED_TOPIC

NAN = float("nan")


def trip(id, duration, pickup="2016-03-06 10:00:00", place=(-73.98, 40.75), to=(-73.98, 40.75), vendor=1):
    start = pickup and datetime.fromisoformat(pickup)
    return (id, vendor, start, start, 1, *place, *to, "N", duration)


def message(offset, value, topic=LABELLED_TOPIC, partition=0, at="2016-03-06 12:00:00", key=b"t1"):
    return (key, None if value is None else value.encode(), topic, partition, offset, datetime.fromisoformat(at))


def rows(df, *keys):
    """Rows by their key columns."""
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


@pytest.fixture
def labelled(spark):
    return lambda *trips: spark.createDataFrame(trips, LABELLED_SCHEMA)


@pytest.fixture
def log(spark):
    return lambda *sent: spark.createDataFrame(sent, MESSAGE_SCHEMA)


def test_score_errors(spark, labelled):
    trips = labelled(trip("a", 100), trip("a", 100), trip("b", 200, "2016-03-06 11:00:00"),
                     trip("c", 1), trip("c", 2), trip("d", None))  # c has two labels, d has none
    noon = datetime(2016, 3, 7)
    made = [("a", "v1", noon, 103.0), ("a", "v1", noon, 103.0), ("b", "v1", noon, 196.0), ("c", "v1", noon, 9.0),
            ("d", "v1", noon, 9.0), ("a", "v2", noon, NAN), ("b", "v2", noon, None), ("b", "v3", noon, 200.0)]
    made = spark.createDataFrame(made, "id string, model_version string, scored_at timestamp, prediction double")
    got = rows(scores.evaluate_scores(made, trips), "model_version")
    assert set(got) == {"v1", "v3"}
    assert (got["v1"].pairs, got["v1"].mae) == (2, 3.5) and math.isclose(got["v1"].rmse, math.sqrt((9 + 16) / 2))
    by_hour = rows(scores.score_error_by_hour(made, trips), "model_version", "pickup_hour")
    assert {k: (r.pairs, r.rmse, r.bias) for k, r in by_hour.items()} == {
        ("v1", 10): (1, 3.0, 3.0), ("v1", 11): (1, 4.0, -4.0), ("v3", 11): (1, 0.0, 0.0)}


def test_duplicate_ids(labelled):
    trips = labelled(trip("a", 1), trip("a", 1), trip("b", 1), trip("b", 2), trip("B", 1), trip(None, 1), trip(None, 1),
                     trip("n", 1, place=(NAN, 0.0)), trip("n", 1, place=(NAN, 0.0)))
    got = rows(profile.duplicate_trip_ids(trips), "id")
    assert {k: (r["rows"], r.versions, r.conflicting) for k, r in got.items()} == {
        "a": (2, 1, False), "b": (2, 2, True), None: (2, 1, False), "n": (2, 1, False)}


def test_rollup(labelled):
    got = rows(rollups.trip_rollup(labelled(trip("a", 10), trip("b", 20, None, vendor=None), trip("c", None, place=(NAN, 1.0)))),
               "dimension", "value")
    assert (got["pickup_dayofweek", "1"].trips, got["pickup_hour", "10"].trips, got["pickup_hour", None].trips) == (2, 2, 1)
    assert (got["vendor_id", None].avg_duration, got["store_and_fwd_flag", "N"].avg_duration) == (20.0, 15.0)
    assert got["vendor_id", "1"].avg_distance_km == 0.0  # the trip without a place does not count


def test_message_audits(log):
    on_time, late = "a,1,2016-03-06 10:00:00,2016-03-06 11:00:00", "b,1,2016-03-05 10:00:00,2016-03-06 10:59:59"
    sent = log(message(5, on_time), message(5, on_time), message(8, late, key=b"t2"), message(9, "no time", key=None),
               message(0, "c,1,2016-03-06 11:59:58", UNLABELLED_TOPIC, 3, "2016-03-06 12:00:00.900000"))
    day = date(2016, 3, 6)
    got = rows(messages.late_message_report(sent), "topic", "event_date")
    assert {k: r[2:] for k, r in got.items()} == {(LABELLED_TOPIC, day): (2, 1, 3601), (UNLABELLED_TOPIC, day): (1, 0, 2)}
    audit = rows(messages.partition_offset_audit(sent), "topic", "partition")
    assert audit[LABELLED_TOPIC, 0][2:8] == (4, 3, 1, 5, 9, 2) and audit[UNLABELLED_TOPIC, 3][2:8] == (1, 1, 0, 0, 0, 0)
    assert [tuple(r) for r in messages.top_terminals(sent).orderBy("rank").collect()] == [(1, "t1", 2, 0.5), (2, "t2", 1, 0.25)]


def test_quarantine_reasons(log):
    good = "id1,1,2016-03-06 10:00:00,2016-03-06 11:00:00,1,-73.9,40.7,-73.9,40.8,N,600"
    cases = [(good, None), (good + "\r", None), (good.replace("40.7", "NaN"), None), (None, "null_value"), ("", "null_value"),
             (good + ",", "field_count"), (good.replace("id1", " "), "bad_id"), (good.replace("id1", "id"), "bad_id"),
             (good.replace("600", "soon"), "bad_number"), (good.replace("-06 11", "-32 11"), "bad_time"),
             (good.replace("id1", "").replace("600", ""), "bad_id")]
    got = rows(messages.quarantine_decisions(log(*[message(k, value) for k, (value, _) in enumerate(cases)])), "offset")
    assert [got[k].reason for k in range(len(cases))] == [reason for _, reason in cases]


def test_airports_and_past_trips(spark, labelled):
    places = [(1, "Pole", 0.0, 89.9, 30.0), (2, "City", -73.98, 40.75, 0.0), (3, "Nowhere", NAN, 0.0, 1e9)]
    airports = spark.createDataFrame(places, "airport_id long, name string, longitude double, latitude double, radius_km double")
    past = labelled(trip("a", 10), trip("b", 30, to=(180.0, 89.9)), trip("c", None, place=(NAN, 1.0)), trip("d", 5, None))
    got = rows(history.airport_trips(past, airports), "name", "direction")
    assert {k: (r.hour, r.trips, r.avg_duration) for k, r in got.items()} == {
        ("City", "from"): (10, 2, 20.0), ("City", "to"): (10, 2, 10.0), ("Pole", "to"): (10, 1, 30.0)}

    etas = rows(history.history_based_eta(
        labelled(trip("same", 0), trip("later", 0, "2016-03-06 15:00:00"), trip("near", 0, place=(0.0, 0.0), to=(0.0, 0.0)),
                 trip("lost", 0, place=(NAN, 0.0))),
        labelled(trip("a", 10), trip("b", 20), trip("c", 60, "2016-03-06 11:00:00"), trip("d", 99, to=(NAN, 1.0))), min_trips=2), "id")
    assert {k: r[1:] for k, r in etas.items()} == {
        "same": ("route_hour", 2, 15.0), "later": ("route", 3, 20.0), "near": ("distance", 3, 20.0), "lost": ("all", 4, 40.0)}
