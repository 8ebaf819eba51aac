"""Zones, nearest places, range totals and suggestions against plain Python over whole tables."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripflow.functions import haversine_km
from tripflow.operators import zones
from tripflow.operators.summaries import daily_summaries, range_totals
from tripflow.plans import search as search_jobs
from tripflow.plans import trip_tables


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_zones_equal_a_flood_fill(spark, request, which):
    tables = request.getfixturevalue(which)
    counts: dict[tuple, int] = {}
    for r in map(tuple, spark.read.parquet(f"{tables}/trips.parquet").select("pickup_longitude", "pickup_latitude").collect()):
        if None not in r and not any(map(math.isnan, r)):
            cell = tuple(math.floor(c / 0.001) for c in r)
            counts[cell] = counts.get(cell, 0) + 1
    hot = {c: n for c, n in counts.items() if n * 10_000 >= sum(counts.values())}
    expected, left = set(), set(hot)
    while left:
        zone, todo = set(), [min(left)]
        while todo:
            x, y = todo.pop()
            if (x, y) in left:
                left.remove((x, y))
                zone.add((x, y))
                todo += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
        expected |= {(*c, hot[c], *min(zone), len(zone), sum(map(hot.get, zone))) for c in zone}
    rows = [tuple(r) for r in trip_tables.hot_zones(spark, tables).collect()]
    assert len(rows) == len(hot) and set(rows) == expected


def test_a_long_winding_zone_is_one_group(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 900), (900, 1100), (5, 5)]
    random.Random(4).shuffle(links)
    got = {r.node: r.group for r in zones.connected_groups(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {1000: 900, 1100: 900}


def test_nearest_places_equal_an_all_pairs_search(spark):
    """Also across the date line, at the poles and far from every place."""
    choose = random.Random(5)
    places = [(i, -i, choose.uniform(-74.1, -73.7), choose.uniform(40.6, 40.9)) for i in range(60)] + [
        (100, 1, 179.9995, 0.0), (101, 1, -179.9995, 0.0), (102, 1, 10.0, 89.99), (103, 1, -170.0, 89.99), (104, 1, -170.0, 89.99),
        (105, 1, 0.0, -90.0), (106, 1, float("nan"), 1.0), (107, 1, 181.0, 1.0)]
    points = [(choose.uniform(-74.2, -73.6), choose.uniform(40.5, 41.0)) for _ in range(150)] + [
        (180.0, 0.1), (-180.0, -0.1), (0.0, 90.0), (123.0, -90.0), (100.0, 89.9), (0.0, 0.0), (0.0, 0.0), (None, 1.0), (float("nan"), 1.0), (0.0, 91.0)]
    place_table = spark.createDataFrame(places, "cell_x long, cell_y long, longitude double, latitude double")
    point_table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "n int, lon double, lat double")
    got = zones.nearest_places(point_table, place_table, "lon", "lat").select("n", "rank", "cell_x", "cell_y", "distance_km").collect()

    pairs = spark.createDataFrame([(i, *p, *q) for i, p in enumerate(points) for q in places[:-2] if None not in p and p[0] == p[0] and p[1] <= 90],
                                  "n int, lon double, lat double, cell_x long, cell_y long, plon double, plat double")
    km = haversine_km(*(F.col(c) for c in ("lon", "lat", "plon", "plat")))
    found: dict[int, list] = {}
    for r in pairs.select("n", km.alias("km"), "cell_x", "cell_y").collect():
        found.setdefault(r.n, []).append((r.km, r.cell_x, r.cell_y))
    expected = {(n, rank, x, y, km) for n, all_places in found.items() for rank, (km, x, y) in enumerate(sorted(all_places)[:3], 1)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert zones.nearest_places(point_table, place_table.where("false"), "lon", "lat").count() == 0


def test_points_among_many_places_compare_few_of_them(spark):
    cells = [(x, y, (x + 0.5) * 0.001, (y + 0.5) * 0.001) for x in range(-74_000, -73_950) for y in range(40_700, 40_750)]
    places = spark.createDataFrame(cells, "cell_x long, cell_y long, longitude double, latitude double")
    areas = places.select(F.col("cell_x").alias("area_x"), F.col("cell_y").alias("area_y"))
    sizes = [r.n for r in zones.places_by_area(areas, places.toPandas(), 3, 0.001).select(F.size("near").alias("n")).collect()]
    assert len(sizes) == len(cells) and 3 <= min(sizes) and max(sizes) <= 40


def test_nearest_places_of_all_dropoffs(spark, odd_dir):
    rows = trip_tables.next_pickup_places(spark, odd_dir)
    trips = spark.read.parquet(f"{odd_dir}/trips.parquet")
    valid = trips.where("dropoff_longitude BETWEEN -180 AND 180 AND dropoff_latitude BETWEEN -90 AND 90").count()
    assert rows.count() == 3 * valid


def test_range_totals_stay_within_their_errors(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet").where("pickup_datetime IS NOT NULL").select(
        F.to_date("pickup_datetime").alias("day"), "id", "trip_duration").collect()
    rows = trip_tables.date_range_totals(spark, sf_dir).collect()
    assert len(rows) == 13
    for r in rows:
        inside = [t for t in trips if r.from_date <= t.day <= r.to_date]
        exact, durations = len({t.id for t in inside} - {None}), np.sort([t.trip_duration for t in inside if t.trip_duration is not None])
        assert r.trips == len(inside) and abs(r.distinct_ids - exact) <= 0.05 * exact
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            first, last = np.searchsorted(durations, value, "left") + 1, np.searchsorted(durations, value, "right")
            allowed = max(1, 0.01 * len(durations))
            assert first - allowed <= share * len(durations) <= last + allowed


def test_range_totals_of_odd_rows(spark):
    day = datetime.date(2016, 1, 1)
    at = datetime.datetime(2016, 1, 1, 12)
    next_day = at + datetime.timedelta(days=1)
    rows = [("a", at, None), ("a", next_day, 60), ("A", next_day, None), (None, at, None), ("b", None, 5)]
    summaries = daily_summaries(spark.createDataFrame(rows, "id string, pickup_datetime timestamp, trip_duration int"))
    later = day + datetime.timedelta(days=1)
    ranges = [(day, day), (day, later), (day, later), (later + datetime.timedelta(days=5), later + datetime.timedelta(days=9)), (later, day)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in range_totals(summaries, ranges).collect()}
    assert got == {ranges[0]: (2, 1, None, None), ranges[1]: (4, 2, 60, 60), ranges[3]: (0, 0, None, None), ranges[4]: (0, 0, None, None)}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_suggestions(spark, request, which):
    tables = request.getfixturevalue(which)
    suggestions = search_jobs.search_suggestions(spark, tables)
    assert_same_rows(suggestions, tables, search_jobs.SEARCH_SUGGESTIONS_SQL)
    assert "WindowGroupLimit" in suggestions._jdf.queryExecution().executedPlan().toString()
