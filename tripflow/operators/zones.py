"""Busy places on the map: zones of neighbouring busy cells, and the busy places nearest to a point."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import grid_cell, haversine_km
from tripflow.functions.geo import EARTH_RADIUS_KM
from tripflow.operators.rollups import geo_density
from tripflow.session import written

HOT_CELL_DEGREES = 0.001
HOT_PARTS = 10_000


def hot_cells(trips: DataFrame, cell_degrees: float = HOT_CELL_DEGREES, parts: int = HOT_PARTS) -> DataFrame:
    """Pickup cells with at least one in ``parts`` of all counted trips, so at most ``parts`` cells."""
    cells = written(geo_density(trips, cell_degrees, with_duration=False), "pickup-cells")
    total = cells.agg(F.sum("trips")).first()[0] or 0
    return cells.where(F.col("trips") * parts >= total)


def _stars(links: DataFrame) -> DataFrame:
    """One round of linking every node to the smallest one known to belong to it.

    ``links`` go from a larger node ``a`` to a smaller node ``b``.  First the larger neighbours of every node move to its
    smallest neighbour, then the smaller ones do.  Only minima and links are shuffled, never all neighbours of a node.
    """
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member ``group`` of the group that each linked ``node`` (a number) belongs to.

    ``links`` has two columns, the numbers of two linked nodes.  The rounds grow with the logarithm of a group's size.
    """
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = written(links, "groups"), None
    while (now := state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        state, before = written(_stars(state), "groups"), now
    return state.select(F.col("a").alias("node"), F.col("b").alias("group"))


def _cell_number(x: Column, y: Column) -> Column:
    """One number per cell that orders cells by ``x``, then ``y``."""
    return x * F.lit(1 << 32) + y + F.lit(1 << 31)


def hot_zones(trips: DataFrame, cell_degrees: float = HOT_CELL_DEGREES, parts: int = HOT_PARTS) -> DataFrame:
    """Hot pickup cells with the zone they form with their hot neighbours, corners included.

    A zone is named after its cell with the smallest ``cell_x``, then ``cell_y``.
    """
    cells = written(hot_cells(trips, cell_degrees, parts).withColumn("node", _cell_number(F.col("cell_x"), F.col("cell_y"))), "hot-cells")
    # Half of the eight neighbours suffice, as every pair of cells is found from one side.
    around = F.explode(F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1)))))
    near = cells.select("node", "cell_x", "cell_y", around.alias("step")).select(
        "node", _cell_number(F.col("cell_x") + F.col("step.dx"), F.col("cell_y") + F.col("step.dy")).alias("other"))
    links = near.join(cells.select(F.col("node").alias("other")), "other").select("node", "other")
    zones = cells.join(connected_groups(links), "node", "left").withColumn("group", F.coalesce("group", "node"))
    totals = zones.groupBy("group").agg(F.count("*").alias("zone_cells"), F.sum("trips").alias("zone_trips"))
    return zones.join(totals, "group").select(
        "cell_x", "cell_y", "trips", F.shiftright("group", 32).alias("zone_x"),
        (F.col("group") - F.shiftright("group", 32) * F.lit(1 << 32) - F.lit(1 << 31)).alias("zone_y"), "zone_cells", "zone_trips")


def _unit_vectors(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _valid_point(lon: Column, lat: Column) -> Column:
    return lon.between(-180, 180) & lat.between(-90, 90)


#: Small areas along each side of a wide one.
WIDE = 16


def places_by_area(areas: DataFrame, places: pd.DataFrame, count: int, area_degrees: float) -> DataFrame:
    """For every area (``area_x``, ``area_y``) the places that can be among the ``count`` nearest of a point in it, as the list ``near``.

    A place can only be that if it is at most the area's width farther from the middle than the nearest ``count`` are.  This is
    asked of wide areas first, so that the small areas in one compare only the places that it has left.
    """
    vectors = _unit_vectors(places.longitude.to_numpy(), places.latitude.to_numpy())

    def within_reach(x: np.ndarray, y: np.ndarray, degrees: float, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = _unit_vectors((x + 0.5) * degrees, (y + 0.5) * degrees)
        # The chord keeps its precision where the angle's cosine is flat.
        chord = np.sqrt(((middle[:, None, :] - vectors[chosen][None]) ** 2).sum(axis=2))
        angle = 2 * np.arcsin(np.minimum(1, chord / 2))
        last = min(count, len(chosen)) - 1
        # Twice the distance from an area's middle to its corner, and what rounding distances to floats can hide.
        slack = 2 * math.radians(degrees * math.sqrt(0.5)) + 0.01 / EARTH_RADIUS_KM
        row, place = np.nonzero(angle <= np.partition(angle, last, axis=1)[:, last, None] + slack)
        return row, chosen[place]

    def near(key: tuple, small: pd.DataFrame) -> pd.DataFrame:
        wide_x, wide_y = (np.array([k]) for k in key)
        _, chosen = within_reach(wide_x, wide_y, WIDE * area_degrees, np.arange(len(places)))
        row, place = within_reach(small.area_x.to_numpy(), small.area_y.to_numpy(), area_degrees, chosen)
        found = places.iloc[place]
        return pd.DataFrame({"area_x": small.area_x.to_numpy()[row], "area_y": small.area_y.to_numpy()[row],
                             **{c: found[c].to_numpy() for c in ("cell_x", "cell_y", "longitude", "latitude")}})

    columns = "area_x long, area_y long, cell_x long, cell_y long, longitude double, latitude double"
    if places.empty:
        found = areas.sparkSession.createDataFrame([], columns)
    else:
        wide = [F.floor(F.col(c) / WIDE) for c in ("area_x", "area_y")]
        found = areas.select("area_x", "area_y").distinct().groupBy(*wide).applyInPandas(near, columns)
    return found.groupBy("area_x", "area_y").agg(F.collect_list(F.struct("cell_x", "cell_y", "longitude", "latitude")).alias("near"))


def nearest_places(points: DataFrame, places: DataFrame, lon: str, lat: str, count: int = 3, area_degrees: float = 0.001,
                   most_places: int = HOT_PARTS) -> DataFrame:
    """For every point its ``count`` nearest places, as ``rank``, ``cell_x``, ``cell_y`` and ``distance_km``.

    ``places`` (``cell_x``, ``cell_y``, ``longitude``, ``latitude``) number at most ``most_places`` and are sent to all tasks.
    The points are gathered into small areas.  Each area learns the few places that can be nearest there, and its points
    compare only them.  Distances are measured on the sphere, so the date line and the poles need no care.
    Points and places without a valid coordinate are left out; ties go by ``cell_x``, then ``cell_y``.
    """
    known = places.where(_valid_point(F.col("longitude"), F.col("latitude"))).limit(most_places + 1).toPandas()
    if len(known) > most_places:
        raise ValueError(f"more than {most_places} places")
    area = [grid_cell(F.col(c), area_degrees).alias(name) for c, name in ((lon, "area_x"), (lat, "area_y"))]
    points = points.where(_valid_point(F.col(lon), F.col(lat))).select("*", *area)
    near = places_by_area(points, known, count, area_degrees)

    def measured(place: Column) -> Column:
        km = haversine_km(F.col(lon), F.col(lat), place["longitude"], place["latitude"])
        return F.struct(km.alias("distance_km"), place["cell_x"].alias("cell_x"), place["cell_y"].alias("cell_y"))

    best = F.slice(F.array_sort(F.transform("near", measured)), 1, count)
    ranked = points.join(near, ["area_x", "area_y"]).drop("area_x", "area_y").select("*", F.posexplode(best).alias("place", "found"))
    return ranked.select(*(c for c in points.columns if c not in ("area_x", "area_y")), (F.col("place") + 1).alias("rank"),
                         "found.cell_x", "found.cell_y", "found.distance_km")
