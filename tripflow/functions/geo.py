"""Distances, speeds, map points and grid cells from trip coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres, longitude first, returned as float.

    a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), computed in double, with
    a above 1 (rounding near antipodes) taken as 1; km = 2·R·asin(√a).  A NULL
    coordinate gives NULL and a NaN coordinate gives NaN: the clamp deliberately
    avoids ``least``, which would turn NULL and NaN into 1.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    half_dlat = (F.radians(lat2) - F.radians(lat1)) / 2
    half_dlon = (F.radians(lon2) - F.radians(lon1)) / 2
    a = F.sin(half_dlat) * F.sin(half_dlat) + F.cos(p1) * F.cos(p2) * F.sin(half_dlon) * F.sin(half_dlon)
    a = F.when(~F.isnan(a) & (a > 1), F.lit(1.0)).otherwise(a)
    return (F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))).cast("float")


def travel_speed(km: Column, seconds: Column) -> Column:
    """Average speed in metres per second: 1000·km / seconds, in double.

    A zero or NULL duration gives NULL; a NaN distance gives NaN; a negative
    duration gives a negative speed.
    """
    return F.try_divide(F.lit(1000.0) * km.cast("double"), seconds.cast("double"))


def geo_point(lon: Column, lat: Column) -> Column:
    """A map point as the two-element list [longitude, latitude]; never NULL itself."""
    return F.array(lon.cast("double"), lat.cast("double"))


def grid_cell(coord: Column, cell_degrees: float) -> Column:
    """Index of the grid cell of a coordinate: floor(coord / cell) as a bigint."""
    return F.floor(coord / F.lit(float(cell_degrees))).cast("bigint")


def valid_coordinate(c: Column) -> Column:
    """True when a coordinate is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)
