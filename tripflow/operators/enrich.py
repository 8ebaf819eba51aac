"""Trip enrichment: calendar parts, Turkish names, distance, speed and map points.

Each function adds or selects columns in a single projection, so Spark collapses
the whole chain into one code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import (
    calendar_parts,
    geo_point,
    haversine_km,
    month_name_tr,
    normalize_id,
    travel_speed,
    trip_date,
    weekday_name_tr,
)
from tripflow.schemas import BATCH_DOCUMENT_COLUMNS, LIVE_DOCUMENT_COLUMNS


def _distance():
    return haversine_km(
        F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude")
    )


def with_calendar(df: DataFrame, end: str = "pickup", names: bool = True) -> DataFrame:
    """Add year, month, weekday (Sunday = 1) and hour of ``<end>_datetime``, and their Turkish names."""
    parts = calendar_parts(F.col(f"{end}_datetime"), end)
    cols = dict(parts)
    if names:
        cols[f"{end}DayofWeek_TR"] = weekday_name_tr(parts[f"{end}_dayofweek"])
        cols[f"{end}Month_TR"] = month_name_tr(parts[f"{end}_month"])
    return df.withColumns(cols)


def with_distance_speed(df: DataFrame) -> DataFrame:
    """Add great-circle distance (float km) and travel speed (m/s)."""
    km = _distance()
    return df.withColumns(
        {"haversine_distance_km": km, "travel_speed": travel_speed(km, F.col("trip_duration"))}
    )


def live_documents(trips: DataFrame, keep: tuple[str, ...] = (), keep_time: bool = False) -> DataFrame:
    """Search documents for the live index, 17 columns in index order.

    Times are truncated to dates after the calendar parts are taken from them
    (``keep_time=True`` keeps the full timestamps), and the four coordinates are
    replaced by [longitude, latitude] points.
    """
    enriched = with_distance_speed(with_calendar(trips))
    day = (lambda c: F.col(c)) if keep_time else (lambda c: trip_date(F.col(c)))
    return enriched.withColumns(
        {
            "pickup_datetime": day("pickup_datetime"),
            "dropoff_datetime": day("dropoff_datetime"),
            "pickup_location": geo_point(F.col("pickup_longitude"), F.col("pickup_latitude")),
            "dropoff_location": geo_point(F.col("dropoff_longitude"), F.col("dropoff_latitude")),
        }
    ).select(*LIVE_DOCUMENT_COLUMNS, *keep)


def batch_documents(trips: DataFrame) -> DataFrame:
    """Search documents for the batch index: raw coordinates kept, both timestamps dropped."""
    return with_distance_speed(with_calendar(trips)).select(*BATCH_DOCUMENT_COLUMNS)


def enrich_both_ends(trips: DataFrame) -> DataFrame:
    """Every input column plus calendar parts and names for both ends, a cleaned id and the distance."""
    p = calendar_parts(F.col("pickup_datetime"), "pickup")
    d = calendar_parts(F.col("dropoff_datetime"), "dropoff")
    return trips.select(
        "*",
        *[c.alias(n) for n, c in p.items()],
        *[c.alias(n) for n, c in d.items()],
        weekday_name_tr(p["pickup_dayofweek"]).alias("pickupDayofWeek_TR"),
        month_name_tr(p["pickup_month"]).alias("pickupMonth_TR"),
        weekday_name_tr(d["dropoff_dayofweek"]).alias("dropoffDayofWeek_TR"),
        month_name_tr(d["dropoff_month"]).alias("dropoffMonth_TR"),
        normalize_id(F.col("id")).alias("clean_id"),
        _distance().alias("haversine_distance_km"),
    )


def geo_points(trips: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Replace the four coordinates by pickup and dropoff points ([longitude, latitude])."""
    return trips.select(
        *keep,
        geo_point(F.col("pickup_longitude"), F.col("pickup_latitude")).alias("pickup_location"),
        geo_point(F.col("dropoff_longitude"), F.col("dropoff_latitude")).alias("dropoff_location"),
    )


def trip_features(trips: DataFrame, label: bool = True, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """The six model features in vector order, plus ``label`` from trip_duration when known.

    Shared by training and scoring so both see identical features.  Speed and
    dropoff time are never features: they would leak the label.
    """
    p = calendar_parts(F.col("pickup_datetime"), "pickup")
    cols = [
        *keep,
        F.col("vendor_id"),
        F.col("passenger_count"),
        p["pickup_month"].alias("pickup_month"),
        p["pickup_dayofweek"].alias("pickup_dayofweek"),
        p["pickup_hour"].alias("pickup_hour"),
        _distance().alias("haversine_distance_km"),
    ]
    if label:
        cols.append(F.col("trip_duration").alias("label"))
    return trips.select(*cols)
