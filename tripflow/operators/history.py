"""Comparisons of trips with places, with past trips and with other stores of the same trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import grid_cell, haversine_km
from tripflow.functions.geo import EARTH_RADIUS_KM, valid_coordinate
from tripflow.operators.rollups import DEFAULT_CELL_DEGREES
from tripflow.schemas import FEATURES

BAND_DEGREES = 0.25


def _true_latitude(lat: Column) -> Column:
    """Latitude between -90 and 90 of the same point, also for values beyond a pole."""
    return F.degrees(F.asin(F.sin(F.radians(lat))))


def airport_trips(trips: DataFrame, airports: DataFrame) -> DataFrame:
    """Trips from and to each airport per hour, with mean durations.

    Two points are at least as far apart as their latitudes, so an airport can only hold points
    in the latitude bands its radius reaches.  Trip ends meet airports on those bands, and the
    distance decides.
    """
    ends = trips.select("trip_duration", F.inline(F.array(*[
        F.struct(F.lit(direction).alias("direction"), F.col(f"{end}_longitude").alias("lon"),
                 F.col(f"{end}_latitude").alias("lat"), F.hour(f"{end}_datetime").alias("hour"))
        for direction, end in [("from", "pickup"), ("to", "dropoff")]])))
    ends = ends.where(valid_coordinate(F.col("lon")) & valid_coordinate(F.col("lat")) & F.col("hour").isNotNull())
    reach = F.degrees(F.col("radius_km") / EARTH_RADIUS_KM) + 0.001  # distances are rounded to floats
    lat = _true_latitude(F.col("latitude"))
    places = airports.where(
        valid_coordinate(F.col("longitude")) & valid_coordinate(F.col("latitude")) & (F.col("radius_km") >= 0)
        & ~F.isnan("radius_km")
    ).select("airport_id", "name", "longitude", "latitude", "radius_km", F.explode(F.sequence(
        grid_cell(F.greatest(lat - reach, F.lit(-90.0)), BAND_DEGREES),
        grid_cell(F.least(lat + reach, F.lit(90.0)), BAND_DEGREES))).alias("band"))
    km = haversine_km(F.col("lon"), F.col("lat"), F.col("longitude"), F.col("latitude"))
    return (
        ends.withColumn("band", grid_cell(_true_latitude(F.col("lat")), BAND_DEGREES))
        .join(places, "band")
        .where(km <= F.col("radius_km"))
        .groupBy("airport_id", "name", "direction", "hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("avg_duration"))
    )


def value_counts(train: DataFrame, scored: DataFrame) -> DataFrame:
    """How often each feature has each value in two feature tables; NULL stands for NULL and NaN."""
    def long(rows: DataFrame, of: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value"))
                           for f in FEATURES])
        return rows.select(F.inline(values), *[F.lit(int(of == side)).alias(side) for side in ("train", "score")])

    return long(train, "train").unionByName(long(scored, "score")).groupBy("feature", "value").agg(
        F.sum("train").alias("train"), F.sum("score").alias("score"))


def in_value_order(counts: DataFrame) -> DataFrame:
    """Lay the values out in order over many parts and number the parts.

    The layout is sampled, so write the result before :func:`distribution_gaps` reads it.
    """
    return counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())


def distribution_gaps(ordered: DataFrame) -> DataFrame:
    """Largest difference between the cumulative shares of both tables, per feature.

    Running totals are taken inside each part and start from the totals of the parts before it,
    so no task has to sort all values of a feature.
    """
    sides = ("train", "score")
    known = ordered.where("value is not null")
    parts = known.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sides])
    feature = Window.partitionBy("feature")
    so_far = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "feature", "part", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(s).over(feature).alias(f"{s}_all") for s in sides])
    inside = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: F.try_divide(F.col(f"{s}_before") + F.col(f"{s}_here"), F.col(f"{s}_all")) for s in sides}
    gaps = (
        known.withColumns({f"{s}_here": F.sum(s).over(inside) for s in sides})
        .join(before, ["feature", "part"])
        .groupBy("feature").agg(F.max(F.abs(share["train"] - share["score"])).alias("drift"))
    )
    missing = F.col("value").isNull()
    totals = ordered.groupBy("feature").agg(*[
        F.coalesce(F.sum(F.when(which, F.col(s))), F.lit(0)).alias(f"{s}_{name}")
        for name, which in [("rows", ~missing), ("missing", missing)] for s in sides])
    names = ordered.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "score_rows", "train_missing", "score_missing")],
        "drift")


def history_based_eta(trips: DataFrame, past: DataFrame, min_trips: int = 5,
                      cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Median duration of past trips on the same route and hour, else route, else distance, else of all.

    The first of these levels with ``min_trips`` past trips counts; the last needs no minimum.
    Medians are exact: a group keeps one counter for each different duration, however many trips it has.
    """
    coords = [f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude")]
    cells = {f"_{c}": F.when(valid_coordinate(F.col(c)), grid_cell(F.col(c), cell_degrees)) for c in coords}
    km = haversine_km(*[F.col(c) for c in coords])
    keys = {**cells, "_hour": F.hour("pickup_datetime"), "_km": F.when(~F.isnan(km), F.floor(km))}
    known = past.where("trip_duration is not null").select("trip_duration", *[c.alias(k) for k, c in keys.items()])
    median = F.struct(F.count(F.lit(1)).alias("past_trips"), F.percentile("trip_duration", 0.5).alias("eta"))

    found = trips.select("id", *[c.alias(k) for k, c in keys.items()])
    levels = {"route_hour": [*cells, "_hour"], "route": [*cells], "distance": ["_km"]}
    for level, on in levels.items():
        medians = known.dropna(subset=on).groupBy(*on).agg(median.alias(level)).where(F.col(level).past_trips >= min_trips)
        found = found.join(medians, on, "left")
    best = F.coalesce(*[F.when(F.col(v).isNotNull(), F.struct(F.lit(v).alias("level"), f"{v}.past_trips", f"{v}.eta"))
                        for v in levels])
    every = known.agg(median.alias("all")).select("all").scalar()
    return found.select("id", best.alias("best"), every.alias("all")).select(
        "id", F.coalesce("best.level", F.lit("all")).alias("level"),
        F.coalesce("best.past_trips", "all.past_trips").alias("past_trips"), F.coalesce("best.eta", "all.eta").alias("eta"))


def reconcile_stores(table: DataFrame, log: DataFrame, index: DataFrame) -> DataFrame:
    """Which trips does each store hold, and do the stores agree on duration and pickup date?"""
    stores = {"in_table": table, "in_log": log, "in_index": index}
    rows = None
    for name, store in stores.items():
        part = store.select("id", "trip_duration", F.to_date("pickup_datetime").alias("day"),
                            *[F.lit(name == other).alias(other) for other in stores])
        rows = part if rows is None else rows.unionByName(part)
    return (
        rows.where(~F.col("id").isin("", "id"))
        .groupBy("id")
        .agg(*[F.max(s).alias(s) for s in stores], F.count_distinct("trip_duration").alias("durations"),
             F.count_distinct("day").alias("pickup_dates"))
        .withColumn("agree", (F.col("durations") <= 1) & (F.col("pickup_dates") <= 1))
    )
