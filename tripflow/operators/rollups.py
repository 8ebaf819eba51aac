"""Dashboard aggregates over trips.

Every aggregate here is a hash aggregation that combines partial results on the
map side before the shuffle, so a hot group (one busy grid cell, one hour, one
vendor) is reduced to one partial row per task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import calendar_parts, grid_cell, haversine_km, travel_speed
from tripflow.functions.geo import valid_coordinate

DEFAULT_CELL_DEGREES = 0.01

# Dimensions the dashboard breaks trip totals down by.
ROLLUP_DIMENSIONS = [
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_month",
    "vendor_id",
    "passenger_count",
    "store_and_fwd_flag",
]


def finite_or_null(c: Column) -> Column:
    """NaN to NULL, so that means skip it instead of turning NaN."""
    return F.when(~F.isnan(c), c)


def _distance() -> Column:
    return haversine_km(
        F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude")
    )


def _with_km_speed(df: DataFrame) -> DataFrame:
    km = _distance()
    return df.withColumns({"_km": km, "_speed": travel_speed(km, F.col("trip_duration"))})


def trip_means() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration").alias("avg_duration"),
        F.avg(finite_or_null(F.col("_km"))).alias("avg_distance_km"),
        F.avg(finite_or_null(F.col("_speed"))).alias("avg_speed"),
    ]


def weekday_hour_summary(trips: DataFrame) -> DataFrame:
    """Trips, mean duration, distance and speed per pickup weekday (Sunday = 1) and hour.

    Rows without a pickup time are left out.
    """
    p = calendar_parts(F.col("pickup_datetime"), "pickup")
    return (
        _with_km_speed(trips.filter(F.col("pickup_datetime").isNotNull()))
        .groupBy(p["pickup_dayofweek"].alias("pickup_dayofweek"), p["pickup_hour"].alias("pickup_hour"))
        .agg(*trip_means())
    )


def trip_rollup(trips: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Trip count and mean duration, distance and speed for each value of each dimension.

    One pass: each row is fanned out to one (dimension, value) pair per dimension
    and everything is aggregated together; the fan-out happens before the partial
    aggregation, so only partial sums cross the shuffle.  A NULL value is its own
    group.
    """
    dims = dimensions or ROLLUP_DIMENSIONS
    base = _with_km_speed(trips.withColumns(calendar_parts(F.col("pickup_datetime"), "pickup")))
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    )
    return (
        base.select(F.inline(pairs), "trip_duration", "_km", "_speed")
        .groupBy("dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_duration").alias("avg_duration"),
            F.avg(finite_or_null(F.col("_km"))).alias("avg_distance_km"),
            F.avg(finite_or_null(F.col("_speed"))).alias("avg_speed"),
        )
    )


def geo_density(trips: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES, point: str = "pickup",
                with_duration: bool = True) -> DataFrame:
    """Trip count (and mean duration) per grid cell of pickup (or dropoff) points."""
    lon, lat = F.col(f"{point}_longitude"), F.col(f"{point}_latitude")
    aggs = [F.count(F.lit(1)).alias("trips")]
    if with_duration:
        aggs.append(F.avg("trip_duration").alias("avg_duration"))
    return (
        trips.filter(valid_coordinate(lon) & valid_coordinate(lat))
        .groupBy(grid_cell(lon, cell_degrees).alias("cell_x"), grid_cell(lat, cell_degrees).alias("cell_y"))
        .agg(*aggs)
    )


def od_cell_flows(trips: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Trip count and mean duration between pickup and dropoff grid cells."""
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    ok = F.lit(True)
    for c in coords:
        ok = ok & valid_coordinate(F.col(c))
    return (
        trips.filter(ok)
        .groupBy(
            grid_cell(F.col("pickup_longitude"), cell_degrees).alias("pickup_cell_x"),
            grid_cell(F.col("pickup_latitude"), cell_degrees).alias("pickup_cell_y"),
            grid_cell(F.col("dropoff_longitude"), cell_degrees).alias("dropoff_cell_x"),
            grid_cell(F.col("dropoff_latitude"), cell_degrees).alias("dropoff_cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("avg_duration"))
    )


def cell_hour_speed(trips: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Mean travel speed per pickup grid cell and pickup hour: the traffic heat map."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    return (
        _with_km_speed(
            trips.filter(valid_coordinate(lon) & valid_coordinate(lat) & F.col("pickup_datetime").isNotNull())
        )
        .groupBy(
            grid_cell(lon, cell_degrees).alias("cell_x"),
            grid_cell(lat, cell_degrees).alias("cell_y"),
            F.hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(finite_or_null(F.col("_speed"))).alias("avg_speed"))
    )


def duration_percentiles_by_hour(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup hour, with exact counts.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so no group is ever sorted or collected in one place;
    its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("trip_duration", [0.5, 0.9], accuracy)
    return (
        trips.filter(F.col("trip_duration").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy(F.hour("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("pickup_hour", "trips", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def distinct_ids_by_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trip ids per pickup date (HyperLogLog++, ``rsd`` relative error).

    The sketch has a fixed size per group and merges map-side, so a day holding a
    third of all trips costs the same as any other.
    """
    return (
        trips.filter(F.col("pickup_datetime").isNotNull() & F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.approx_count_distinct("id", rsd).alias("distinct_ids"))
    )


def vendor_hour_share(trips: DataFrame) -> DataFrame:
    """Each vendor's trips and share of all trips per pickup weekday (Sunday = 1) and hour.

    Trips are counted per (weekday, hour, vendor) with a map-side combined
    aggregate; the share then divides by the slot total over the aggregated
    rows, at most 168 slots times the number of vendors.  NULL vendors form their
    own group; rows without a pickup time are left out.
    """
    from pyspark.sql import Window

    p = calendar_parts(F.col("pickup_datetime"), "pickup")
    counts = (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .groupBy(p["pickup_dayofweek"].alias("pickup_dayofweek"), p["pickup_hour"].alias("pickup_hour"), "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    slot = Window.partitionBy("pickup_dayofweek", "pickup_hour")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(slot))


def hot_cell_hourly(trips: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Trips leaving and arriving at the busiest pickup grid cell, per pickup hour.

    The busiest cell (most pickups; ties to the smaller cell_x, then cell_y) is
    found from the trips themselves with one aggregate and a top-1, and enters
    the main query as two scalar subqueries, so no join is needed.  Per pickup
    hour: trips from the cell and to it, with their mean durations.
    """
    top = (
        geo_density(trips, cell_degrees, with_duration=False)
        .orderBy(F.desc("trips"), "cell_x", "cell_y")
        .limit(1)
    )
    hot_x, hot_y = top.select("cell_x").scalar(), top.select("cell_y").scalar()

    def in_hot(point: str) -> Column:
        lon, lat = F.col(f"{point}_longitude"), F.col(f"{point}_latitude")
        return (
            valid_coordinate(lon) & valid_coordinate(lat)
            & (grid_cell(lon, cell_degrees) == hot_x) & (grid_cell(lat, cell_degrees) == hot_y)
        )

    marked = trips.filter(F.col("pickup_datetime").isNotNull()).select(
        F.hour("pickup_datetime").alias("pickup_hour"),
        "trip_duration",
        in_hot("pickup").alias("_from"),
        in_hot("dropoff").alias("_to"),
    )
    return (
        marked.filter(F.col("_from") | F.col("_to"))
        .groupBy("pickup_hour")
        .agg(
            F.count_if(F.col("_from")).alias("trips_from"),
            F.avg(F.when(F.col("_from"), F.col("trip_duration"))).alias("avg_duration_from"),
            F.count_if(F.col("_to")).alias("trips_to"),
            F.avg(F.when(F.col("_to"), F.col("trip_duration"))).alias("avg_duration_to"),
        )
    )
