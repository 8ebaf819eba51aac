"""Data-quality profiles of the trip table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.geo import valid_coordinate


def row_count() -> Column:
    """Aggregate: all rows, repeats included."""
    return F.count(F.lit(1))


def distinct_count(column: str) -> Column:
    """Aggregate: exact number of distinct values, NULL counted as one value when present.

    ``count_distinct`` alone skips NULL; the NULL group is added back.  Spark
    plans it as a two-level aggregation that de-duplicates map-side.
    """
    return (F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))).cast("bigint")


def time_range(column: str) -> list[Column]:
    """Aggregates: earliest and latest non-NULL value, computed in the same pass."""
    return [F.min(column), F.max(column)]


def trip_profile(trips: DataFrame) -> DataFrame:
    """Row count, distinct ids (NULL counted as one value), earliest and latest pickup, in one pass."""
    earliest, latest = time_range("pickup_datetime")
    return trips.agg(
        row_count().alias("row_count"),
        distinct_count("id").alias("distinct_ids"),
        earliest.alias("min_pickup"),
        latest.alias("max_pickup"),
    ).select(
        "row_count",
        F.coalesce(F.col("distinct_ids"), F.lit(0).cast("bigint")).alias("distinct_ids"),
        "min_pickup",
        "max_pickup",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL and NaN counts for every column, one output row per column.

    All counts come from a single aggregate pass; the one-row result is then
    unpivoted with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x_{f.name}"))
    one = df.agg(*aggs)
    names = df.columns
    stack_args = ", ".join(f"'{n}', `n_{n}`, `x_{n}`" for n in names)
    return one.selectExpr(f"stack({len(names)}, {stack_args}) AS (column_name, null_count, nan_count)", "_rows").select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("nan_count").cast("bigint").alias("nan_count"),
        F.col("_rows").alias("row_count"),
    )


def trip_sample(trips: DataFrame, n: int = 1000) -> DataFrame:
    """A repeatable preview: the first ``n`` rows ordered by id, then by every other column.

    NULLs sort last.  The ordered limit runs as a per-task top-n followed by one
    merge of at most n rows per task, never a full sort.
    """
    return subset(trips, n, trips.columns)


def subset(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows for a preview or export.

    Without ``order_by`` any ``n`` rows are taken (cheapest; not repeatable).
    With it the first ``n`` rows in that order (NULLs last) are taken through a
    per-task top-n, so the result is repeatable and no full sort happens.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Ids occurring in two or more rows, with their row count and distinct row versions.

    Two aggregations, both combining map-side: first whole rows (NULLs equal, NaN
    equal to NaN), then ids.  A hot id or a heavily repeated row never gathers its
    raw rows in one task.
    """
    cols = trips.columns
    versions = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


IMPLAUSIBLE_REASONS = ["zero_duration", "over_day", "time_order", "off_map", "passengers"]

# The plausible area: longitude -80..-70 and latitude 35..45 degrees.
LON_RANGE = (-80.0, -70.0)
LAT_RANGE = (35.0, 45.0)


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Trips failing a plausibility check, each with the first check it fails."""

    def off(c, lo, hi):
        col = F.col(c)
        return ~valid_coordinate(col) | (col < lo) | (col > hi)

    off_map = (
        off("pickup_longitude", *LON_RANGE)
        | off("pickup_latitude", *LAT_RANGE)
        | off("dropoff_longitude", *LON_RANGE)
        | off("dropoff_latitude", *LAT_RANGE)
    )
    pc = F.col("passenger_count")
    reason = (
        F.when(F.col("trip_duration") <= 0, "zero_duration")
        .when(F.col("trip_duration") > 86400, "over_day")
        .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), "time_order")
        .when(off_map, "off_map")
        .when(pc.isNull() | (pc == 0) | (pc > 6), "passengers")
    )
    return trips.select("id", "trip_duration", reason.alias("reason")).filter(F.col("reason").isNotNull())
