"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripflow.operators import records
from tripflow.plans import messages, trip_tables
from tripflow.schemas import PICKUP_ONLY


def test_distinct_ids_by_day_within_five_percent(spark, sf_dir):
    approx = {r["pickup_date"]: r["distinct_ids"] for r in messages.distinct_trips_by_day(spark, sf_dir).collect()}
    msgs = spark.read.parquet(f"{sf_dir}/trip_messages.parquet").filter(F.col("topic") == "trips-labelled")
    parsed = records.parse_messages(msgs, PICKUP_ONLY)
    exact = (
        parsed.filter(F.col("pickup_datetime").isNotNull() & F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy(F.to_date("pickup_datetime").alias("d"))
        .agg(F.count_distinct("id").alias("n"))
        .collect()
    )
    assert set(approx) == {r["d"] for r in exact}
    for r in exact:
        assert abs(approx[r["d"]] - r["n"]) <= 0.05 * r["n"]


def test_duration_percentiles_rank_within_one_percent(spark, sf_dir):
    got = {r["pickup_hour"]: r for r in trip_tables.duration_percentiles_by_hour(spark, sf_dir).collect()}
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet").filter(
        F.col("trip_duration").isNotNull() & F.col("pickup_datetime").isNotNull()
    )
    trips = trips.withColumn("h", F.hour("pickup_datetime"))
    w = Window.partitionBy("h").orderBy("trip_duration")
    ranked = trips.select("h", "trip_duration", (F.row_number().over(w) - 1).alias("rank"),
                          F.count(F.lit(1)).over(Window.partitionBy("h")).alias("n"))
    for q, col in [(0.5, "p50"), (0.9, "p90")]:
        rows = ranked.collect()
        by_hour = {}
        for r in rows:
            by_hour.setdefault(r["h"], []).append((r["trip_duration"], r["rank"], r["n"]))
        for h, vals in by_hour.items():
            n = vals[0][2]
            assert got[h]["trips"] == n
            target = got[h][col]
            ranks = [rk for d, rk, _ in vals if d == target]
            assert ranks, (h, col, target)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1
