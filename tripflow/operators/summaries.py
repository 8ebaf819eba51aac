"""Daily summaries that answer questions about any range of dates without the trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of the stored sketches: 2^14 ids give distinct counts a standard error of 0.8 %, and 800 values per
#: level give quantiles one of about 0.4 % of the rows.
ID_SKETCH_BITS = 14
DURATION_SKETCH_SIZE = 800


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One row per pickup date: trips, known durations, and mergeable sketches of the ids and durations."""
    return (
        trips.where("pickup_datetime IS NOT NULL").groupBy(F.to_date("pickup_datetime").alias("day"))
        .agg(F.count("*").alias("trips"), F.count("trip_duration").alias("durations"), F.count("id").alias("ids"),
             F.theta_sketch_agg("id", ID_SKETCH_BITS).alias("id_sketch"),
             F.kll_sketch_agg_bigint(F.col("trip_duration").cast("long"), DURATION_SKETCH_SIZE).alias("duration_sketch"))
    )


def range_totals(summaries: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    """Trips, distinct ids, median and 90th percentile of the duration for each range of dates, both ends included."""
    spark = summaries.sparkSession
    asked = spark.createDataFrame(sorted(set(ranges)), "from_date date, to_date date")
    days = asked.select("*", F.explode(F.expr("IF(from_date <= to_date, sequence(from_date, to_date), array())")).alias("day"))
    totals = days.join(summaries, "day").groupBy("from_date", "to_date").agg(
        F.sum("trips").alias("trips"), F.sum("durations").alias("durations"), F.sum("ids").alias("ids"),
        F.theta_union_agg("id_sketch", ID_SKETCH_BITS).alias("id_sketch"),
        F.kll_merge_agg_bigint("duration_sketch", DURATION_SKETCH_SIZE).alias("duration_sketch"))

    def quantile(share: float):
        return F.when(F.col("durations") > 0, F.kll_sketch_get_quantile_bigint("duration_sketch", F.lit(share))).cast("int")

    distinct = F.when(F.col("ids") > 0, F.theta_sketch_estimate("id_sketch"))
    return asked.join(totals, ["from_date", "to_date"], "left").select(
        "from_date", "to_date", F.coalesce("trips", F.lit(0)).alias("trips"),
        F.coalesce(distinct.cast("long"), F.lit(0)).alias("distinct_ids"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
