"""Daily trip totals that are kept up to date from new messages only.

A state folder holds ``trips`` (each trip's current record), ``totals`` (per pickup date) and
``offsets`` (the last message taken in, per partition).  Every update writes a new folder, so a
failed one leaves the earlier state as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.messages import is_pending
from tripflow.operators.records import parse_messages
from tripflow.operators.search import newest_per_key
from tripflow.schemas import LABELLED

VERSION = ["timestamp", "partition", "offset"]
TRIPS = "id string, timestamp timestamp, partition int, offset long, pickup_date date, trip_duration int"
TOTALS = "pickup_date date, trips long, total_duration long, changed boolean"


def _newest(rows: DataFrame) -> DataFrame:
    return newest_per_key(rows, "id", VERSION, [*VERSION, "pickup_date", "trip_duration"])


def update_totals(spark: SparkSession, log: DataFrame, state: str | None, out: str, upto: dict[int, int] | None = None) -> DataFrame:
    """Take the messages after those in ``state`` into a new state at ``out``; return its totals.

    The newest message of a trip replaces what earlier ones said, also on another date.  ``changed``
    marks dates that ``state`` lacks or has other totals for.  Without a ``state`` all messages
    are new; ``upto`` stops at given offsets and leaves out partitions that it does not name.
    """
    seen: dict[int, int] = {}
    stored, before = spark.createDataFrame([], TRIPS), spark.createDataFrame([], TOTALS)
    if state:
        seen = {r.partition: r.offset for r in spark.read.parquet(f"{state}/offsets").collect()}
        stored = spark.read.schema(TRIPS).parquet(f"{state}/trips")
        before = spark.read.schema(TOTALS).parquet(f"{state}/totals")
    if upto is None:  # fixed before reading, as the log may grow meanwhile
        upto = {r.partition: r.offset for r in log.groupBy("partition").agg(F.max("offset").alias("offset")).collect()}
    new = log.where(is_pending(seen) & ~is_pending(upto))
    parsed = parse_messages(new, LABELLED, keep=tuple(VERSION)).where("id <> ''").select(
        "id", *VERSION, F.to_date("pickup_datetime").alias("pickup_date"), "trip_duration")
    _newest(stored.unionByName(_newest(parsed))).write.parquet(f"{out}/trips")

    totals = (
        spark.read.schema(TRIPS).parquet(f"{out}/trips").where("pickup_date is not null").groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").alias("total_duration"))
    )
    old = before.select("pickup_date", F.struct("trips", "total_duration").alias("old"))
    same = F.col("old").eqNullSafe(F.struct("trips", "total_duration"))
    totals.join(old, "pickup_date", "left").select(
        "pickup_date", "trips", "total_duration", (~same).alias("changed")).write.parquet(f"{out}/totals")
    reached = {p: max(seen.get(p, -1), upto.get(p, -1)) for p in {*seen, *upto}}
    spark.createDataFrame(list(reached.items()), "partition int, offset long").write.parquet(f"{out}/offsets")
    return spark.read.schema(TOTALS).parquet(f"{out}/totals")
