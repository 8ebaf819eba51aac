"""Which messages of a topic were handled, as ranges of offsets.

A topic partition numbers its messages one after the other, so a million handled messages take one row
as long as none between them is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.streaming.deltas import DeltaTable

PARTITION = ["topic", "partition"]
#: Offsets are compared within stretches of this many, so no task handles a whole partition.
STRETCH = 1 << 16


def _joined(ranges: DataFrame, within: list[str]) -> DataFrame:
    """Join ranges that overlap or touch."""
    order = W.partitionBy(*within).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(W.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    run = ranges.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    return run.groupBy(*within, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def join_ranges(ranges: DataFrame) -> DataFrame:
    return _joined(ranges, PARTITION).select(*PARTITION, "first", "last")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Ranges of the offsets of ``messages``: joined within stretches first, where copies count once."""
    offsets = messages.select(*PARTITION, F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    stretches = offsets.withColumn("stretch", F.floor(F.col("first") / STRETCH))
    return join_ranges(_joined(stretches, [*PARTITION, "stretch"]))


def handled_positions(spark: SparkSession, path: str) -> DeltaTable:
    """The ranges that a job keeps in ``path``."""
    return DeltaTable(spark, path, "topic string, partition int, first long, last long", join_ranges)


def not_in(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offset lies in none of the ranges."""
    stretch = F.explode(F.sequence(F.floor(F.col("first") / STRETCH), F.floor(F.col("last") / STRETCH)))
    known = ranges.withColumn("stretch", stretch).alias("known")
    new = messages.withColumn("stretch", F.floor(F.col("offset") / STRETCH)).alias("new")
    same = [F.col(f"new.{c}") == F.col(f"known.{c}") for c in [*PARTITION, "stretch"]]
    return new.join(known, [*same, F.col("offset").between(F.col("first"), F.col("last"))], "left_anti").drop("stretch")
