"""Shared helpers: written intermediate tables and column expressions on text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    The result no longer depends on the shuffle files of executors, so a lost
    executor costs only its running tasks.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; text of single-byte characters takes the fast built-in."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def ranked(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of every group from 0, in ``order`` with NULL first, as column ``rank``.

    Rows are dealt to tasks by ranges of group and order, so a group that holds most of the
    table is numbered by many tasks.  Each range after a group's first one starts where those
    before it end; there are fewer such starts than ranges, which bounds the broadcast.
    ``group`` must not be NULL, and ``range``, ``start`` and ``rank`` no names of columns.
    """
    ranges = saved(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), name)
    sizes = ranges.groupBy(group, "range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(W.partitionBy(group).orderBy("range")) - F.col("size")
    starts = sizes.select(group, "range", before.alias("start")).where("start > 0")
    within = F.row_number().over(W.partitionBy(group, "range").orderBy(*order)) - 1
    return (ranges.withColumn("rank", within).join(F.broadcast(starts), [group, "range"], "left")
            .withColumn("rank", F.col("rank") + F.coalesce("start", F.lit(0))).drop("range", "start"))
