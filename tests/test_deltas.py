"""Merged parts against plain sums and sets, through repeats, stops half-way and many micro-batches."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from tripflow.streaming.positions import handled_positions, not_in, offset_ranges

MESSAGES = "topic string, partition int, offset long"


def rows(table):
    return {r.k: r.n for r in table.read().collect()}


def test_a_million_messages_take_one_range(spark):
    messages = spark.range(1_000_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    assert [tuple(r) for r in offset_ranges(messages.union(messages.where("offset = 5"))).collect()] == [("t", 0, 0, 999_999)]


def test_ranges_know_exactly_what_was_handled(spark):
    choose = random.Random(2)
    seen = handled_positions(spark, f"{tempfile.mkdtemp(prefix='tripflow-seen-')}/seen")
    known: set = set()
    for i in range(9):
        batch = {(choose.choice("ab"), choose.randrange(2), choose.choice([choose.randrange(80), 65_530 + choose.randrange(12)])) for _ in range(40)}
        df = spark.createDataFrame([*batch, *list(batch)[:5]], MESSAGES)
        assert {tuple(r) for r in not_in(df, seen.read()).collect()} == batch - known
        seen.append(offset_ranges(df), f"q-{i}")
        known |= batch
    held = {(r.topic, r.partition, at) for r in seen.read().collect() for at in range(r.first, r.last + 1)}
    assert held == known
    gaps = sum((t, p, at - 1) not in known for t, p, at in known)
    assert seen.read().count() == gaps
