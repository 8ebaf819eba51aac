"""Jobs without an SQL equivalent, checked by exact round trips or brute-force recomputation."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from tripflow.operators import enrich
from tripflow.operators.enrich import trip_features
from tripflow.plans import  search as search_jobs, streams
from tripflow.schemas import  LIVE_DOCUMENT_COLUMNS


def test_upsert_matches_window_recomputation(spark, odd_dir):
    result = search_jobs.upsert_index_documents(spark, odd_dir).drop("indexed_at")
    trips = spark.read.parquet(f"{odd_dir}/trips.parquet")
    existing = spark.read.parquet(f"{odd_dir}/indexed_trips.parquet")
    fresh = enrich.live_documents(trips).filter(F.col("id").isNotNull())
    # Brute force: every candidate of an id, fresh ones first, then by indexed time.
    cands = fresh.withColumn("_src", F.lit(1)).withColumn("_t", F.lit(None).cast("timestamp")).unionByName(
        existing.select(*LIVE_DOCUMENT_COLUMNS, "indexed_at").withColumnRenamed("indexed_at", "_t").withColumn("_src", F.lit(0))
    )
    best = cands.withColumn(
        "_top", F.max(F.struct("_src", "_t")).over(Window.partitionBy("id"))
    ).filter(F.struct("_src", "_t") == F.col("_top"))
    assert result.count() == result.select("id").distinct().count()
    assert result.select("id").exceptAll(best.select("id").distinct()).count() == 0
    assert best.select("id").distinct().exceptAll(result.select("id")).count() == 0
    # Each chosen document is one of the top candidates of its id.
    assert result.exceptAll(best.select(*LIVE_DOCUMENT_COLUMNS)).count() == 0


def test_fanout_outputs_cover_every_document(spark, small_dir):
    stats = streams.micro_batch_fanout(spark, small_dir)
    per = {r["output"]: r["rows"] for r in stats.groupBy("output").agg(F.sum("rows").alias("rows")).collect()}
    msgs = spark.read.parquet(f"{small_dir}/trip_messages.parquet").filter(F.col("topic") == "trips-labelled")
    from tripflow.streaming.jobs import live_document_stream

    docs = live_document_stream(msgs).distinct()
    assert per["index"] == docs.select("id").distinct().count() and per["topic"] == docs.count()


def test_batch_index_keeps_its_distance_field(spark, small_dir):
    import glob

    out = f"{tempfile.mkdtemp(prefix='tripflow-batch-index-')}/index"
    search_jobs.batch_trip_index(spark, small_dir, out=out)
    body = json.loads(spark.read.parquet(out).filter(F.col("body").contains("haversine")).first()["body"])
    assert "haversine_distance_km" in body and "haversine_distance(km)" not in body
    assert glob.glob(f"{out}/*.parquet")


def test_daily_totals_follow_resent_trips(spark):
    """A trip sent again with another date moves there; a run without new messages changes nothing."""
    from datetime import date, datetime

    from tripflow.operators.totals import update_totals
    from tripflow.schemas import MESSAGE_SCHEMA

    def log(*rows):  # made-up messages: offset, trip, pickup day, duration
        return spark.createDataFrame([
            (None, f"{trip},1,2016-03-{day} 10:00:00,2016-03-{day} 11:00:00,1,-73.9,40.7,-73.9,40.8,N,{seconds}".encode(),
             "trips-labelled", 0, offset, datetime(2016, 4, 1, 0, offset)) for offset, trip, day, seconds in rows], MESSAGE_SCHEMA)

    run = tempfile.mkdtemp(prefix="tripflow-totals-")
    first = [(0, "a", "01", 60), (1, "b", "01", 30), (2, "c", "02", ""), (3, "d", "04", 5)]
    update_totals(spark, log(*first), None, f"{run}/1")
    later = log(*first, (4, "b", "03", 40), (4, "b", "03", 40), (5, "d", "03", 5))
    got = {r.pickup_date: r[1:] for r in update_totals(spark, later, f"{run}/1", f"{run}/2").collect()}
    assert got == {date(2016, 3, 1): (1, 60, True), date(2016, 3, 2): (1, None, False), date(2016, 3, 3): (2, 45, True)}
    again = {r.pickup_date: r[1:] for r in update_totals(spark, later, f"{run}/2", f"{run}/3").collect()}
    assert again == {day: (*totals[:2], False) for day, totals in got.items()}
