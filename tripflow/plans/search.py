"""Jobs that build, conform, merge and render search-index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.sql import register_functions
from tripflow.operators import enrich, search
from tripflow.plans.sql_snippets import sql_month_tr, sql_speed, sql_trip_km, sql_weekday, sql_weekday_tr, trips_wallclock
from tripflow.session import run_dir, use_utc
from tripflow.sinks import write_landed_index
from tripflow.sources import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def conform_to_mapping(spark: SparkSession, tables_dir: str, index_name: str = "trips-live") -> DataFrame:
    """Indexed documents cast to the field types the live index declares."""
    mapping = search.load_mapping(_table(spark, tables_dir, "index_mappings"), index_name)
    return search.conform_to_mapping(_table(spark, tables_dir, "indexed_trips"), mapping)


def _b(c: str) -> str:
    return f"TRY_CAST({c} AS BIGINT) AS {c}"


CONFORM_TO_MAPPING_SQL = f"""
SELECT id, {_b('vendor_id')}, pickup_datetime, dropoff_datetime, {_b('passenger_count')}, store_and_fwd_flag,
       {_b('trip_duration')}, {_b('pickup_year')}, {_b('pickup_month')}, {_b('pickup_dayofweek')}, {_b('pickup_hour')},
       pickupDayofWeek_TR, pickupMonth_TR, haversine_distance_km, TRY_CAST(trunc(travel_speed) AS BIGINT) AS travel_speed,
       pickup_location, dropoff_location, timezone('UTC', indexed_at) AS indexed_at
FROM indexed_trips
"""


def prefix_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-as-you-type prefixes of the weekday and month names of indexed trips."""
    return search.prefix_terms(_table(spark, tables_dir, "indexed_trips"), ["pickupDayofWeek_TR", "pickupMonth_TR"])


PREFIX_TERMS_SQL = r"""
WITH tok AS (SELECT id, unnest(regexp_extract_all(concat_ws(' ', pickupDayofWeek_TR, pickupMonth_TR), '[\p{L}\p{N}]+')) AS tk
             FROM indexed_trips),
low AS (SELECT id, lower(tk) AS tk FROM tok WHERE length(tk) >= 2),
pre AS (SELECT id, tk, unnest(range(2, least(20, length(tk)) + 1)) AS n FROM low)
SELECT DISTINCT id, translate(substring(tk, 1, n), 'ışçğöü', 'iscgou') AS term FROM pre
"""


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent terms of the trip index for whatever a user has typed so far."""
    columns = ["id", "store_and_fwd_flag", "pickupDayofWeek_TR", "pickupMonth_TR"]
    return search.search_suggestions(_table(spark, tables_dir, "indexed_trips"), columns)


SEARCH_SUGGESTIONS_SQL = r"""
WITH tok AS (SELECT id, unnest(regexp_extract_all(
                 concat_ws(' ', id, store_and_fwd_flag, pickupDayofWeek_TR, pickupMonth_TR), '[\p{L}\p{N}]+')) AS tk
             FROM indexed_trips),
t AS (SELECT translate(lower(tk), 'ışçğöü', 'iscgou') AS term, count(DISTINCT id) AS trips FROM tok WHERE length(tk) >= 2 GROUP BY 1),
pre AS (SELECT term, trips, unnest(range(2, least(20, length(term)) + 1)) AS n FROM t)
SELECT substring(term, 1, n) AS prefix,
       CAST(row_number() OVER (PARTITION BY substring(term, 1, n) ORDER BY trips DESC, term) AS INTEGER) AS rank, term, trips
FROM pre QUALIFY rank <= 10
"""


def index_document_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON body of each live index document, keyed by trip id, as sent to the index."""
    mapping = search.load_mapping(_table(spark, tables_dir, "index_mappings"), "trips-live")
    docs = search.conform_to_mapping(_table(spark, tables_dir, "indexed_trips"), mapping)
    return search.document_bodies(docs)


def batch_trip_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Batch search documents built from labelled trips, conformed to the batch mapping and indexed."""
    mapping = search.load_mapping(_table(spark, tables_dir, "index_mappings"), "trips-batch")
    docs = search.conform_to_mapping(enrich.batch_documents(_table(spark, tables_dir, "trips")), mapping)
    out = out or f"{run_dir(spark, 'batch_trip_index')}/index"
    # The batch mapping declares the distance as haversine_distance_km, so it keeps that name.
    write_landed_index(docs, out, mode="append", distance_field=None)
    return docs


BATCH_TRIP_INDEX_SQL = f"""
SELECT id, vendor_id, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       store_and_fwd_flag, trip_duration, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, {sql_weekday('pickup_datetime')} AS pickup_dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       {sql_weekday_tr('(dayofweek(pickup_datetime) + 1)')} AS pickupDayofWeek_TR,
       {sql_month_tr('month(pickup_datetime)')} AS pickupMonth_TR,
       {sql_trip_km()} AS haversine_distance_km, {sql_speed(sql_trip_km(), 'trip_duration')} AS travel_speed
FROM ({trips_wallclock()})
"""


def upsert_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live index after merging freshly built documents of every labelled trip.

    Fresh documents are stamped with the run time, so they replace the indexed
    version of their trip; among several fresh rows of one trip the greatest row
    wins, which makes the merge repeatable.  Trips found only in the index keep
    their latest indexed document.
    """
    existing = _table(spark, tables_dir, "indexed_trips")
    fresh = enrich.live_documents(_table(spark, tables_dir, "trips")).filter(F.col("id").isNotNull())
    fresh = fresh.withColumn("indexed_at", F.current_timestamp())
    return search.merge_documents(existing, fresh, ["indexed_at"], ["indexed_at"], existing.columns)


def sql_trip_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and Turkish names computed through the registered SQL functions."""
    trips = _table(spark, tables_dir, "trips")
    register_functions(spark)
    view = "trips_for_sql_functions"
    trips.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT id,
               haversine_distance(pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS km,
               switch_tr(dayofweek(pickup_datetime)) AS day_name,
               switch_month(month(pickup_datetime)) AS month_name
        FROM {view}
        """
    )


SQL_TRIP_FUNCTIONS_SQL = f"""
SELECT id, {sql_trip_km()} AS km, {sql_weekday_tr('(dayofweek(pickup_datetime) + 1)')} AS day_name,
       {sql_month_tr('month(pickup_datetime)')} AS month_name
FROM ({trips_wallclock()})
"""
