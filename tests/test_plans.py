"""Physical plan shape: no Python evaluation anywhere, no shuffle where none is needed, pushed-down scans."""

from __future__ import annotations

import pytest

from tripflow.operators import records
from tripflow.operators.enrich import live_documents
from tripflow.plans import messages, scores, search, trip_tables
from tripflow.schemas import LABELLED, PICKUP_ONLY, UNLABELLED
from tripflow.sources import read_landed_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [
    messages.weekday_hour_summary, trip_tables.enrich_both_ends, trip_tables.trip_rollup, search.sql_trip_functions,
    scores.encode_predictions, messages.parse_labelled_records, search.prefix_terms,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


SHUFFLE_FREE = [
    messages.decode_messages, messages.parse_labelled_records, messages.parse_unlabelled_records,
    messages.parse_pickup_fields, trip_tables.enrich_both_ends,
    trip_tables.haversine_distance, trip_tables.trip_features, scores.encode_calendar_records,
]


@pytest.mark.parametrize("job", SHUFFLE_FREE, ids=[j.__name__ for j in SHUFFLE_FREE])
def test_parsing_and_enrichment_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in _plan(job(spark, small_dir))


@pytest.mark.parametrize("layout", [LABELLED, UNLABELLED, PICKUP_ONLY], ids=lambda l: l.name)
def test_record_parsing_does_not_shuffle(spark, small_dir, layout):
    msgs = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", "trips-labelled")
    parsed = live_documents(records.parse_messages(msgs, LABELLED)) if layout is LABELLED else records.parse_messages(msgs, layout)
    assert "Exchange" not in _plan(parsed)


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(messages.parse_pickup_fields(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,trips-labelled)]" in plan


def test_profile_reads_only_needed_columns(spark, small_dir):
    plan = _plan(trip_tables.trip_profile(spark, small_dir))
    assert "ReadSchema: struct<id:string,pickup_datetime:timestamp>" in plan


READ_ONLY_JOBS = [
    trip_tables.trip_profile, trip_tables.null_profile, trip_tables.trip_sample, trip_tables.duplicate_trip_ids,
    trip_tables.trip_rollup, trip_tables.geo_density, trip_tables.od_cell_flows, trip_tables.cell_hour_speed,
    trip_tables.duration_percentiles_by_hour, trip_tables.vendor_hour_share, trip_tables.hot_cell_hourly,
    messages.weekday_hour_summary,
    messages.partition_offset_audit, messages.late_message_report, messages.late_share_by_terminal,
    messages.top_terminals, messages.resume_live_index, messages.distinct_trips_by_day, scores.evaluate_scores,
    scores.score_error_by_hour, scores.score_drift_by_week, scores.encode_predictions, search.prefix_terms,
    search.conform_to_mapping, search.upsert_index_documents,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_pairwise_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


MESSAGE_AGGREGATES = [
    messages.weekday_hour_summary, messages.partition_offset_audit, messages.late_message_report,
    messages.late_share_by_terminal, messages.top_terminals, messages.resume_live_index,
]


@pytest.mark.parametrize("job", MESSAGE_AGGREGATES, ids=[j.__name__ for j in MESSAGE_AGGREGATES])
def test_message_log_is_never_sorted_for_deduplication(spark, small_dir, job):
    assert "SortAggregate" not in _plan(job(spark, small_dir))
