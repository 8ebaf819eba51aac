"""Column functions and record parsing on small rows built here, including malformed ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripflow.functions import (
    geo_point,
    haversine_km,
    month_name_tr,
    normalize_id,
    parse_decimal,
    parse_integer,
    parse_time,
    travel_speed,
    weekday_name_tr,
)
from tripflow.functions.sql import register_functions
from tripflow.operators.enrich import with_calendar
from tripflow.operators.records import (
    encode_calendar,
    encode_prediction,
    parse_records,
    to_messages,
)
from tripflow.operators.scores import route
from tripflow.schemas import LABELLED, LABELLED_SCHEMA, UNLABELLED

DISTANCES = [
    ((-73.98, 40.75, -73.98, 40.75), 0.0),
    ((-73.98, 40.75, -73.98, 40.76), 1.111949),
    ((-73.98, 40.75, -73.78, 40.64), 20.830619),
    ((0.0, 0.0, 1.0, 0.0), 111.194927),
    ((179.5, 0.0, -179.5, 0.0), 111.194927),
    ((0.0, 0.0, 180.0, 0.0), 20015.086796),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_haversine_known_distances(spark):
    rows = [(*pts, km) for pts, km in DISTANCES]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, km double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("h"),
                    haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("r"), "km").collect()
    for r in got:
        assert math.isclose(r["h"], r["km"], rel_tol=1e-6, abs_tol=1e-5)
        assert r["h"] == r["r"]


def test_haversine_null_and_nan(spark):
    df = spark.createDataFrame([(None, 40.0, -73.0, 40.0), (float("nan"), 40.0, -73.0, 40.0)], "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("h")).collect()
    assert got[0]["h"] is None
    assert math.isnan(got[1]["h"])


def test_turkish_names(spark):
    df = spark.createDataFrame([(i,) for i in [None, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 12, 13]], "i int")
    got = df.select("i", weekday_name_tr(F.col("i")).alias("d"), month_name_tr(F.col("i")).alias("m")).collect()
    days = {r["i"]: r["d"] for r in got}
    months = {r["i"]: r["m"] for r in got}
    assert [days[i] for i in range(1, 8)] == ["Pazar", "Pazartesi", "Salı", "Çarşamba", "Perşembe", "Cuma", "Cumartesi"]
    assert months[1] == "Ocak" and months[2] == "Subat" and months[12] == "Aralik"
    for i in [None, -1, 0, 8]:
        assert days[i] is None
    for i in [None, -1, 0, 13]:
        assert months[i] is None


def test_normalize_id(spark):
    df = spark.createDataFrame([("id0000001",), ("id12d3i",), ("ID1",), (None,), (" id7 ",)], "s string")
    got = [r[0] for r in df.select(normalize_id(F.col("s"))).collect()]
    assert got == ["0000001", "123", "ID1", None, " 7 "]


def test_text_parsers(spark, ansi):
    texts = ["1.0", "x", " 7\r", "-2.7", "NaN", "nan", "", None, "1e3", "99999999999", "Infinity", "1.5d"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_integer(F.col("s")).alias("i"), parse_decimal(F.col("s")).alias("d")).collect()
    ints = {r["s"]: r["i"] for r in got}
    dbls = {r["s"]: r["d"] for r in got}
    assert ints["1.0"] == 1 and ints[" 7\r"] == 7 and ints["-2.7"] == -2 and ints["1e3"] == 1000
    for t in ["x", "NaN", "", None, "99999999999", "Infinity", "1.5d"]:
        assert ints[t] is None
    assert math.isnan(dbls["NaN"]) and math.isnan(dbls["nan"])
    assert dbls[""] is None and dbls["x"] is None and dbls["Infinity"] is None and dbls["1.5d"] is None


@pytest.fixture(params=["CORRECTED", "LEGACY"])
def parser_policy(spark, request):
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", request.param)
    yield request.param
    spark.conf.set("spark.sql.legacy.timeParserPolicy", before)


def test_time_parser(spark, ansi, parser_policy):
    texts = ["2016-03-14 17:05:00", "2016-02-30 07:24:55", "2016-3-4 7:24:55", "2016-01-01 00:00:00.5",
             " 2016-01-01 00:00:00", "2016-01-01 24:00:00", "2016-03-13 02:30:00", "pickup_datetime", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_time(F.col("s")).alias("t")).collect()}
    assert got["2016-03-14 17:05:00"] is not None
    for t in texts[1:6] + ["pickup_datetime", None]:
        assert got[t] is None
    dst = df.filter(F.col("s") == "2016-03-13 02:30:00").select(parse_time(F.col("s")).alias("pickup_datetime"))
    row = with_calendar(dst).first()
    assert row["pickup_hour"] == 2 and row["pickup_dayofweek"] == 1


# Message values made up for the test, covering header, short, long, quoted, padded and blank records.
RECORDS = [
    "id0000001,2,2016-03-14 17:05:00,2016-03-14 17:13:20,1,-73.98,40.75,-73.98,40.76,N,500",
    "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,"
    "dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration",
    "",
    None,
    "id9,1,2016-03-14 17:05:00",
    "id8,1,2016-03-14 17:05:00,2016-03-14 17:13:20,1,-73.98,40.75,-73.98,40.76,N,500,extra,fields",
    "  id7 \t,1,2016-03-14 17:05:00,2016-03-14 17:13:20,1.0,-73.98,40.75,-73.98,40.76,N,500\r",
    'id6,1,2016-03-14 17:05:00,2016-03-14 17:13:20,x,NaN,,-73.98,40.76,"N,Y",500',
]


def _parsed(spark, layout=LABELLED):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(RECORDS)], "offset long, value string")
    return {r["offset"]: r for r in parse_records(df, layout, keep=("offset",)).collect()}


def test_parse_labelled_records(spark, ansi):
    p = _parsed(spark)
    assert p[0]["id"] == "id0000001" and p[0]["trip_duration"] == 500 and p[0]["pickup_latitude"] == 40.75
    assert p[1]["id"] == "id" and p[1]["vendor_id"] is None and p[1]["pickup_datetime"] is None
    assert p[2]["id"] == "" and p[2]["vendor_id"] is None
    assert all(p[3][c] is None for c in LABELLED.names)
    assert p[4]["pickup_datetime"] is not None and p[4]["dropoff_datetime"] is None and p[4]["trip_duration"] is None
    assert p[5]["trip_duration"] == 500
    assert p[6]["id"] == "id7 \t" and p[6]["passenger_count"] == 1 and p[6]["trip_duration"] == 500
    assert p[7]["passenger_count"] is None and math.isnan(p[7]["pickup_longitude"]) and p[7]["pickup_latitude"] is None
    assert p[7]["store_and_fwd_flag"] == '"N' and p[7]["trip_duration"] is None


def test_parse_unlabelled_reads_first_eight_fields(spark):
    df = spark.createDataFrame([("id1,2,2016-03-14 17:05:00,3,-73.98,40.75,-73.97,40.76,N,extra",)], "value string")
    r = parse_records(df, UNLABELLED, keep=()).first()
    assert r.asDict() == {
        "id": "id1", "vendor_id": 2, "pickup_datetime": r["pickup_datetime"], "passenger_count": 3,
        "pickup_longitude": -73.98, "pickup_latitude": 40.75, "dropoff_longitude": -73.97, "dropoff_latitude": 40.76,
    }


def test_records_round_trip(spark):
    """Encoding trips as records and parsing them back gives the same rows (ids lose outer spaces)."""
    import datetime as dt

    t = dt.datetime(2016, 3, 14, 17, 5)
    # Trip rows made up for the test, including an all-NULL row and odd values.
    rows = [
        ("id1", 2, t, t, 1, -73.98, 40.75, -73.98, 40.76, "N", 500),
        (None, None, None, None, None, None, None, None, None, None, None),
        ("id2", 1, t, None, 0, float("nan"), 0.0, 1e-5, -0.5, " n", -3),
    ]
    trips = spark.createDataFrame(rows, LABELLED_SCHEMA)
    back = parse_records(to_messages(trips), LABELLED, keep=())
    got = sorted(back.collect(), key=lambda r: str(r["vendor_id"]))
    want = sorted(trips.collect(), key=lambda r: str(r["vendor_id"]))
    for g, w in zip(got, want):
        for c in LABELLED.names:
            a, b = g[c], w[c]
            if c in ("id", "store_and_fwd_flag") and b is None:
                assert a == ""  # a NULL text field travels as an empty field
            elif isinstance(b, float) and math.isnan(b):
                assert math.isnan(a)
            else:
                assert a == b, (c, a, b)
    assert all(len(r["value"].split(",")) == 11 for r in to_messages(trips).collect())


def test_speed_and_encodings(spark):
    import datetime as dt

    # A sample trip made up for the test: 1.1119493 km in 500 s, predicted 512.5 s.
    df = spark.createDataFrame(
        [(dt.datetime(2016, 3, 14, 17, 5), 1.1119493, 500, 512.5, 2)],
        "pickup_datetime timestamp, km float, secs int, prediction double, vendor_id int",
    )
    df = with_calendar(df).withColumn("haversine_distance_km", F.col("km"))
    r = df.select(
        travel_speed(F.col("km"), F.col("secs")).alias("speed"),
        travel_speed(F.col("km"), F.lit(0)).alias("zero"),
        encode_calendar(df).alias("cal"),
        encode_calendar(df, packed=True).alias("packed"),
        encode_prediction(df).alias("pred"),
    ).first()
    assert math.isclose(r["speed"], 2.2239, rel_tol=1e-4)
    assert r["zero"] is None
    assert r["cal"] == "2016-03-14 17:05:00,2016,3,2,17"
    assert r["packed"] == "2016-03-14 17:05:00,20163,217"
    assert r["pred"] == "3,2,17,2,1.1119493,512.5"


def test_geo_point_keeps_missing_coordinates(spark):
    df = spark.createDataFrame([(None, float("nan"))], "lon double, lat double")
    p = df.select(geo_point(F.col("lon"), F.col("lat")).alias("p")).first()["p"]
    assert p[0] is None and math.isnan(p[1])


def test_route_thresholds(spark):
    vals = [699.9, 700.0, 700.1, -5.0, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, prediction double")
    short = {r["i"]: r["topic"] for r in route(df).collect()}
    assert short == {0: "taxi-trip-dur-lt700", 1: "taxi-trip-dur-lt700", 2: "taxi-trip-dur-gt700", 3: "taxi-trip-dur-lt700"}
    dropped = {r["i"]: r["topic"] for r in route(df, ties="drop").collect()}
    assert 1 not in dropped and len(dropped) == 3


def test_sql_functions_equal_column_functions(spark):
    register_functions(spark)
    rows = [(*pts,) for pts, _ in DISTANCES] + [(None, 1.0, 2.0, 3.0)]
    spark.createDataFrame(rows, "a double, b double, c double, d double").createOrReplaceTempView("pts_for_test")
    got = spark.sql("SELECT haversine_distance(a, b, c, d) AS s, a, b, c, d FROM pts_for_test")
    for r in got.select("s", haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("k")).collect():
        assert r["s"] == r["k"]
    names = spark.sql("SELECT switch_tr(3) AS a, switch_day_func(3) AS b, switch_month(2) AS c, switch_tr(0) AS d").first()
    assert (names["a"], names["b"], names["c"], names["d"]) == ("Salı", "Salı", "Subat", None)


def test_filter_threshold_and_project(spark):
    from tripflow.operators.records import project
    from tripflow.operators.scores import filter_threshold

    df = spark.createDataFrame([(1, 800.0), (2, 700.0), (3, None), (4, float("nan")), (5, 10.0)], "i int, p double")
    assert [r["i"] for r in filter_threshold(df, "p", ">", 700).collect()] == [1]
    assert [r["i"] for r in filter_threshold(df, "p", "<", 700).collect()] == [5]
    out = project(df, keep=["i", "p"], drop=["p"], rename={"i": "label"})
    assert out.columns == ["label"]


def test_starting_offsets_resume_after_committed(spark):
    import json

    from tripflow.operators.messages import starting_offsets

    # Committed offsets made up for the test.
    cps = spark.createDataFrame(
        [("live_index", "trips-labelled", 0, 584), ("live_index", "trips-labelled", 2, 10), ("live_eta", "trips-unlabelled", 0, 7)],
        "query_name string, topic string, partition int, committed_offset long",
    )
    got = json.loads(starting_offsets(cps, "live_index", partitions=[0, 1, 2]))
    assert got == {"trips-labelled": {"0": 585, "1": -2, "2": 11}}


def test_subset_and_document_times(spark):
    import datetime as dt

    from tripflow.operators.enrich import live_documents
    from tripflow.operators.profile import subset

    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "x int")
    assert [r["x"] for r in subset(df, 3, ["x"]).collect()] == [1, 2, 3]
    assert subset(df, 2).count() == 2
    t = dt.datetime(2016, 3, 14, 17, 5)
    # One trip made up for the test.
    trips = spark.createDataFrame([("id1", 1, t, t, 1, -73.98, 40.75, -73.98, 40.76, "N", 500)], LABELLED_SCHEMA)
    assert live_documents(trips).first()["pickup_datetime"] == dt.date(2016, 3, 14)
    assert live_documents(trips, keep_time=True).first()["pickup_datetime"] == t


def test_profile_aggregates_and_cast_fields(spark):
    import datetime as dt

    from tripflow.operators.profile import distinct_count, row_count, time_range
    from tripflow.operators.records import cast_fields

    # Ids and times made up for the test, with a repeat and NULLs.
    df = spark.createDataFrame(
        [("a", dt.datetime(2016, 1, 2)), ("a", None), (None, dt.datetime(2016, 1, 1)), ("b", None)],
        "id string, t timestamp",
    )
    lo, hi = time_range("t")
    r = df.agg(row_count().alias("n"), distinct_count("id").alias("d"), lo.alias("lo"), hi.alias("hi")).first()
    assert (r["n"], r["d"], r["lo"], r["hi"]) == (4, 3, dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 2))
    text = spark.createDataFrame([(" id1 ", "1.0", "x", "2016-03-13 02:30:00", "keep")],
                                 "id string, vendor_id string, passenger_count string, pickup_datetime string, other string")
    got = cast_fields(text, LABELLED_SCHEMA).first()
    assert got["id"] == "id1" and got["vendor_id"] == 1 and got["passenger_count"] is None
    assert got["pickup_datetime"] == dt.datetime(2016, 3, 13, 2, 30) and got["other"] == "keep"


def test_fan_out_and_console(spark, capsys, small_dir):
    import tempfile

    from tripflow.sinks.console import stream_to_console
    from tripflow.sources import read_landed_topic
    from tripflow.streaming.runner import AVAILABLE_NOW, fan_out, run

    seen = []
    writer = fan_out(lambda df, b: seen.append(("a", df.count())), lambda df, b: seen.append(("b", df.count())))
    stream = read_landed_topic(spark, f"{small_dir}/trip_messages.parquet", "trips-labelled", stream=True)
    run(stream.select("partition", "offset"), writer, tempfile.mkdtemp(prefix="tripflow-fan-"), AVAILABLE_NOW)
    assert len(seen) == 2 and seen[0][1] == seen[1][1] > 0
    q = stream_to_console(stream.select("offset"), tempfile.mkdtemp(prefix="tripflow-console-"), rows=3)
    q.processAllAvailable()
    q.stop()
    assert "micro-batch" in capsys.readouterr().out
