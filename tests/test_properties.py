"""Property: encoding trips as wire records and parsing them back returns the trips."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.operators.records import parse_records, to_messages
from tripflow.schemas import LABELLED, LABELLED_SCHEMA

# Field text without commas or line breaks; ids without outer spaces (parsing trims them).
text = st.text(alphabet=st.characters(blacklist_characters=",\r\n", blacklist_categories=("Cs",)), max_size=12)
ids = st.one_of(st.none(), text.map(lambda s: s.strip(" ")))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
doubles = st.one_of(st.none(), st.floats(allow_infinity=False, width=64))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(9999, 12, 30)).map(
        lambda t: t.replace(microsecond=0)
    ),
)
rows = st.tuples(ids, ints, times, times, ints, doubles, doubles, doubles, doubles, st.one_of(st.none(), text), ints)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, min_size=1, max_size=40))
def test_parse_inverts_encode(spark, batch):
    trips = spark.createDataFrame(batch, LABELLED_SCHEMA).withColumn("_k", F.monotonically_increasing_id())
    back = parse_records(to_messages(trips, keep=("_k",)), LABELLED, keep=("_k",))
    parsed = {r["_k"]: r for r in back.collect()}
    for r in trips.collect():
        b = parsed[r["_k"]]
        for c in LABELLED.names:
            got, want = b[c], r[c]
            if want is None and c in ("id", "store_and_fwd_flag"):
                assert got == ""  # NULL text travels as an empty field
            elif isinstance(want, float) and math.isnan(want):
                assert math.isnan(got)
            else:
                assert got == want, (c, got, want)
