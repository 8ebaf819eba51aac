"""Wire records: decode messages, parse comma-separated trip records, encode records.

A trip record is one line of comma-separated fields with no quoting.  Parsing
splits the line once and reads each field by position, so a short record leaves
the missing fields NULL, extra fields are ignored and quotes are plain characters.
Every conversion yields NULL rather than an error on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import (
    calendar_parts,
    haversine_km,
    parse_decimal,
    parse_integer,
    parse_time,
    trim_spaces,
)
from tripflow.schemas import LABELLED, LABELLED_SCHEMA, TIME_FORMAT, Layout

ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def decode_messages(df: DataFrame) -> DataFrame:
    """Binary key and value to UTF-8 text; topic, partition, offset and timestamp kept."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        *ENVELOPE,
    )


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per message position: a message delivered twice is counted once.

    Copies of one (topic, partition, offset) are identical rows, so after the
    caller has projected the columns it needs (positions and values derived from
    the message), a whole-row ``distinct`` keeps exactly one copy per position.
    It runs as a hash aggregate keyed on those columns that combines copies
    map-side, never as a sort of the raw log; project before calling it so only
    small columns cross the shuffle.
    """
    return df.distinct()


def _field(tokens: Column, position: int) -> Column:
    return F.get(tokens, position)


def _typed(text: Column, name: str, dtype: T.DataType) -> Column:
    if name == "id":
        return trim_spaces(text)
    if isinstance(dtype, T.IntegerType):
        return parse_integer(text)
    if isinstance(dtype, T.DoubleType):
        return parse_decimal(text)
    if isinstance(dtype, T.TimestampType):
        return parse_time(text)
    return text


def cast_fields(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns to the types of ``schema`` with the never-failing parsers.

    Integers and doubles that do not read as decimal numbers, and times not in
    the strict format, become NULL; ``id`` loses its outer spaces; other text is
    kept as it is.  Columns not in ``schema`` pass through.
    """
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            _typed(F.col(c).cast("string"), c, types[c]).alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )


def parse_fields(value: Column, layout: Layout) -> list[Column]:
    """Typed columns for the fields of ``layout`` read from a text record column."""
    tokens = F.split(value, ",", -1)
    return [_typed(_field(tokens, pos), name, dtype).alias(name) for pos, name, dtype in layout.fields]


def parse_records(df: DataFrame, layout: Layout = LABELLED, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse the text ``value`` column into typed trip columns by position.

    ``keep`` names columns carried through in front of the trip fields.  The record
    is split once; a NULL value gives all-NULL fields and an empty one gives id ''.
    """
    return df.select(*keep, *parse_fields(F.col("value"), layout))


def parse_messages(df: DataFrame, layout: Layout = LABELLED, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode raw binary messages and parse their values in one projection."""
    decoded = df.withColumn("value", F.col("value").cast("string"))
    if "key" in keep:
        decoded = decoded.withColumn("key", F.col("key").cast("string"))
    return parse_records(decoded, layout, keep)


def format_time(ts: Column) -> Column:
    return F.date_format(ts, TIME_FORMAT)


def encode_calendar(df: DataFrame, packed: bool = False, ts: str = "pickup_datetime") -> Column:
    """Comma-separated calendar record of a pickup time.

    Fields: the time as ``yyyy-MM-dd HH:mm:ss``, then year, month, weekday (Sunday = 1)
    and hour.  ``packed=True`` gives the historical layout that lacks the commas
    between year and month and between weekday and hour ('…,20163,217').  A NULL
    time gives a NULL record.
    """
    parts = calendar_parts(F.col(ts), "p")
    t = format_time(F.col(ts))
    y, m, d, h = (parts[f"p_{k}"].cast("string") for k in ("year", "month", "dayofweek", "hour"))
    if packed:
        return F.concat(t, F.lit(","), y, m, F.lit(","), d, h)
    return F.concat(t, F.lit(","), y, F.lit(","), m, F.lit(","), d, F.lit(","), h)


def _text(c: Column) -> Column:
    # NULL becomes an empty field, so the record keeps its width.
    return F.coalesce(c.cast("string"), F.lit(""))


def join_fields(cols: list[Column]) -> Column:
    """Join columns with commas, writing NULL as an empty field."""
    return F.concat_ws(",", *[_text(c) for c in cols])


def encode_prediction(df: DataFrame, prediction: str = "prediction") -> Column:
    """Prediction record: month, weekday, hour, vendor, distance (float text) and prediction."""
    return join_fields(
        [
            F.col("pickup_month"),
            F.col("pickup_dayofweek"),
            F.col("pickup_hour"),
            F.col("vendor_id"),
            F.col("haversine_distance_km").cast("float"),
            F.col(prediction),
        ]
    )


def to_messages(df: DataFrame, schema: T.StructType = LABELLED_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trip rows to wire records: key = id, value = the fields in layout order.

    The inverse of :func:`parse_records`: times are written as
    ``yyyy-MM-dd HH:mm:ss`` and NULL as an empty field, so every value has exactly
    as many fields as the layout.  No header record is ever produced.  ``keep``
    names columns carried through in front of key and value.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(format_time(c) if isinstance(f.dataType, T.TimestampType) else c)
    return df.select(*keep, F.col("id").alias("key"), join_fields(cols).alias("value"))


def enrich_distance(df: DataFrame) -> DataFrame:
    """Add ``haversine_distance_km`` from the four coordinate columns."""
    return df.withColumn(
        "haversine_distance_km",
        haversine_km(
            F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude")
        ),
    )


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns in one projection (e.g. trip_duration -> label, vectors out before export)."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out
