"""Building blocks of the equivalent SQL (DuckDB dialect) that the tests compare jobs with.

The tables are registered as views under their own names.  Trip times are stored
as UTC instants; ``timezone('UTC', …)`` turns them into the wall-clock times the
jobs compute with.
"""

from __future__ import annotations

WS_STRIP = "trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def sql_double(x: str) -> str:
    s = WS_STRIP.format(x=x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN lower({s}) = 'nan' THEN 'NaN'::DOUBLE END)"
    )


def sql_int(x: str) -> str:
    s = WS_STRIP.format(x=x)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER) END)"


def sql_time(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{TIME_RE}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"


def sql_haversine(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    hdlat = f"((radians({lat2}) - radians({lat1})) / 2)"
    hdlon = f"((radians({lon2}) - radians({lon1})) / 2)"
    a = f"(sin({hdlat}) * sin({hdlat}) + cos(radians({lat1})) * cos(radians({lat2})) * sin({hdlon}) * sin({hdlon}))"
    clamped = f"(CASE WHEN NOT isnan({a}) AND {a} > 1 THEN 1.0::DOUBLE ELSE {a} END)"
    return f"CAST(12742.0::DOUBLE * asin(sqrt({clamped})) AS FLOAT)"


def sql_trip_km(prefix: str = "") -> str:
    p = prefix
    return sql_haversine(f"{p}pickup_longitude", f"{p}pickup_latitude", f"{p}dropoff_longitude", f"{p}dropoff_latitude")


def sql_speed(km: str, seconds: str) -> str:
    return f"(1000.0::DOUBLE * CAST({km} AS DOUBLE) / CAST(NULLIF({seconds}, 0) AS DOUBLE))"


def sql_nan_null(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


def sql_weekday(ts: str) -> str:
    return f"CAST(dayofweek({ts}) + 1 AS INTEGER)"


WEEKDAYS_TR = "['Pazar', 'Pazartesi', 'Salı', 'Çarşamba', 'Perşembe', 'Cuma', 'Cumartesi']"
MONTHS_TR = "['Ocak', 'Subat', 'Mart', 'Nisan', 'Mayis', 'Haziran', 'Temmuz', 'Agustos', 'Eylul', 'Ekim', 'Kasim', 'Aralik']"


def sql_weekday_tr(i: str) -> str:
    return f"(CASE WHEN {i} BETWEEN 1 AND 7 THEN ({WEEKDAYS_TR})[{i}] END)"


def sql_month_tr(i: str) -> str:
    return f"(CASE WHEN {i} BETWEEN 1 AND 12 THEN ({MONTHS_TR})[{i}] END)"


def labelled_fields(tokens: str = "t") -> str:
    """Select list of the labelled trip fields parsed from a token list."""
    return ", ".join(
        [
            f"trim({tokens}[1], ' ') AS id",
            f"{sql_int(f'{tokens}[2]')} AS vendor_id",
            f"{sql_time(f'{tokens}[3]')} AS pickup_datetime",
            f"{sql_time(f'{tokens}[4]')} AS dropoff_datetime",
            f"{sql_int(f'{tokens}[5]')} AS passenger_count",
            f"{sql_double(f'{tokens}[6]')} AS pickup_longitude",
            f"{sql_double(f'{tokens}[7]')} AS pickup_latitude",
            f"{sql_double(f'{tokens}[8]')} AS dropoff_longitude",
            f"{sql_double(f'{tokens}[9]')} AS dropoff_latitude",
            f"{tokens}[10] AS store_and_fwd_flag",
            f"{sql_int(f'{tokens}[11]')} AS trip_duration",
        ]
    )


def unlabelled_fields(tokens: str = "t") -> str:
    return ", ".join(
        [
            f"trim({tokens}[1], ' ') AS id",
            f"{sql_int(f'{tokens}[2]')} AS vendor_id",
            f"{sql_time(f'{tokens}[3]')} AS pickup_datetime",
            f"{sql_int(f'{tokens}[4]')} AS passenger_count",
            f"{sql_double(f'{tokens}[5]')} AS pickup_longitude",
            f"{sql_double(f'{tokens}[6]')} AS pickup_latitude",
            f"{sql_double(f'{tokens}[7]')} AS dropoff_longitude",
            f"{sql_double(f'{tokens}[8]')} AS dropoff_latitude",
        ]
    )


def topic_messages(topic: str, distinct: bool) -> str:
    """Messages of one topic with their value decoded and split into tokens."""
    d = "DISTINCT " if distinct else ""
    return (
        f"SELECT {d}key, value, topic, partition, \"offset\", timezone('UTC', \"timestamp\") AS \"timestamp\" "
        f"FROM trip_messages WHERE topic = '{topic}'"
    )


def parsed_labelled(distinct: bool = True) -> str:
    """Labelled messages parsed into trip fields, with partition, offset and timestamp."""
    return (
        f"SELECT partition, \"offset\", \"timestamp\", {labelled_fields('t')} FROM "
        f"(SELECT *, string_split(decode(value), ',') AS t FROM ({topic_messages('trips-labelled', distinct)}))"
    )


def parsed_unlabelled(distinct: bool = True) -> str:
    return (
        f"SELECT partition, \"offset\", \"timestamp\", {unlabelled_fields('t')} FROM "
        f"(SELECT *, string_split(decode(value), ',') AS t FROM ({topic_messages('trips-unlabelled', distinct)}))"
    )


def trips_wallclock(table: str = "trips") -> str:
    """The trip table with its times as wall-clock TIMESTAMPs."""
    if table == "trips":
        return (
            "SELECT id, vendor_id, timezone('UTC', pickup_datetime) AS pickup_datetime, "
            "timezone('UTC', dropoff_datetime) AS dropoff_datetime, passenger_count, pickup_longitude, "
            "pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration FROM trips"
        )
    return (
        "SELECT id, vendor_id, timezone('UTC', pickup_datetime) AS pickup_datetime, passenger_count, "
        "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag "
        "FROM unlabelled_trips"
    )
