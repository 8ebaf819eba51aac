"""Trip schemas, wire-record layouts and topic names."""

from __future__ import annotations

from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Topic names of the message log and of the routed predictions.
LABELLED_TOPIC = "trips-labelled"
UNLABELLED_TOPIC = "trips-unlabelled"
LONG_TRIP_TOPIC = "taxi-trip-dur-gt700"
SHORT_TRIP_TOPIC = "taxi-trip-dur-lt700"
ROUTING_THRESHOLD_S = 700.0

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)

UNLABELLED_SCHEMA = T.StructType(
    [f for f in LABELLED_SCHEMA.fields if f.name not in ("dropoff_datetime", "trip_duration")]
)


class Layout:
    """Positional layout of a comma-separated trip record.

    ``fields`` lists (position, name, type) for every field that is read; fields
    at other positions are never looked at.
    """

    def __init__(self, name: str, width: int, fields: list[tuple[int, str, T.DataType]]):
        self.name = name
        self.width = width
        self.fields = fields

    @property
    def names(self) -> list[str]:
        return [n for _, n, _ in self.fields]


LABELLED = Layout(
    "labelled", 11, [(i, f.name, f.dataType) for i, f in enumerate(LABELLED_SCHEMA.fields)]
)

# The scoring layout: the ninth field (the flag) and anything after it is not read.
UNLABELLED = Layout(
    "unlabelled",
    9,
    [(i, f.name, f.dataType) for i, f in enumerate(UNLABELLED_SCHEMA.fields) if f.name != "store_and_fwd_flag"],
)

PICKUP_ONLY = Layout(
    "pickup_only",
    11,
    [(0, "id", T.StringType()), (1, "vendor_id", T.IntegerType()), (2, "pickup_datetime", T.TimestampType())],
)

# The six model features, in vector order.
FEATURES = [
    "vendor_id",
    "passenger_count",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "haversine_distance_km",
]

# Columns of a live search document, in index order.
LIVE_DOCUMENT_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "store_and_fwd_flag",
    "trip_duration",
    "pickup_year",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "pickupDayofWeek_TR",
    "pickupMonth_TR",
    "haversine_distance_km",
    "travel_speed",
    "pickup_location",
    "dropoff_location",
]

# Columns of a batch search document: raw coordinates kept, timestamps dropped.
BATCH_DOCUMENT_COLUMNS = [
    "id",
    "vendor_id",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
    "pickup_year",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "pickupDayofWeek_TR",
    "pickupMonth_TR",
    "haversine_distance_km",
    "travel_speed",
]

# The distance field is spelled this way inside the search indexes.
INDEX_DISTANCE_FIELD = "haversine_distance(km)"

# Index field type -> Spark type, used when conforming documents to a mapping.
INDEX_FIELD_TYPES = {
    "text": "string",
    "keyword": "string",
    "integer": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "geo_point": "array<double>",
}
