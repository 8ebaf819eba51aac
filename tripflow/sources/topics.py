"""Message topic readers.

``read_topic`` subscribes to a Kafka topic.  ``read_landed_topic`` reads the same
six message columns from a landed copy of a topic log (Parquet files), as a batch
table or as a stream; it is what the jobs use where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.schemas import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    stream: bool = True,
) -> DataFrame:
    """Subscribe to one Kafka topic; rows carry key, value, topic, partition, offset, timestamp.

    A new stream starts at the latest offsets unless ``starting_offsets`` says
    otherwise (a restarted query always resumes from its checkpoint); a batch
    read starts at the earliest.  ``starting_offsets`` may be the JSON built by
    :func:`tripflow.operators.messages.starting_offsets`.
    """
    if starting_offsets is None:
        starting_offsets = "latest" if stream else "earliest"
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders; a single landed file is read as its folder filtered to that name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files; new files are picked up as micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _stream_location(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def read_landed_topic(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed message log (Parquet with the six message columns).

    ``topic`` keeps one topic; the filter reaches the Parquet scan.  With
    ``stream=True`` new files are picked up as micro-batches.
    """
    if stream:
        df = stream_files(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
    else:
        df = spark.read.parquet(path)
    df = df.select(*MESSAGE_SCHEMA.fieldNames())
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df
