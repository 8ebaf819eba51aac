"""Message topic writers.

``write_topic`` publishes to Kafka.  ``write_landed_topic`` writes the same key,
value and topic columns as Parquet partitioned by topic: the stand-in used where
no broker is reachable, and a durable copy of what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish ``key`` and ``value`` (string or binary) of a bounded frame to Kafka.

    With ``topic=None`` each row goes to the topic named in its ``topic`` column,
    so one write can fill several topics; a fixed ``topic`` would override the
    column.  Kafka delivery is at least once.
    """
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def write_landed_topic(df: DataFrame, path: str, topic: str | None = None, batch_id: int | None = None) -> None:
    """Write ``key``, ``value`` and ``topic`` as Parquet partitioned by topic.

    With a ``batch_id`` the rows go to their own ``batch_id=<n>`` folder, which a
    replay of that micro-batch overwrites; otherwise the folder is replaced.
    """
    out = df if topic is None else df.withColumn("topic", F.lit(topic))
    out = out.select("key", "value", "topic", *[c for c in out.columns if c not in ("key", "value", "topic")])
    target = path if batch_id is None else f"{path}/batch_id={batch_id}"
    out.write.mode("overwrite").partitionBy("topic").parquet(target)


def stream_to_topic(stream: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                    processing_time: str | None = None):
    """Start a streaming query that publishes ``key`` and ``value`` to Kafka."""
    writer = (
        stream.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def kafka_publisher(servers: str, topic: str | None = None):
    """A ``foreachBatch`` publisher sending ``key`` and ``value`` to Kafka (per-row ``topic`` when unset)."""

    def publish(df: DataFrame, batch_id: int) -> None:
        write_topic(df.select("key", "value", *(["topic"] if topic is None else [])), servers, topic)

    return publish


def landed_publisher(path: str, topic: str | None = None):
    """A ``foreachBatch`` publisher writing to a landed topic folder, one folder per micro-batch."""

    def publish(df: DataFrame, batch_id: int) -> None:
        write_landed_topic(df, path, topic=topic, batch_id=batch_id)

    return publish
