"""Starting, running and reading back streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


class Trigger:
    """When micro-batches run: every ``processing_time`` or, with ``available_now``,
    over everything available at start and then stop."""

    def __init__(self, processing_time: str | None = None, available_now: bool = False):
        self.processing_time = processing_time
        self.available_now = available_now

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


AVAILABLE_NOW = Trigger(available_now=True)


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: Trigger = AVAILABLE_NOW, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``on_batch`` called for every micro-batch, checkpointed at ``checkpoint``.

    Use one checkpoint folder per query: two queries sharing one would corrupt
    each other's offsets.
    """
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
        trigger: Trigger = AVAILABLE_NOW, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start a query and, for an available-now trigger, wait until it has processed everything."""
    q = start(stream, on_batch, checkpoint, trigger, output_mode, name)
    if trigger.available_now:
        q.awaitTermination()
    return q


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function sending each micro-batch to several outputs.

    The batch is persisted once so the outputs do not each recompute it, and
    released afterwards.
    """
    from pyspark import StorageLevel

    def write_all(df: DataFrame, batch_id: int) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()

    return write_all


def batch_writer(path: str, columns: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<n>``, overwriting on replay."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.select(*columns) if columns else df
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything written by :func:`batch_writer`, with a ``batch_id`` column; empty when nothing was written."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(full).parquet(path)
