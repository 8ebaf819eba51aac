"""Console output of streams."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stream_to_console(stream: DataFrame, checkpoint: str, rows: int = 20, truncate: bool = False,
                      processing_time: str = "2 seconds"):
    """Print up to ``rows`` rows of every micro-batch.

    Unlike the built-in console sink, which collects each whole micro-batch on the
    driver, only the printed rows leave the executors.
    """
    from tripflow.streaming.runner import Trigger, start

    def show(df: DataFrame, batch_id: int) -> None:
        print(f"-- micro-batch {batch_id}")
        df.show(rows, truncate=truncate)

    return start(stream, show, checkpoint, Trigger(processing_time=processing_time))
