"""Writers: files, relational tables, message topics and search indexes.

Every writer that can be retried is idempotent: batch outputs overwrite their own
folder, and streaming outputs write one folder per micro-batch id, so replaying a
micro-batch after a failure replaces its output instead of adding to it.
"""

from tripflow.sinks.console import stream_to_console
from tripflow.sinks.files import write_csv, write_parquet
from tripflow.sinks.topics import kafka_publisher, landed_publisher, stream_to_topic, write_landed_topic, write_topic

__all__ = [
    "kafka_publisher",
    "landed_publisher",
    "stream_to_console",
    "stream_to_topic",
    "write_csv",
    "write_landed_topic",
    "write_parquet",
    "write_topic",
]
