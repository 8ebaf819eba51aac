"""Readers: Parquet tables, CSV files, JDBC queries and message topics."""

from tripflow.sources.files import read_csv, read_table
from tripflow.sources.topics import read_landed_topic, read_topic, stream_files

__all__ = ["read_csv", "read_landed_topic", "read_table", "read_topic", "stream_files"]
