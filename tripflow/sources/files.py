"""File readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.schemas import TIME_FORMAT


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True) -> DataFrame:
    """Read comma-separated trip files.

    With a schema the files are read in one pass with declared types.  Without one,
    types are inferred, which costs an extra pass over the data; prefer a schema.
    Values are taken as written: no white space is trimmed, an empty field is NULL,
    and times use ``yyyy-MM-dd HH:mm:ss``.
    """
    reader = spark.read.options(
        header=str(header).lower(),
        timestampFormat=TIME_FORMAT,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        mode="PERMISSIVE",
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)
