"""File writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.schemas import TIME_FORMAT


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write comma-separated files, replacing the folder by default.

    Times use ``yyyy-MM-dd HH:mm:ss``, NULL is an empty field and values keep their
    leading and trailing blanks, so reading the folder back with the same schema
    gives the same rows.
    """
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("timestampFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
