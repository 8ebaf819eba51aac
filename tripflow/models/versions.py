"""Versions of the duration model that take over from each other while trips are being scored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.models import duration
from tripflow.streaming.deltas import DeltaTable


class ModelVersions:
    """The published versions of a model in ``path``, each with the time from which on it scores messages.

    :meth:`score` looks for new versions at every call and loads each of them once, so a running
    stream takes over a model as soon as it is published.  Publish a version before the time it takes over:
    then a message gets the same version however often it is scored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.loaded = spark, path.rstrip("/"), {}
        self.published = DeltaTable(spark, f"{self.path}/published", "version int, from_micros long, model string", DataFrame.distinct)

    def publish(self, version: int, takes_over: datetime, model) -> None:
        """Save a model and make it known; ``takes_over`` is in UTC."""
        saved = duration.save_model(model, f"{self.path}/version-{version}")
        row = self.spark.createDataFrame([(version, takes_over.isoformat(" "), saved)], "version int, takes_over string, model string")
        micros = F.unix_micros(F.to_timestamp(F.concat("takes_over", F.lit("+00:00"))))
        self.published.append(row.select("version", micros.alias("from_micros"), "model"), f"version-{version}")

    def _known(self) -> list[tuple[int, int]]:
        """Start time and number of all versions in the order they take over."""
        rows = self.published.read().collect()
        for row in rows:
            if row.version not in self.loaded:
                self.loaded[row.version] = duration.load_model(self.spark, row.model)
        return sorted((row.from_micros, row.version) for row in rows)

    def score(self, rows: DataFrame, time: str = "timestamp") -> DataFrame:
        """Add ``prediction`` and ``model_version``: the newest that took over by the row's ``time``, or else the oldest.

        ``rows`` is read once per version that scores some of it.  Without any version the result is empty.
        """
        known, at = self._known(), F.unix_micros(time)
        if not known:
            return rows.where("false").withColumns({"prediction": F.lit(0.0), "model_version": F.lit(0)})
        ends = [start for start, _ in known[1:]] + [None]
        parts = []
        for i, ((start, version), end) in enumerate(zip(known, ends)):
            span = (F.lit(i == 0) | (at >= start)) & (F.lit(end is None) | (at < F.lit(end)))
            parts.append(duration.score(self.loaded[version], rows.where(span)).withColumn("model_version", F.lit(version)))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result
