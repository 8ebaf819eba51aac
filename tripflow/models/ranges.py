"""Ranges of trip durations from a forest whose leaves remember how long their trips took.

An ordinary regression forest keeps the mean duration of each leaf.  Here every leaf keeps the whole distribution, as
evenly spaced quantiles.  A trip falls into one leaf per tree; the quantiles of all these leaves together describe how long such
trips take.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.models import duration

LEAF = "leaf"
POINTS = 50
#: Deeper trees on all features: leaves with unlike trips would make the ranges too wide.
FOREST = {"maxDepth": 10, "minInstancesPerNode": 20, "featureSubsetStrategy": "all"}


class LeafDurations(NamedTuple):
    forest: PipelineModel
    #: Per tree and leaf, ``POINTS`` durations that split the leaf's training trips evenly.  At most 2^depth leaves a tree.
    quantiles: np.ndarray


def fit_leaf_durations(train: DataFrame, points: int = POINTS, **forest_params) -> LeafDurations:
    """Fit the forest, then note the durations of the training trips in each of its leaves."""
    data = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = duration.fit_model(data, persisted=True, leafCol=LEAF, **{**FOREST, **forest_params})
        leaves = forest.transform(data).select("label", F.posexplode(vector_to_array(LEAF)).alias("tree", LEAF))
        shares = [(i + 0.5) / points for i in range(points)]
        rows = leaves.groupBy("tree", LEAF).agg(F.percentile_approx("label", shares, 1000).alias("durations")).collect()
    finally:
        data.unpersist()
    quantiles = np.zeros((max(r.tree for r in rows) + 1, int(max(r.leaf for r in rows)) + 1, points))
    filled = np.zeros(quantiles.shape[:2], dtype=bool)
    for r in rows:
        quantiles[r.tree, int(r.leaf)], filled[r.tree, int(r.leaf)] = r.durations, True
    return LeafDurations(forest, np.where(filled[:, :, None], quantiles, np.nan))


def row_quantiles(values: np.ndarray, places: list[float]) -> np.ndarray:
    """The quantiles of each row without its NaNs, as ``np.nanquantile`` gives them, but for all rows at once."""
    ordered = np.sort(values, axis=1)  # NaNs come last
    last = np.count_nonzero(~np.isnan(values), axis=1)[:, None] - 1
    at = np.maximum(last, 0) * np.array(places)
    below = at.astype(int)
    low, high = (np.take_along_axis(ordered, i, axis=1) for i in (below, np.minimum(below + 1, np.maximum(last, 0))))
    return low + (high - low) * (at - below)


def duration_ranges(model: LeafDurations, rows: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Add, for each name in ``quantiles``, the duration that a trip stays below with that probability."""
    known, places = model.quantiles, list(quantiles.values())

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def mixed(leaves: pd.Series) -> pd.Series:
        if leaves.empty:
            return pd.Series([], dtype=object)
        # Few different combinations of leaves occur, so each is worked out once a batch.
        leaf, back = np.unique(np.stack(leaves.to_numpy()).astype(int), axis=0, return_inverse=True)
        together = known[np.arange(leaf.shape[1]), leaf].reshape(len(leaf), -1)
        return pd.Series(list(row_quantiles(together, places)[back.reshape(-1)]))

    found = model.forest.transform(rows).withColumn("mixed", mixed(vector_to_array(LEAF)))
    return found.select(*rows.columns, *(F.col("mixed")[i].alias(name) for i, name in enumerate(quantiles)))


def save_ranges(spark: SparkSession, model: LeafDurations, path: str) -> None:
    """Save the forest to ``path/forest`` and its leaves' durations to ``path/leaves``."""
    duration.save_model(model.forest, f"{path}/forest")
    trees, leaves, _ = model.quantiles.shape
    rows = [(t, i, model.quantiles[t, i].tolist()) for t in range(trees) for i in range(leaves)]
    spark.createDataFrame(rows, "tree int, leaf int, durations array<double>").coalesce(1).write.mode("overwrite").parquet(f"{path}/leaves")


def load_ranges(spark: SparkSession, path: str) -> LeafDurations:
    rows = sorted((r.tree, r.leaf, r.durations) for r in spark.read.parquet(f"{path}/leaves").collect())
    trees, leaves = rows[-1][0] + 1, rows[-1][1] + 1
    return LeafDurations(duration.load_model(spark, f"{path}/forest"), np.array([r[2] for r in rows]).reshape(trees, leaves, -1))
