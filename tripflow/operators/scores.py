"""Duration scores: routing by predicted duration, joins with trips, error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import calendar_parts, haversine_km
from tripflow.operators.records import encode_prediction
from tripflow.schemas import LONG_TRIP_TOPIC, ROUTING_THRESHOLD_S, SHORT_TRIP_TOPIC


def usable_prediction(c: Column) -> Column:
    """True for a prediction that is neither NULL nor NaN (NaN compares above every number)."""
    return c.isNotNull() & ~F.isnan(c)


def route_topic(prediction: Column, threshold: float = ROUTING_THRESHOLD_S, ties: str = "short") -> Column:
    """The topic a scored trip goes to: long above the threshold, short below it.

    A prediction equal to the threshold goes to the short-trip topic, or nowhere
    (NULL) with ``ties='drop'``.  NULL and NaN predictions go nowhere.
    """
    if ties not in ("short", "drop"):
        raise ValueError("ties must be 'short' or 'drop'")
    t = F.lit(float(threshold))
    topic = F.when(prediction > t, F.lit(LONG_TRIP_TOPIC)).when(prediction < t, F.lit(SHORT_TRIP_TOPIC))
    if ties == "short":
        topic = topic.when(prediction == t, F.lit(SHORT_TRIP_TOPIC))
    return F.when(usable_prediction(prediction), topic)


def route(scored: DataFrame, threshold: float = ROUTING_THRESHOLD_S, ties: str = "short",
          prediction: str = "prediction") -> DataFrame:
    """Add a ``topic`` column and keep only rows that go to a topic, so one write serves both."""
    return scored.withColumn("topic", route_topic(F.col(prediction), threshold, ties)).filter(
        F.col("topic").isNotNull()
    )


def long_trips(scored: DataFrame, threshold: float = ROUTING_THRESHOLD_S, prediction: str = "prediction") -> DataFrame:
    """Rows predicted to last strictly longer than ``threshold``; NULL and NaN never pass."""
    p = F.col(prediction)
    return scored.filter(usable_prediction(p) & (p > F.lit(float(threshold))))


def filter_threshold(df: DataFrame, column: str, op: str, value: float) -> DataFrame:
    """Rows whose ``column`` is strictly above (``'>'``) or below (``'<'``) ``value``; NULL and NaN never pass."""
    c = F.col(column)
    if op == ">":
        cond = c > F.lit(float(value))
    elif op == "<":
        cond = c < F.lit(float(value))
    else:
        raise ValueError("op must be '>' or '<'")
    return df.filter(usable_prediction(c) & cond)


def agreed_labels(trips: DataFrame, with_time: bool = False) -> DataFrame:
    """One true duration per trip id, from rows with a known duration.

    Ids whose rows disagree on the duration (or, with ``with_time``, on the
    pickup time) are left out; exact repeats agree with themselves.  With
    ``with_time`` the agreed ``pickup_datetime`` is kept (NULL when every row
    lacks it).  The result has one row per id, so joining scores to it cannot
    multiply score rows.
    """
    rows = trips.filter(F.col("trip_duration").isNotNull() & F.col("id").isNotNull())
    aggs = [F.min("trip_duration").alias("_d0"), F.max("trip_duration").alias("label")]
    if with_time:
        aggs += [
            F.min("pickup_datetime").alias("pickup_datetime"),
            F.max("pickup_datetime").alias("_p1"),
            F.count_if(F.col("pickup_datetime").isNull()).alias("_pn"),
            F.count(F.lit(1)).alias("_n"),
        ]
    labels = rows.groupBy("id").agg(*aggs).filter(F.col("_d0") == F.col("label"))
    if with_time:
        p0, p1, pn, n = F.col("pickup_datetime"), F.col("_p1"), F.col("_pn"), F.col("_n")
        labels = labels.filter(((pn == 0) & (p0 == p1)) | (pn == n))
        return labels.select("id", "label", "pickup_datetime")
    return labels.select("id", "label")


def scored_pairs(scores: DataFrame, trips: DataFrame, with_time: bool = False) -> DataFrame:
    """Distinct usable score rows joined to the agreed label of their trip id."""
    s = scores.dropDuplicates().filter(usable_prediction(F.col("prediction")))
    return s.join(agreed_labels(trips, with_time), "id", "inner")


def _errors(pairs: DataFrame, by: list, bias: bool = False) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    aggs = [
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ]
    if bias:
        aggs.append(F.avg(err).alias("bias"))
    return pairs.groupBy(*by).agg(*aggs)


def evaluate_scores(scores: DataFrame, trips: DataFrame) -> DataFrame:
    """RMSE and MAE of earlier scores against true durations, per model version."""
    return _errors(scored_pairs(scores, trips), ["model_version"])


def score_error_by_hour(scores: DataFrame, trips: DataFrame) -> DataFrame:
    """Score error and bias per model version and pickup hour of the trip."""
    pairs = scored_pairs(scores, trips, with_time=True).filter(F.col("pickup_datetime").isNotNull())
    return _errors(pairs, ["model_version", F.hour("pickup_datetime").alias("pickup_hour")], bias=True)


def score_drift_by_week(scores: DataFrame, trips: DataFrame) -> DataFrame:
    """Score error and bias per model version and pickup week (weeks start on Monday).

    Pairs are those of :func:`score_error_by_hour`; a model whose weekly error or
    bias moves over the year is drifting.
    """
    pairs = scored_pairs(scores, trips, with_time=True).filter(F.col("pickup_datetime").isNotNull())
    week = F.to_date(F.date_trunc("week", "pickup_datetime")).alias("week_start")
    return _errors(pairs, ["model_version", week], bias=True)


def prediction_messages(scores: DataFrame, trips: DataFrame) -> DataFrame:
    """Keyed prediction messages: each score joined to its trip's features, key = trip id.

    Both sides grow with the data, so this is a shuffle join on id; adaptive
    execution splits a skewed id's partition instead of sending it to one task.
    """
    p = calendar_parts(F.col("pickup_datetime"), "pickup")
    feats = trips.select(
        "id",
        "vendor_id",
        p["pickup_month"].alias("pickup_month"),
        p["pickup_dayofweek"].alias("pickup_dayofweek"),
        p["pickup_hour"].alias("pickup_hour"),
        haversine_km(
            F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude")
        ).alias("haversine_distance_km"),
    )
    joined = scores.join(feats, "id", "inner")
    return joined.select(F.col("id").alias("key"), "model_version", encode_prediction(joined).alias("value"))
