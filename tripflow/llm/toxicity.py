"""Toxicity scores from a linear classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import saved

SIZES = (4, 5, 6)
TABLE_BITS = 20


def char_ngrams(text: str) -> np.ndarray:
    """32-bit hashes of all character n-grams of the lower-cased text, repeats included."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    found, grams = [], chars * np.uint32(0x9E3779B1)
    for size in range(2, max(SIZES) + 1):
        if len(grams) < 2:
            break
        grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[size - 1:]
        if size in SIZES:
            found.append(grams * np.uint32(0xC2B2AE35) + np.uint32(size))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class ToxicityModel:
    """Weights of the kept n-grams in a hash table: a slot's weight counts if its key is the n-gram."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        grams = char_ngrams(text)
        slots = grams >> np.uint32(32 - TABLE_BITS)
        known = np.unique(slots[self.keys[slots] == grams])
        return float(1 / (1 + np.exp(-self.bias - self.weights[known].sum())))


@dataclass
class Features:
    """The n-grams that tell the classes apart, and which sampled document has which."""

    grams: np.ndarray
    ratio: np.ndarray  # naive Bayes log-count ratio of each n-gram
    toxic: np.ndarray  # label of each document
    feature: np.ndarray  # one entry per n-gram of a document: its place in ``grams`` ...
    document: np.ndarray  # ... and the document's in ``toxic``


def fit_classifier(found: Features, toxic_share: float, penalty: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Logistic regression on n-gram presence, each feature scaled by its naive Bayes log-count ratio.

    Scores are set for a corpus with a ``toxic_share``, whatever the classes' sizes here.
    """
    toxic, ratio, documents = found.toxic, found.ratio, len(found.toxic)
    keys, weights = np.zeros(1 << TABLE_BITS, np.uint32), np.zeros(1 << TABLE_BITS)
    if not toxic.any() or toxic.all():
        return ToxicityModel(keys, weights, float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))))
    sample_odds = np.log(toxic.mean() / (1 - toxic.mean()))

    # Adam on the mean log loss; the penalty keeps the weights of rare n-grams small.
    w = np.append(np.zeros(len(ratio)), sample_odds)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = w[-1] + np.bincount(found.document, (w[:-1] * ratio)[found.feature], documents)
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) / documents
        slope = np.bincount(found.feature, error[found.document], len(ratio)) * ratio + penalty * w[:-1] / documents
        gradient = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    scaled = w[:-1] * ratio
    order = np.argsort(np.abs(scaled), kind="stable")  # of n-grams that share a slot, the weightiest stays
    slots = found.grams[order] >> np.uint32(32 - TABLE_BITS)
    keys[slots], weights[slots] = found.grams[order], scaled[order]
    return ToxicityModel(keys, weights, float(w[-1] - sample_odds + np.log(toxic_share / (1 - toxic_share))))


def select_features(texts: DataFrame, min_share: float = 0.005, min_ratio: float = 1.5, most: int = 1 << 16) -> Features:
    """Count the n-grams of ``text`` by ``toxic`` and keep those that tell the classes apart.

    N-grams in less than a ``min_share`` of the documents, or about as frequent in both classes
    (a ratio under ``min_ratio``), are left out: their scaled feature would be noise or near zero.  Of the rest, the ``most``
    with the strongest ratios stay.  The executors do the counting, so the driver gets as much for books as for notes.
    """
    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text, toxic in zip(*(batch[c] for c in ("document", "text", "toxic"))):
                grams = np.unique(char_ngrams(text.as_py() or "")).astype(np.int64)
                for at in range(0, len(grams) + 1, 1 << 20):
                    part = pa.array(grams[at:at + (1 << 20)])
                    if not at:  # a row without n-gram stands for the document itself
                        part = pa.concat_arrays([pa.nulls(1, pa.int64()), part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(document, len(part)), pa.repeat(toxic, len(part)), part], names=["document", "toxic", "gram"])

    rows = saved(texts.select(F.monotonically_increasing_id().alias("document"), "text", "toxic").mapInArrow(
        ngrams, "document long, toxic int, gram long"), "toxicity-ngrams")
    documents = rows.where("gram IS NULL").select("document", "toxic").orderBy("document").toArrow()
    toxic = documents["toxic"].to_numpy() == 1
    in_toxic, in_clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    ratio = F.log((in_toxic + 1) / (int(toxic.sum()) + 2)) - F.log((in_clean + 1) / (int((~toxic).sum()) + 2))
    kept = saved(
        rows.where("gram IS NOT NULL").groupBy("gram").agg(F.count("*").alias("seen"), ratio.alias("ratio"))
        .where((F.col("seen") >= max(3, min_share * len(toxic))) & (F.abs("ratio") >= min_ratio))
        .orderBy(F.desc(F.abs("ratio")), F.desc("seen"), "gram").limit(most).select("gram", "ratio"), "toxicity-features")
    features = kept.orderBy("gram").toArrow()
    grams = features["gram"].to_numpy()
    places = rows.join(F.broadcast(kept.select("gram")), "gram").select("document", "gram").toArrow()
    return Features(
        grams.astype(np.uint32), features["ratio"].to_numpy(), toxic, np.searchsorted(grams, places["gram"].to_numpy()),
        np.searchsorted(documents["document"].to_numpy(), places["document"].to_numpy()))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 1_000) -> ToxicityModel:
    """Fit the classifier on at most ``sample`` documents of each class in ``labels`` (``toxic`` 0 or 1).

    The sample is drawn from the labels, by a hash of ``doc_id``, before any text is read: so only
    its few ids travel to the documents, and the same tables give the same model.  Labels that are
    NULL or have no document are left out; a NULL text counts as empty.  Rows repeated with one ``doc_id`` are
    documents of their own, and rows without one are not learnt from; other columns are ignored.  With one
    class only, every text gets about that class's share as its score, and without any row one half.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    ordered = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    chosen = F.broadcast(ordered[0].unionByName(ordered[1]))  # at most two ids for each of the sample
    share = known.agg(F.avg("toxic")).first()[0]
    return fit_classifier(select_features(docs.select("doc_id", "text").join(chosen, "doc_id")), share)


def toxicity_scores(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function that scores each whole text between 0 and 1; a NULL text counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # of a fixed size, 12 MB

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "") for t in texts], dtype="float64")

    return score
