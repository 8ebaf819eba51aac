"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.llm.tables import lower_ascii, saved, text_or_empty

# Everything that is not a digit, an ASCII letter or a non-ASCII character separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: str) -> Column:
    return F.array_remove(F.split(lower_ascii(text_or_empty(text)), SEPARATORS), "")


def _windows(texts: DataFrame, lengths: Column) -> DataFrame:
    """One row per run of ``length`` consecutive words: all columns, ``start`` (from 1) and ``gram``."""
    return (
        texts.withColumn("length", F.explode(lengths))
        .where("size(words) >= length")
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .withColumn("gram", F.array_join(F.slice("words", F.col("start"), F.col("length")), " "))
        .drop("words")
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   broadcast_limit: int = 2_000_000) -> DataFrame:
    """Which documents contain ``window`` consecutive words of a benchmark item, and where.

    An item of fewer words is one window.  The items' distinct n-grams form a hash
    set that is broadcast while it has at most ``broadcast_limit`` entries (a few
    hundred bytes each); a larger benchmark is joined by shuffle instead.  Document
    windows are matched by their full text, so every hit is verified.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any matched window), ``items`` (sorted ids, as text, of the items found) and
    ``spans`` (merged runs of hit words: ``first`` and ``last``, from 1).  NULL
    texts have no words.  Rows that share a ``doc_id``, NULL included, share their
    hits.  Other columns are ignored; either table may be empty.
    """
    item_words = benchmark.select("item_id", word_array("text").alias("words")).where("size(words) > 0")
    item_grams = saved(
        _windows(item_words, F.array(F.least(F.size("words"), F.lit(window)))).select("item_id", "gram", "length")
        .distinct(), "benchmark-grams")
    grams = item_grams.select("gram", "length").distinct()
    lengths = [r.length for r in grams.select("length").distinct().collect()]
    small = grams.count() <= broadcast_limit

    doc_words = docs.select("doc_id", word_array("text").alias("words"))
    scanned = _windows(doc_words, F.array(*map(F.lit, lengths)).cast("array<int>"))
    hits = saved(scanned.join(F.broadcast(grams) if small else grams, ["gram", "length"]), "benchmark-hits")

    last = F.col("start") + F.col("length") - 1
    earlier = W.partitionBy("doc_id").orderBy("start", "length")
    before = F.max("last").over(earlier.rowsBetween(W.unboundedPreceding, -1))
    runs = (
        hits.select("doc_id", "start", "length", last.alias("last")).distinct()
        .withColumn("new", F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(earlier))
        .groupBy("doc_id", "run").agg(F.min("start").alias("first"), F.max("last").alias("last"))
        .groupBy("doc_id").agg(F.sum(F.expr("last - first + 1")).alias("n_hit"),
                               F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    )
    found = (
        hits.select("doc_id", "gram").distinct().join(item_grams, "gram")
        .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    per_doc = runs.join(found, runs.doc_id.eqNullSafe(found.doc_id), "left").drop(found.doc_id)
    counted = doc_words.select("doc_id", F.size("words").cast("long").alias("n_words"))
    return counted.join(per_doc, counted.doc_id.eqNullSafe(per_doc.doc_id), "left").select(
        counted.doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
    )
