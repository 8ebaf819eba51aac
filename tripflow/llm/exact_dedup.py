"""Exact de-duplication that survives one text holding a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import lower_ascii, saved, text_or_empty


def exact_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest ``doc_id`` stays.

    Copies are combined in three stages, each of which groups by the full text and
    not only by its digest: inside every input task, then among the tasks that
    share a salt, then over the salts' winners.  A text that fills a third of the
    table so reaches the last stage as ``salts`` rows.  Rows then learn their group
    by digest; should two different texts ever share one, the job stops with an
    error instead of merging them.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows),
    ``kept`` and ``text_sha256``.  A NULL text counts as empty.  A NULL ``doc_id``
    stays only if its whole group has none.  Rows repeated with one ``doc_id`` are
    counted one by one and share their fate.  Other columns are ignored; an empty
    table gives an empty result.
    """
    normal = lower_ascii(text_or_empty("text"))
    texts = docs.select("doc_id", normal.alias("text")).select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    merged = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("winner"), F.count("*").alias("rows"))
    )
    winners = merged.groupBy("digest", "text").agg(F.max("winner").alias("winner"), F.sum("rows").alias("rows"))
    one_text = F.when(F.count("*") > 1, F.raise_error(F.lit("two texts share a digest"))).otherwise(F.max("winner"))
    groups = winners.groupBy("digest").agg(one_text.alias("keep_id"), F.sum("rows").alias("group_size"))
    copied = saved(groups.where("group_size > 1"), "exact-groups")
    return (
        texts.select("doc_id", "digest").join(copied, "digest", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("digest").alias("text_sha256"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
