"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  The first four return
documents with all their columns; the last returns the packed sequences.  Documents
without an id cannot be named by a stage that compares documents, so they stay; rows
that repeat an id share their fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.decontaminate import benchmark_hits
from tripflow.llm.exact_dedup import exact_groups
from tripflow.llm.near_dup import near_duplicate_classes
from tripflow.llm.packing import pack_documents
from tripflow.llm.queries import TOXIC_FROM, learn_toxicity
from tripflow.llm.tables import saved
from tripflow.llm.tokens import tokenizer_path
from tripflow.llm.toxicity import toxicity_scores
from tripflow.sources import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that a classifier, learnt from the labelled ones, does not call toxic."""
    model = learn_toxicity(docs, read_table(spark, tables, "labels"))
    return docs.where(toxicity_scores(spark, model)("text") < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return _without(docs, near_duplicate_classes(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    return _without(docs, benchmark_hits(docs, read_table(spark, tables, "benchmark")).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact de-duplication", drop_copies),
    ("near de-duplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
