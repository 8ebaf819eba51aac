"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import token_files
from tripflow.llm.decontaminate import benchmark_hits
from tripflow.llm.exact_dedup import exact_groups
from tripflow.llm.lattice import score_texts, vocabulary
from tripflow.llm.line_index import add_documents, cut_common_lines, empty_index
from tripflow.llm.near_dup import near_duplicate_classes
from tripflow.llm.packing import pack_documents
from tripflow.llm.repeats import remove_repeats
from tripflow.llm.shards import contiguous_shards
from tripflow.llm.tokens import tokenizer_path
from tripflow.llm.toxicity import ToxicityModel, toxicity_scores, train_toxicity
from tripflow.llm.wrappers import main_texts
from tripflow.session import run_dir
from tripflow.sources import read_table

TOXIC_FROM = 0.3


def _held_out(of: int, part: int) -> Column:
    """A fixed share of documents, chosen by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == part, F.lit(False))


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2048 ids."""
    packed = pack_documents(read_table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def store_corpus_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Store all documents as compressed token files and read them back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Score how likely each document is in a language model learnt from four fifths of them."""
    return score_texts(read_table(spark, tables, "documents"), _held_out(5, 1), vocabulary(tokenizer_path("piece_bpe_32k.model")))


def shard_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes."""
    sharded = contiguous_shards(read_table(spark, tables, "documents"), shards=16)
    return sharded.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def deduplicate_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with equal texts and choose the one that stays."""
    return exact_groups(read_table(spark, tables, "documents"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out."""
    return train_toxicity(docs, labels.where(~_held_out(4, 2)))


def rate_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's toxicity."""
    docs = read_table(spark, tables, "documents")
    score = toxicity_scores(spark, learn_toxicity(docs, read_table(spark, tables, "labels")))
    rated = docs.select("doc_id", _held_out(4, 2).alias("held_out"), score("text").alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    hits = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Give every document the class of its near-duplicates."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return main_texts(read_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all passages of 200 bytes and more that occur more than once in the documents."""
    cut = remove_repeats(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def drop_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop all lines that at least ten documents share."""
    docs, folder = read_table(spark, tables, "documents"), run_dir(spark, "line-index")
    index = add_documents(empty_index(spark, f"{folder}/empty", least=10), docs, f"{folder}/index")
    return cut_common_lines(docs, index).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
