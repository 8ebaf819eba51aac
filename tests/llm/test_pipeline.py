"""The corpus pipeline: each stage drops what it should and nothing else."""

import corpus_pipeline
from tests.llm.helpers import documents
from tripflow.llm.tables import saved


def test_stages_in_order(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if name != "packing":
            assert docs.columns == columns
            assert 0.7 * left < docs.count() < left
            left = docs.count()
    assert docs.select("doc_id").distinct().count() == left


def test_odd_and_empty_tables(spark, sf_dir):
    texts = [(1, "Some text"), (2, "some TEXT"), (3, None), (4, ""), (None, "some text"), (5, "other"), (5, "other")]
    for rows in (texts, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        assert {r.doc_id for r in docs.collect()} == ({2, 4, 5, None} if rows else set())
