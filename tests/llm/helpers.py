"""Small document tables built by tests, with the rows that trip operators up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, label string, rows int, digest string, words array<string>, start int"


def documents(spark, texts: dict[int | None, str | None] | list[tuple]):
    """A documents table whose extra columns have names that operators use inside."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", 7, "d", ["w"], 3) for i, t in pairs], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def texts_of(spark, folder: str) -> dict[int, str]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}
