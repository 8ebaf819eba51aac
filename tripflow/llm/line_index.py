"""Lines that many documents share, kept in an index that documents can join and leave.

The index has two parts: an exact table of how many documents hold each line, and per shard a cuckoo filter
of the lines that are common enough to be cut.  The filters are small, so a scan of the corpus finds
nearly all lines to keep without looking them up; the table decides about the rest.  A cuckoo filter can forget
a line again, so removing documents leads back to the index as it was without them.
"""

from __future__ import annotations

from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import lower_ascii, saved, text_or_empty

WHITE_SPACE = " \t\n\v\f\r"
SLOTS = 4  # of 16 bits, per bucket
FIRST_BUCKETS = 64
MOST_MOVES = 200
FILTERS = "shard int, part int, slots binary"
#: Filters of up to this many bytes are sent to every task; beyond it, lines are looked up in the table alone.
FILTER_BYTES = 64 << 20
#: So many lines of 16 bytes are sent to every task instead of sending each document's lines to them.
FEW_LINES = 1 << 20


class LineIndex(NamedTuple):
    """An index in a folder of its own.  A change writes a new folder, so one that failed half-way does no harm."""

    spark: SparkSession
    path: str
    least: int
    shards: int

    def counts(self) -> DataFrame:
        return self.spark.read.schema("a long, b long, docs long, was long").parquet(f"{self.path}/counts")

    def filters(self) -> DataFrame:
        return self.spark.read.schema(FILTERS).parquet(f"{self.path}/filters")


def empty_index(spark: SparkSession, path: str, least: int = 10, shards: int = 64) -> LineIndex:
    """An index without documents, of lines to be cut once ``least`` documents hold them.

    One task updates the filter of one shard; take so many ``shards`` that its common lines fit there.
    """
    index = LineIndex(spark, path, least, shards)
    spark.createDataFrame([], "a long, b long, docs long, was long").write.parquet(f"{path}/counts")
    spark.createDataFrame([], FILTERS).write.parquet(f"{path}/filters")
    return index


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: Column) -> tuple[Column, Column]:
    """128 bits that stand for a line."""
    return F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")


class _Filter:
    """A shard's cuckoo filter.  When it is full, a part of twice the size is added to it."""

    def __init__(self, parts: list[bytes]):
        self.parts = [array("H", p) for p in parts]

    @staticmethod
    def places(slots: array, a: int, b: int) -> tuple[int, int, int]:
        mark, mask = (b >> 48 & 0xFFFF) or 1, len(slots) // SLOTS - 1
        return mark, a & mask, (a ^ mark * 0x5BD1E995) & mask

    def add(self, a: int, b: int) -> None:
        if not self.parts or not self._put(self.parts[-1], a, b):
            buckets = len(self.parts[-1]) // SLOTS * 2 if self.parts else FIRST_BUCKETS
            self.parts.append(array("H", bytes(2 * SLOTS * buckets)))
            self._put(self.parts[-1], a, b)

    def _put(self, slots: array, a: int, b: int) -> bool:
        mark, bucket, other = self.places(slots, a, b)
        for start in (bucket * SLOTS, other * SLOTS):
            for at in range(start, start + SLOTS):
                if not slots[at]:
                    slots[at] = mark
                    return True
        moved, mask = [], len(slots) // SLOTS - 1
        for move in range(MOST_MOVES):
            at = bucket * SLOTS + move % SLOTS
            slots[at], mark = mark, slots[at]
            moved.append(at)
            bucket = (bucket ^ mark * 0x5BD1E995) & mask
            for free in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not slots[free]:
                    slots[free] = mark
                    return True
        for at in reversed(moved):
            slots[at], mark = mark, slots[at]
        return False

    def remove(self, a: int, b: int) -> None:
        for slots in reversed(self.parts):
            mark, *buckets = self.places(slots, a, b)
            for bucket in buckets:
                for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                    if slots[at] == mark:
                        slots[at] = 0
                        return


def _changed_filter(key: tuple, old: pa.Table, changes: pa.Table) -> pa.Table:
    parts = sorted(zip(old["part"].to_pylist(), old["slots"].to_pylist()))
    kept = _Filter([slots for _, slots in parts])
    for a, b, common in zip(*(changes[c].to_pylist() for c in ("a", "b", "common"))):
        (kept.add if common else kept.remove)(a, b)
    shard, columns = key[0].as_py(), pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("slots", pa.binary())])
    return pa.Table.from_pylist([{"shard": shard, "part": i, "slots": p.tobytes()} for i, p in enumerate(kept.parts)], columns)


def _change(index: LineIndex, docs: DataFrame, path: str, sign: int) -> LineIndex:
    keys = F.array_distinct(F.transform(_lines(text_or_empty("text")), _key))
    held = docs.select(F.explode(keys).alias("key")).where("key <> ''").select(*_hashes(F.col("key")))
    change = held.groupBy("a", "b").agg((F.count("*") * sign).alias("docs")).withColumn("was", F.lit(0).cast("long"))
    known = index.counts().select("a", "b", "docs", F.col("docs").alias("was"))
    total = F.sum("docs")
    checked = F.when(total < 0, F.raise_error(F.lit("a document to remove was never added")).cast("long")).otherwise(total)
    total_by_line = known.unionByName(change).groupBy("a", "b").agg(checked.alias("docs"), F.sum("was").alias("was"))
    total_by_line.where("docs > 0 OR was > 0").write.parquet(f"{path}/counts")

    changed = index._replace(path=path)
    common, before = F.col("docs") >= index.least, F.col("was") >= index.least
    crossed = changed.counts().where(common != before).select(
        F.pmod("b", F.lit(index.shards)).cast("int").alias("shard"), "a", "b", common.alias("common"))
    index.filters().groupBy("shard").cogroup(crossed.groupBy("shard")).applyInArrow(_changed_filter, FILTERS).write.parquet(f"{path}/filters")
    return changed


def add_documents(index: LineIndex, docs: DataFrame, path: str) -> LineIndex:
    """The index with these documents, in a new folder ``path``.

    A line counts once per row of ``docs`` that holds it, whatever white space surrounds it and
    in whatever case its letters A-Z are.  NULL texts hold no line; other columns are ignored.
    """
    return _change(index, docs, path, 1)


def remove_documents(index: LineIndex, docs: DataFrame, path: str) -> LineIndex:
    """The index without these documents, in a new folder ``path``; fails if one of them was never added."""
    return _change(index, docs, path, -1)


def _filter_probe(filters: list, shards: int):
    """A column function that tells which lines a filter may hold; it is never wrong about those it denies."""
    parts = sorted(((r.part, r.shard, bytes(r.slots)) for r in filters))
    slots = np.frombuffer(b"".join([bytes(2 * SLOTS), *(p for *_, p in parts)]), dtype=np.uint16)
    starts = np.zeros((max((p for p, *_ in parts), default=0) + 1, shards), dtype=np.int64)
    masks = np.zeros_like(starts)
    at = SLOTS
    for part, shard, data in parts:
        starts[part, shard], masks[part, shard] = at, len(data) // (2 * SLOTS) - 1
        at += len(data) // 2

    @F.arrow_udf("boolean")
    def may_hold(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)
        shard, mark = b % shards, np.maximum(b >> 48 & 0xFFFF, 1)
        found = np.zeros(len(a), dtype=bool)
        for start, mask in zip(starts, masks):  # a shard without this part looks into the empty bucket
            for bucket in (a & mask[shard], (a ^ mark * 0x5BD1E995) & mask[shard]):
                for slot in range(SLOTS):
                    found |= slots[start[shard] + bucket * SLOTS + slot] == mark
        return pa.array(found)

    return may_hold


def cut_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Cut all lines that the index calls common: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept`` per row.

    Lines end at a line feed; what is left is joined by line feeds again.  A NULL text is one empty line.
    Rows repeated with one ``doc_id`` are cut alike if their texts are; other columns are ignored.  An empty table
    gives an empty result.
    """
    text = text_or_empty("text")
    row = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), text), 256)
    rows = docs.select("doc_id", row.alias("row"), _lines(text).alias("lines"))
    places = rows.select("row", F.posexplode("lines").alias("place", "line")).select("row", "place", _key(F.col("line")).alias("key"))
    places = places.where("key <> ''").select("row", "place", *_hashes(F.col("key")))

    common = index.counts().where(F.col("docs") >= index.least)
    if (index.filters().agg(F.sum(F.octet_length("slots"))).first()[0] or 0) <= FILTER_BYTES:
        likely = saved(places.where(_filter_probe(index.filters().collect(), index.shards)("a", "b")), "likely-lines")
        # Of the lines that passed a filter, only the few wrong ones have to be told to the documents.
        wrong = saved(likely.select("a", "b").distinct().join(common, ["a", "b"], "left_anti"), "wrong-lines")
        few = wrong.count() <= FEW_LINES
        cut = likely.join(F.broadcast(wrong) if few else wrong, ["a", "b"], "left_anti")
    else:
        cut = places.join(common, ["a", "b"], "left_semi")
    cuts = cut.groupBy("row").agg(F.collect_set("place").alias("cut"))
    n_lines = F.size("lines")
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("cut", F.array().cast("array<int>")))
    kept = F.transform(left, lambda place: F.get("lines", place))
    return rows.join(cuts, "row", "left").select(
        "doc_id", n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept"))
