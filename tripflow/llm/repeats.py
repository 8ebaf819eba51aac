"""Remove passages that occur more than once in a corpus, exact to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import saved, text_or_empty

GRAM = 16  # bytes hashed to choose anchors
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
PLACE = np.uint64((1 << 28) - 1)
STARTS = 16  # neighbouring strings around a frequent anchor that are settled at once
PART = 1 << 22  # bytes of a text whose anchors are chosen at once


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class RangeHash:
    """Hashes of any byte ranges of a text, each in constant time."""

    def __init__(self, data: np.ndarray):
        spread = _mix(data.astype(np.uint64) + np.uint64(1))
        self.back = np.cumprod(np.append(np.uint64(1), np.full(len(data), INVERSE, np.uint64)))
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(data), FACTOR, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(spread * powers[:-1]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start])


def anchors(hashes: RangeHash, first: int, last: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions between ``first`` and ``last`` chosen by content: every ``least`` bytes in a row hold one at a place that only they decide.

    It is the first of the smallest 16-byte hashes among them, so equal passages share their anchors.
    """
    at = np.arange(first, last - GRAM + 1)
    grams = hashes(at, at + GRAM)
    smallest, width, span = (grams & ~PLACE) | np.arange(len(at), dtype=np.uint64), 1, least - GRAM + 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if span > width:
        smallest = np.minimum(smallest[:width - span], smallest[span - width:])
    chosen = np.unique(smallest & PLACE).astype(np.int64)
    return at[chosen], grams[chosen].view(np.int64)


def surroundings(data: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of a text with their places, a hash of the bytes around each, and how many of these follow its start.

    A long text is read in parts that overlap, which choose the same anchors as the whole text would.
    """
    before = -1
    for start in range(0, len(data) - least + 1, PART):
        low, end = max(start - least, 0), min(start + PART + least - 1, len(data))
        hashes = RangeHash(data[low:end + least])
        at, names = anchors(hashes, start - low, end - low, least)
        new = at + low > before
        at, names = at[new], names[new]
        if not len(at):
            continue
        before = at[-1] + low
        left, right = np.minimum(at + low, least - GRAM), np.minimum(len(data) - low - at, least)
        around = hashes(at - left, at + right) + left.astype(np.uint64) * np.uint64(1_000_003) + right.astype(np.uint64)
        yield names, around.view(np.int64), at + low, right


def _table(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def remove_repeats(docs: DataFrame, least: int = 200, together: int = 4_000) -> DataFrame:
    """Remove every byte covered by a ``least``-byte string that also starts anywhere else.

    Texts are compared as UTF-8.  Anchors, chosen by content, name the places where texts may
    agree.  Places with the same surroundings (``least`` bytes to each side) are settled by
    counting them, so a group of copies costs one row for each; of the others with the same anchor
    one for each surrounding is compared, by the hashes of all ``least``-byte strings around it.
    One task compares the surroundings of an anchor with up to ``together`` places.  The strings around
    more frequent anchors become rows that Spark counts, so no task holds all of them: first the bytes that 16
    neighbouring strings have in common, and those that they cover.  If the first are unique, so are all 16, and if the
    second are repeated, so are all 16.  Only the strings of the other runs, and of one surrounding for each repeated run, are counted one by one.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``spans`` (removed runs: ``first`` byte and
    ``last`` + 1) and ``kept`` (the other bytes).  Bytes and not characters are removed, so ``kept`` need not be
    valid UTF-8.  NULL texts are empty.  Rows are handled one by one, also when they repeat a ``doc_id`` or
    have none.  Texts may be as long as Spark holds them.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).withColumns(
        {"id": F.coalesce("doc_id", F.lit(-1)).cast("long"), "row": F.xxhash64("doc_id", "text")})
    found_at = {"anchor": pa.int64(), "around": pa.int64(), "id": pa.int64(), "row": pa.int64(), "at": pa.int64(), "right": pa.int64()}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
                for names, around, at, right in surroundings(data, least):
                    columns = names, around, np.full(len(at), doc), np.full(len(at), row), at, right
                    yield _table({name: (v, t) for (name, t), v in zip(found_at.items(), columns)})

    places = saved(texts.select("id", "row", "text").mapInArrow(choose, ", ".join(f"{c} long" for c in found_at)), "anchors")
    # Most anchors have one place in the whole corpus; they are left out before anything is written.
    frequent = places.groupBy("anchor").agg(
        F.count("*").alias("uses"), (F.min("around") < F.max("around")).alias("differ")).where("uses > 1")
    shared = saved(places.join(frequent, "anchor"), "shared-anchors")
    kinds = saved(shared.groupBy("anchor", "around", "uses", "differ").agg(
        F.count("*").alias("places"), F.min(F.struct("id", "row", "at", "right")).alias("one")).select(
        "anchor", "around", "uses", "differ", "places", "one.*").withColumn("left", F.least("at", F.lit(least - GRAM))), "surroundings")

    def pieces(of: DataFrame) -> DataFrame:
        """The bytes around one place of each surrounding."""
        wanted = of.groupBy("id", "row").agg(F.collect_list(F.struct("anchor", "around", "at", "left", "right")).alias("wanted"))
        return texts.select("id", "row", F.encode("text", "utf-8").alias("data")).join(wanted, ["id", "row"]).select(
            F.explode("wanted").alias("w"), "data").select(
            "w.anchor", "w.around", "w.left", F.expr("substring(data, int(w.at - w.left + 1), int(w.left + w.right))").alias("data"))

    def strings(held: list[tuple]) -> tuple[np.ndarray, ...]:
        """All strings in some surroundings: which one each is in, its start from the anchor, and a hash of anchor, start and bytes."""
        names, _, left, data = zip(*held)
        sizes = np.array([len(d) for d in data])
        first = np.cumsum(sizes) - sizes
        hashes = RangeHash(np.frombuffer(b"".join(data), np.uint8))
        count = sizes - least + 1
        of = np.repeat(np.arange(len(held)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)  # within the piece
        place = start - np.array(left)[of]
        key = hashes(first[of] + start, first[of] + start + least) ^ _mix(np.array(names).view(np.uint64)[of] + place.view(np.uint64))
        return of, place, key

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def compared() -> pa.RecordBatch:
            of, place, key = strings(held)
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            again = np.zeros(len(key), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            low, high = np.full(len(held), 1 << 40), np.full(len(held), -1 << 40)
            np.minimum.at(low, of[again], place[again])
            np.maximum.at(high, of[again], place[again])
            found = np.flatnonzero(low <= high)  # strings around one anchor overlap, so they cover one run
            return _table({"anchor": ([held[i][0] for i in found], pa.int64()), "around": ([held[i][1] for i in found], pa.int64()),
                           "low": (low[found], pa.int64()), "high": (high[found] + least, pa.int64())})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= together and row[0] != held[-1][0]:
                    yield compared()
                    held.clear()
                held.append(row)
        if held:
            yield compared()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of what each run of neighbouring strings has in common and, where all of them are there, of what it covers."""
        low = np.arange(GRAM - least, 1, STARTS)
        high = np.minimum(low + STARTS - 1, 0)
        for batch in batches:
            for at in range(0, len(batch), 500):
                names, around, left, data = (c.to_pylist() for c in batch.slice(at, 500).columns)
                names, around, left, sizes = np.array(names), np.array(around), np.array(left), np.array([len(d) for d in data])
                anchor_at, last = np.cumsum(sizes) - sizes + left, sizes - left - least
                hashes = RangeHash(np.frombuffer(b"".join(data), np.uint8))
                for whole in (False, True):
                    first_in, last_in = (low, high) if whole else (high, low)
                    of, run = np.nonzero((first_in >= -left[:, None]) & (last_in <= last[:, None]))
                    start, end = anchor_at[of] + first_in[run], anchor_at[of] + last_in[run] + least
                    key = hashes(start, end) ^ _mix((names[of] + 2 * low[run] + whole).view(np.uint64))
                    yield _table({"anchor": (names[of], pa.int64()), "around": (around[of], pa.int64()), "place": (low[run], pa.int64()),
                                  "whole": (np.full(len(of), whole), pa.bool_()), "key": (key.view(np.int64), pa.int64())})

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                held = list(zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)))
                of, place, key = strings(held)
                yield _table({"anchor": (np.array([h[0] for h in held])[of], pa.int64()), "around": (np.array([h[1] for h in held])[of], pa.int64()),
                              "place": (place, pa.int64()), "key": (key.view(np.int64), pa.int64())})

    def repeated(found: DataFrame) -> DataFrame:
        return found.join(found.groupBy("key").agg(F.count("*").alias("n"), F.min("around").alias("one")).where("n > 1"), "key")

    partly = pieces(kinds.where(F.col("differ") & (F.col("uses") <= together))).repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(compare, "anchor long, around long, low long, high long")
    hot = saved(pieces(kinds.where(F.col("differ") & (F.col("uses") > together))), "frequent-surroundings")
    outlined = repeated(hot.mapInArrow(outline, "anchor long, around long, place long, whole boolean, key long"))
    met = saved(outlined.groupBy("anchor", "around", "place").agg(
        F.max("whole").alias("settled"), F.max(F.expr("whole and around = one")).alias("speaks")), "frequent-runs")
    settled = met.where("settled").select("anchor", "around", F.col("place").alias("low"), F.least(F.col("place") + STARTS - 1, F.lit(0)) + least)
    first, last = F.greatest("place", -F.col("left")), F.least(F.col("place") + STARTS - 1, F.lit(0), F.length("data") - F.col("left") - least)
    trimmed = hot.join(met.where("speaks or not settled"), ["anchor", "around"]).withColumns({"first": first, "last": last}).select(
        "anchor", "around", (-F.col("first")).alias("left"), F.expr(f"substring(data, int(first + left + 1), int(last - first + {least}))").alias("data"))
    spelled = saved(trimmed.mapInArrow(spell, "anchor long, around long, place long, key long"), "frequent-strings")
    counted = repeated(spelled).select("anchor", "around", F.col("place").alias("low"), (F.col("place") + least).alias("high")).union(settled)
    whole = kinds.where("places > 1").select("anchor", "around", (-F.col("left")).alias("low"), F.col("right").alias("high"))
    covered = saved(whole.unionByName(partly).unionByName(counted).groupBy("anchor", "around").agg(
        F.min("low").alias("low"), F.max("high").alias("high")), "repeated-surroundings")
    runs = saved(shared.join(covered, ["anchor", "around"]).groupBy("id", "row").agg(
        F.array_distinct(F.collect_list(F.struct((F.col("at") + F.col("low")).alias("first"), (F.col("at") + F.col("high")).alias("last")))
                         ).alias("runs")), "repeated-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sizes, spans, kept = [], [], []
                for text, runs in zip(part.column(1), part.column(2).to_pylist()):
                    data, merged = text.as_py().encode("utf-8", "replace"), []
                    for run in sorted((r["first"], r["last"]) for r in runs or []):
                        if merged and run[0] <= merged[-1][1]:
                            merged[-1] = (merged[-1][0], max(run[1], merged[-1][1]))
                        else:
                            merged.append(run)
                    borders = [0, *(x for run in merged for x in run), len(data)]
                    sizes.append(len(data))
                    spans.append([{"first": a, "last": b} for a, b in merged])
                    kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
                span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
                yield _table({"doc_id": (part.column(0), None), "n_bytes": (sizes, pa.int64()), "spans": (spans, span),
                              "kept": (kept, pa.binary())})

    return texts.join(runs, ["id", "row"], "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<first: long, last: long>>, kept binary")
