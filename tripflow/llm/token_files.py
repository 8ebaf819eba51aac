"""Compressed token files: canonical length-limited Huffman codes in independently readable blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.llm.tables import saved
from tripflow.llm.tokens import text_encoder

MAX_CODE_BITS = 20
CHECKPOINT_IDS = 128  # ids between two noted bit offsets
BLOCK_IDS = 1_000_000


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``limit`` bits; 0 for symbols that never occur.

    Package-merge: at each bit level the symbols are merged with pairs of the level
    below, and a symbol is as long as the number of levels at which it is chosen.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.int64)
    out = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        out[symbols] = 1
        return out
    if len(symbols) > 1 << limit:
        raise ValueError(f"{len(symbols)} symbols need codes of more than {limit} bits")
    levels, merged, ranks = [], weights, np.arange(len(weights))
    for _ in range(limit):
        levels.append(ranks)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        ranks = np.where(order < len(weights), order, -1)
        merged = both[order]
    chosen, lengths = 2 * len(symbols) - 2, np.zeros(len(symbols), np.uint8)
    for ranks in reversed(levels):
        leaves = int((ranks[:chosen] >= 0).sum())
        lengths[:leaves] += 1
        chosen = 2 * (chosen - leaves)
    out[symbols] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: consecutive numbers in the order of (length, symbol)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (lengths.max(initial=1).astype(np.int64) - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(spans) - spans) // spans
    return codes


def encode_ids(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Encode documents of ``sizes`` ids one after another, each from a new 32-bit word on.

    Returns the bytes, the first byte of each document and its end, and the bit offset, within
    its document, of every id.
    """
    bits = lengths[ids].astype(np.int64)
    starts = np.cumsum(bits) - bits
    first = np.cumsum(sizes) - sizes
    ends = np.append(starts, starts[-1:] + bits[-1:])
    doc_bits = ends[first + sizes] - ends[first]
    words = (doc_bits + 31) // 32
    word_ends = np.cumsum(words)
    within = starts - np.repeat(starts[first], sizes)
    at = within + np.repeat((word_ends - words) * 32, sizes)
    shifted = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    total = int(word_ends[-1]) + 1
    # Codes never overlap, so the sum of what falls into a 32-bit word is exact.
    packed = np.bincount(at >> 5, (shifted >> np.uint64(32)).astype(np.float64), total)
    packed += np.bincount((at >> 5) + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), total + 1)[:total]
    return packed[:-1].astype(">u4").tobytes(), np.append(0, word_ends) * 4, within


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every bit string as long as the longest code: 32 times the symbol it starts with, plus its length."""
    width = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    found = np.zeros(1 << width, np.uint32)
    filled = np.repeat(order << 5 | lengths[order], 1 << (width - lengths[order].astype(np.int64)))
    found[: len(filled)] = filled
    return found, width


def decode_ids(data: bytes, bit_offsets: np.ndarray, counts: np.ndarray, table: tuple) -> np.ndarray:
    """Decode ``counts[i]`` ids from each ``bit_offsets[i]`` on; all runs advance together."""
    entries, width = table
    words = np.frombuffer(data + bytes(8), ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    out = np.empty(int(counts.sum()), np.uint32)
    order = np.argsort(-counts, kind="stable")
    at, put, counts = bit_offsets[order].astype(np.int64), (np.cumsum(counts) - counts)[order], counts[order]
    for step in range(int(counts.max(initial=0))):
        if counts[-1] <= step:  # the shortest runs have ended
            live = int(np.searchsorted(-counts, -step))
            at, put, counts = at[:live], put[:live], counts[:live]
        peek = (pairs[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)).astype(np.int64) & ((1 << width) - 1)
        entry = entries[peek]
        out[put + step] = entry >> 5
        at = at + (entry & 31)
    return out


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenize documents and write their ids, compressed, in ascending ``doc_id`` order.

    ``path`` receives two Parquet tables: ``code`` holds the code length of each id, from the
    counts of the whole corpus, and ``blocks`` the encoded documents.  Part ``i`` of the blocks
    comes before part ``i + 1``; a block's ``first`` counts the ids before it in its part.  Every
    block can be decoded alone, from any of its bit-offset checkpoints.

    Each document ends with ``end_id``; a NULL text is that id alone.  Documents without
    ``doc_id`` come first, and those that share one stand side by side in any order.  Other
    columns are ignored; an empty table gives empty files.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = text_encoder(tokenizer), np.zeros(0, np.int64)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                ids = [x + end for x in encoder.encode_all(part.column(1))]
                found = np.bincount(np.frombuffer(b"".join(ids), encoder.dtype), minlength=len(total))
                found[: len(total)] += total
                total = found
                yield _batch({"doc_id": (part.column(0), None), "ids": (ids, pa.binary()), "counts": (pa.nulls(len(part), counts_type), None)})
        # One more row tells how often each id occurred in this task.
        seen = np.flatnonzero(total)
        pairs = [{"id": i, "count": n} for i, n in zip(seen.tolist(), total[seen].tolist())]
        yield _batch({"doc_id": ([None], pa.int64()), "ids": ([None], pa.binary()), "counts": ([pairs], counts_type)})

    kind = text_encoder(tokenizer).dtype
    counts_type = pa.list_(pa.struct([("id", pa.int64()), ("count", pa.int64())]))
    written = saved(docs.select("doc_id", "text").mapInArrow(
        tokenize, "doc_id long, ids binary, counts array<struct<id: long, count: long>>"), "token-ids")
    tokens = written.where("ids IS NOT NULL").select("doc_id", "ids")
    counted = written.select(F.inline("counts")).groupBy("id").agg(F.sum("count")).collect()
    counts = np.zeros(max((r[0] for r in counted), default=0) + 1, np.int64)  # as many as the vocabulary at most
    for id_, n in counted:
        counts[id_] = n
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                raw = [x.as_buffer() for x in part.column(1)]
                sizes = np.array([len(x) // kind.itemsize for x in raw], np.int64)
                data, ends, within = encode_ids(np.frombuffer(b"".join(raw), kind), sizes, lengths, codes)
                first = np.cumsum(sizes) - sizes
                marks = [within[a:a + n:CHECKPOINT_IDS].astype("<u4").tobytes() for a, n in zip(first, sizes)]
                yield _batch({"doc_id": (part.column(0), None), "n_tokens": (sizes, pa.int64()),
                              "bits": ([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                              "marks": (marks, pa.binary())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held, rows = 0, 0, []

        def block() -> pa.RecordBatch:
            ids, sizes, bits, marks = zip(*rows)
            return _batch({"first": ([before], pa.int64()), "doc_ids": ([ids], pa.list_(pa.int64())),
                           "sizes": ([sizes], pa.list_(pa.int64())), "bits": ([b"".join(bits)], pa.binary()),
                           "bytes": ([[len(x) for x in bits]], pa.list_(pa.int64())), "marks": ([b"".join(marks)], pa.binary())})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held += row[1]
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, rows = before + held, 0, []
        if rows:
            yield block()

    (
        # Encoding comes after the ordering, which reads its input twice.
        tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(lambda batches: blocks(encode(batches)), "first long, doc_ids array<long>, sizes array<long>, bits binary, bytes array<long>, marks binary")
        .select(F.spark_partition_id().alias("part"), "*").write.option("compression", "none").parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read what :func:`write_token_files` wrote: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8)
    stored = spark.read.parquet(f"{path}/blocks")
    parts = stored.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, n) -> a + n)")).alias("ids"))
    before = parts.select("part", (F.sum("ids").over(W.orderBy("part")) - F.col("ids")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for first, ids, sizes, bits, lens, marks in zip(*(c.to_pylist() for c in batch.columns)):
                sizes = np.array(sizes, np.int64)
                runs = -(-sizes // CHECKPOINT_IDS)
                counts = np.full(int(runs.sum()), CHECKPOINT_IDS)
                counts[np.cumsum(runs) - 1] = sizes - (runs - 1) * CHECKPOINT_IDS
                origin = np.repeat((np.cumsum(lens) - lens) * 8, runs)
                data = decode_ids(bits, origin + np.frombuffer(marks, "<u4"), counts, table).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                yield _batch({"doc_id": (ids, pa.int64()), "start": (first + ends - sizes, pa.int64()),
                              "n_tokens": (sizes, pa.int64()),
                              "ids": ([data[4 * (e - n):4 * e] for e, n in zip(ends, sizes)], pa.binary())})

    blocks = stored.join(F.broadcast(before), "part").select(
        (F.col("first") + F.col("before")).alias("first"), "doc_ids", "sizes", "bits", "bytes", "marks")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
