"""Pack documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripflow.llm.tokens import text_encoder

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, "
          "context long, step_group long")


@dataclass(frozen=True)
class Piece:
    """``length`` ids of one document from position ``start`` on."""

    length: int
    doc: int
    start: int


def pack_tiers(lengths: list[int], tiers: list[int]) -> tuple[dict[int, list[list[Piece]]], list[Piece]]:
    """Fill windows of the given sizes exactly with documents of the given lengths.

    A document longer than the largest tier gives whole windows of that size; what is
    left is routed to the smallest tier it fits.  Tiers are packed from long to short.
    A gap in a window takes the longest whole documents that fit from its own and the
    shorter tiers, then the beginning of the shortest document left, whose rest returns
    to its tier.  Returns the full windows of each tier, and the pieces (fewer ids in all
    than the smallest tier) that fill no window.
    """
    longest = tiers[-1]
    windows: dict[int, list[list[Piece]]] = {tier: [] for tier in tiers}
    waiting: list[tuple[int, int, int]] = []  # (length, doc, start), shortest first
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        windows[longest] += [[Piece(longest, doc, at)] for at in range(0, whole, longest)]
        if length > whole:
            waiting.append((length - whole, doc, whole))
    waiting.sort()
    left = sum(length for length, _, _ in waiting)
    for tier, shorter in zip(reversed(tiers), [*reversed(tiers[:-1]), 0]):
        # This tier's own documents open its windows; the last tier takes all that is left.
        while waiting and waiting[-1][0] > shorter and left >= tier:
            window, gap = [], tier
            while gap:
                fits = bisect_right(waiting, (gap, len(lengths), 0))
                if fits:
                    length, doc, start = waiting.pop(fits - 1)
                else:
                    whole, doc, start = waiting.pop(0)
                    length = gap
                    insort(waiting, (whole - gap, doc, start + gap))
                window.append(Piece(length, doc, start))
                gap -= length
            windows[tier].append(window)
            left -= tier
    return windows, [Piece(*x) for x in waiting]


def balanced_groups(windows: list[list[Piece]], size: int) -> list[int]:
    """A step group for each window, so that groups of ``size`` windows cost attention alike.

    Attention costs the square of a piece's length; windows are dealt in the order of
    their cost, back and forth over the groups.
    """
    groups = max(1, -(-len(windows) // size))
    order = np.argsort([-sum(p.length**2 for p in w) for w in windows], kind="stable")
    turn = np.arange(len(windows)) % (2 * groups)
    out = np.empty(len(windows), int)
    out[order] = np.minimum(turn, 2 * groups - 1 - turn)
    return out.tolist()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, tiers: tuple[int, ...] = (256, 512, 1024, 2048),
                   step_tokens: int = 32_768, block_tokens: int = 2_000_000) -> DataFrame:
    """Tokenize documents and pack every id into exactly one training sequence.

    Each task packs its own documents in blocks of about ``block_tokens`` ids, which
    bounds its memory; what fills no window moves on to the next block, and a task ends
    with at most one sequence that needs padding.  Sequences of one ``step_group`` have
    the same context size and hold ``step_tokens`` ids in all, with attention costs
    balanced among the groups of a block.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens`` (with the end id), ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id``, ``offset`` in the sequence, ``context`` (size to pad the sequence to)
    and ``step_group``.  A NULL text is an empty document: its end id alone.  Rows are packed
    one by one, also when they repeat a ``doc_id`` or have none.  Other columns are ignored;
    an empty table gives an empty result.
    """
    sizes = sorted(tiers)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        first = TaskContext.get().partitionId() << 40
        counts = {"sequence": first, "group": first}
        block: list[tuple[int | None, np.ndarray, int, int]] = []  # doc_id, ids, start of these ids, doc_tokens

        def rows(windows: list[list[Piece]], tier: int) -> Iterator[tuple]:
            groups = balanced_groups(windows, max(1, step_tokens // tier))
            for window, group in zip(windows, groups):
                offset = 0
                for p in window:
                    doc_id, ids, start, total = block[p.doc]
                    yield (doc_id, start + p.start, p.length, total, ids[p.start:p.start + p.length].astype("<u4").tobytes(),
                           counts["sequence"], offset, tier, counts["group"] + group)
                    offset += p.length
                counts["sequence"] += 1
            counts["group"] += max(groups, default=-1) + 1

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            windows, rest = pack_tiers([len(ids) for _, ids, _, _ in block], sizes)
            if last and rest:
                windows[sizes[-1]].append(rest)
            out = [row for tier in sizes for row in rows(windows[tier], tier)]
            block[:] = [(block[p.doc][0], block[p.doc][1][p.start:].copy(), block[p.doc][2] + p.start, block[p.doc][3])
                        for p in rest if not last]
            for at in range(0, len(out), 5_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[at:at + 5_000]), TYPES)], names=NAMES)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), encoder.dtype.type(end_id))
                block.append((doc_id, ids, 0, len(ids)))
                held += len(ids)
                if held >= block_tokens:
                    yield from packed(last=False)
                    held = sum(len(ids) for _, ids, _, _ in block)
        yield from packed(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
TYPES = [pa.binary() if name == "ids" else pa.int64() for name in NAMES]
