"""Split a corpus into shards of nearly equal size without parting equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripflow.llm.tables import saved, text_or_empty


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End positions of ``shards`` contiguous runs of ``sizes`` whose largest sum is as small as possible.

    Binary search over the capacity; a capacity is feasible if filling shards
    greedily up to it uses no more than ``shards`` of them.  Within the smallest one, each
    run ends as near as it can to an equal share of what is left.
    """
    ends = list(accumulate(sizes, initial=0))

    def cuts(capacity: int) -> list[int]:
        out, at = [], 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            out.append(at)
        return out

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle)[-1] == len(sizes) else (middle + 1, high)
    earliest = [len(sizes)]  # where the runs after each cut can still hold the rest
    for _ in range(shards - 1):
        earliest.append(max(bisect_left(ends, ends[earliest[-1]] - low), 0))
    out, at = [], 0
    for left, least in zip(range(shards, 0, -1), reversed(earliest)):
        share = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, share)
        if near and share - ends[near - 1] < ends[near] - share:
            near -= 1
        at = min(max(near, least, at), bisect_right(ends, ends[at] + low) - 1)
        out.append(at)
    return out


def contiguous_shards(docs: DataFrame, shards: int = 16, group_bits: int = 16, salts: int = 256) -> DataFrame:
    """Assign every document to one of ``shards`` shards, balanced by UTF-8 bytes.

    Documents are ordered by a hash of their text.  All texts whose hash starts
    with the same ``group_bits`` bits form one atomic group, so equal texts always
    share a shard and the driver plans over at most ``2 ** group_bits`` sizes, however
    large the table.  Slots number the rows of a shard from 0 without gaps; they are
    counted within salted parts of a group, so copies of one text spread over tasks.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot``.  NULL texts count as empty.  Rows repeated with one ``doc_id``, NULL
    included, each get a slot of their own.  Other columns are ignored; an empty table
    gives an empty result.
    """
    text = text_or_empty("text")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - group_bits).alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    )
    parts = saved(rows.groupBy("group", "salt").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")),
                  "shard-groups")
    groups = parts.groupBy("group").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    sizes = sorted((r.group, r.bytes) for r in groups.collect())
    cuts = minimax_cuts([size for _, size in sizes], shards)
    last_groups = [sizes[end - 1][0] if end else -1 for end in cuts[:-1]]
    shard = sum((F.when(F.col("group") > last, 1).otherwise(0) for last in last_groups), F.lit(0)).cast("int")

    # Rows before a part: in earlier groups of its shard, then in earlier salts of its group.
    by_shard = W.partitionBy("shard").orderBy("group")
    by_group = W.partitionBy("group").orderBy("salt")
    before = groups.withColumn("shard", shard).select(
        "group", "shard", (F.sum("rows").over(by_shard) - F.col("rows")).alias("before_group"))
    first = parts.withColumn("before_part", F.sum("rows").over(by_group) - F.col("rows")).join(before, "group").select(
        "group", "salt", "shard", (F.col("before_group") + F.col("before_part")).alias("first_slot"))
    in_part = F.row_number().over(W.partitionBy("group", "salt").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", in_part).join(first, ["group", "salt"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))
