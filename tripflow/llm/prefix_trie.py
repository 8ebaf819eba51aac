"""Trie of conversations that start alike, with totals for every shared beginning.

Built after van Emde Boas: sequences are cut at half their height, the part above a cut is named,
and the trie above and the forests below are built side by side in the same way.  Afterwards the
totals of every lower forest are grafted onto the trie above it.  All cuts of one height are one
Spark job, so a conversation of n turns takes about 3 log2(n) jobs and is never held in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import ranked, saved, text_or_empty


class PrefixTrie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _prefix_names(turns: DataFrame, height: int) -> DataFrame:
    """Name the first ``length`` turns of every conversation, for every length; equal beginnings get equal names.

    ``turns`` has ``conv``, ``at`` (from 0), ``digest`` and ``size``.  A stretch of 2^k turns is named
    after its halves.  The beginning before a cut and the stretch after it then name the longer beginning.
    """
    stretches = [turns.select("conv", F.col("at").alias("stretch"), F.col("digest").alias("part"), "size")]
    while 2 ** len(stretches) <= height:
        first, second = (
            stretches[-1].where(F.col("stretch") % 2 == half).select(
                "conv", F.floor(F.col("stretch") / 2).alias("stretch"), F.col("part").alias(name), *size)
            for half, name, size in ((0, "upper", []), (1, "lower", ["size"])))
        both = F.sha2(F.concat("upper", "lower"), 256).alias("part")
        stretches.append(saved(first.join(second, ["conv", "stretch"]).select("conv", "stretch", both, "size"), "trie-stretches"))

    named: list[DataFrame] = []
    for k in reversed(range(len(stretches))):
        below = stretches[k].where(F.col("stretch") % 2 == 0).withColumn("cut", F.col("stretch") * 2**k)
        name = F.col("part")
        if named:
            below = below.join(_union(named).select("conv", F.col("length").alias("cut"), "name"), ["conv", "cut"], "left")
            name = F.when(F.col("cut") == 0, name).otherwise(F.sha2(F.concat("name", "part"), 256))
        named.append(saved(below.select("conv", (F.col("cut") + 2**k).alias("length"), name.alias("name"), "size"), "trie-names"))
    return _union(named)


def _graft(own: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """Add up ``leaves`` and ``saved`` over every node's subtree.

    With cuts ``half`` apart, the totals of the forest below each cut go to all nodes above it, up to the
    next cut.  Any conversation through the forest leads to these nodes: ``via`` keeps one.
    """
    parts, half = [own], 1
    while half < height:
        forests = (
            _union(parts).where(F.col("depth") % (2 * half) == half)
            .groupBy("parent", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("via").alias("via"))
            .select("leaves", "saved", "via", (F.col("depth") / half - 1).cast("long").alias("above"))
        )
        above = paths.select(F.col("conv").alias("via"), F.floor(F.col("depth") / half).alias("above"), "name", "parent", "depth")
        grafted = (
            above.join(forests, ["via", "above"]).groupBy("name", "parent", "depth")
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("via").alias("via"))
        )
        parts.append(saved(grafted, "trie-grafts"))
        half *= 2
    return _union(parts).groupBy("name").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie over the turns (``conv_id``, ``turn``, ``role``, ``text``) of all conversations.

    ``nodes`` has one row per distinct beginning, the empty one included: ``name``, ``conv_id`` (its smallest
    member), ``depth`` in turns, ``parent_conv_id`` (NULL at the root), ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_tokens``: the characters that storing each turn of the subtree once would save.
    ``ends`` has every conversation's ``conv_id`` with the ``name`` of the node that it ends in.

    Turns are ordered by ``turn``, NULL first; those that share a number, by a digest of their content,
    and repeated rows are turns of their own.  A NULL role or text counts as empty.  Rows without a ``conv_id``
    are left out.  ``conversations`` may name further ones (``conv_id``) without any turn.  Other columns
    are ignored; without conversations the trie is empty.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    content = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").alias("conv"), "turn", F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256).alias("digest"),
        F.char_length(text).cast("long").alias("size"))
    placed = ranked(content, "conv", ["turn", "digest"], "trie-turns").select(
        "conv", (F.col("rank") + 1).cast("long").alias("at"), "digest", "size")
    # The root is a turn that all conversations start with.
    members = placed.where("at = 1").select("conv")
    if conversations is not None:
        members = members.union(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    start = members.select("conv", F.lit(0).cast("long").alias("at"), F.lit("root").alias("digest"), F.lit(0).cast("long").alias("size"))
    placed = saved(placed.unionByName(start), "trie-turns")
    height = (placed.agg(F.max("at")).first()[0] or 0) + 1

    names = _prefix_names(placed, height)
    parents = names.select("conv", F.col("length").alias("depth"), F.col("name").alias("parent"))
    paths = saved(names.withColumn("depth", F.col("length") - 1).join(parents, ["conv", "depth"], "left")
                  .select("conv", "depth", "name", F.coalesce("parent", F.lit("")).alias("parent"), "size"), "trie-paths")

    nodes = saved(paths.groupBy("name", "parent", "depth", "size").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")),
                  "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select("name", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.col("conv_id").alias("via"))
    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.join(above, "parent", "left").join(_graft(own, paths, height), "name").select(
        "name", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = paths.groupBy("conv").agg(F.max("depth").alias("depth"))
    return PrefixTrie(result, paths.join(last, ["conv", "depth"]).select(F.col("conv").alias("conv_id"), "name"))


def id_list_digests(ids: DataFrame, group: str, number: str) -> DataFrame:
    """SHA-256 of each group's numbers, ascending and joined by commas, as column ``sha256``.

    Numbers are joined within stretches of 65,536 first.  The stretches of a group then pass through its hash
    one after the other, so the size of a group doesn't matter for memory.
    """
    pieces = ids.groupBy(group, F.floor(F.col(number) / 65536).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list(number)).cast("array<string>"), ",").alias("piece"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for name, piece in zip(batch[group].to_pylist(), batch["piece"].to_pylist()):
                if running is not None and name == current:
                    running.update(b"," + piece.encode())
                    continue
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = name, sha256(piece.encode())
            yield pa.RecordBatch.from_pydict({group: [d[0] for d in done], "sha256": [d[1] for d in done]}, columns)
        if running is not None:
            yield pa.RecordBatch.from_pydict({group: [current], "sha256": [running.hexdigest()]}, columns)

    columns = pa.schema([(group, pa.string()), ("sha256", pa.string())])
    ordered = pieces.repartition(group).sortWithinPartitions(group, "stretch")
    return ordered.mapInArrow(digests, f"{group} string, sha256 string")
