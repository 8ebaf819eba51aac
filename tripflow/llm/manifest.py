"""Merkle manifest of a data set: one root digest vouches for every row, and a short proof checks a single one.

Rows are the leaves of one tree per group (such as a source); the groups' roots are the leaves of a
last tree, whose root stands for the whole data set.  The manifest stores each inner node under its
digest, with the digests of its children.  A row's proof is found by descending from the root to its
leaf and keeping the children passed by.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.tables import ranked, saved

CHILDREN = 3

NODES = "tree string, block long, digest string, children array<string>, top boolean"
STEPS = "array<struct<place: int, others: array<string>>>"


def field(value: Column) -> Column:
    """A value as text that cannot run into its neighbours: its UTF-8 length, a colon and itself; NULL is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a row's values."""
    return F.sha2(F.concat(*map(field, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root only if the leaf is unchanged."""

    def parent(digest: Column, step: Column) -> Column:
        left = F.slice(step["others"], F.lit(1), step["place"])
        right = F.slice(step["others"], step["place"] + 1, F.lit(CHILDREN))
        return F.sha2(F.concat(F.array_join(left, ""), digest, F.array_join(right, "")), 256)

    return F.aggregate(proof, leaf, parent)


@dataclass(frozen=True)
class Tier:
    """Some levels of every tree: the digests they start from and the nodes above these, by block."""

    entries: DataFrame  # tree, rank, digest, size (of the tree at this height), block
    nodes: DataFrame


@dataclass(frozen=True)
class Manifest:
    leaves: DataFrame  # the rows' key, group and leaf digest, with their place: tree and rank
    groups: list[Tier]
    top: list[Tier]
    root: str | None
    block: int


def _node_maker(levels: int) -> Callable[[tuple, pa.Table], pa.Table]:
    columns = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("digest", pa.string()),
                         ("children", pa.list_(pa.string())), ("top", pa.bool_())])

    def nodes(key: tuple, block: pa.Table) -> pa.Table:
        """Join the digests of one block, every ``CHILDREN`` consecutive ones, until one is left."""
        tree, number = (k.as_py() for k in key)
        level = [d for _, d in sorted(zip(block["rank"].to_pylist(), block["digest"].to_pylist()))]
        # The blocks of a larger tree all rise by the same number of levels, however short the last one is.
        whole = block["size"][0].as_py() <= CHILDREN**levels
        made, risen = {}, 0
        while len(level) > 1 if whole else risen < levels:
            runs = [level[i:i + CHILDREN] for i in range(0, len(level), CHILDREN)]
            level = [sha256("".join(run).encode()).hexdigest() for run in runs]
            made |= zip(level, runs)
            risen += 1
        made.setdefault(level[0], None)
        rows = [{"tree": tree, "block": number, "digest": d, "children": c, "top": d == level[0]} for d, c in made.items()]
        return pa.Table.from_pylist(rows, columns)

    return nodes


def _tiers(leaves: DataFrame, levels: int) -> list[Tier]:
    """Build all trees over ``tree, rank, digest``, so many levels at a time."""
    width = CHILDREN**levels
    sizes = leaves.groupBy("tree").agg(F.max("rank").alias("last"))
    entries = saved(leaves.join(sizes, "tree").select("tree", "rank", "digest", (F.col("last") + 1).alias("size")), "manifest-entries")
    tiers = []
    while largest := entries.agg(F.max("size")).first()[0]:
        entries = entries.withColumn("block", F.floor(F.col("rank") / width))
        nodes = saved(entries.groupBy("tree", "block").applyInArrow(_node_maker(levels), NODES), "manifest-nodes")
        tiers.append(Tier(entries, nodes))
        if largest <= width:
            break
        higher = entries.where((F.col("size") > width) & (F.col("rank") % width == 0)).select("tree", "block", "size")
        entries = saved(nodes.where("top").join(higher, ["tree", "block"]).select(
            "tree", F.col("block").alias("rank"), "digest", F.ceil(F.col("size") / width).alias("size")), "manifest-entries")
    return tiers


def _whole(tier: Tier, width: int) -> DataFrame:
    """``tree`` and ``block`` of the trees whose root lies in this tier."""
    return tier.entries.where((F.col("rank") == 0) & (F.col("size") <= width)).select("tree", "block")


def _roots(tiers: list[Tier], width: int) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    parts = [tier.nodes.where("top").join(_whole(tier, width), ["tree", "block"]) for tier in tiers]
    roots = parts[0]
    for part in parts[1:]:
        roots = roots.unionByName(part)
    return roots.select("tree", "digest")


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                   group: str = "source", key: str = "doc_id", levels: int = 6) -> Manifest:
    """Build the trees over all rows of a table.

    ``columns`` are what a leaf vouches for.  Rows of one group are ordered by ``key``, NULL
    first, then by digest, so repeated rows are leaves of their own; groups are ordered by their
    UTF-8 bytes, NULL first.  One task joins ``levels`` levels of a tree at a time, so a block of at
    most ``CHILDREN ** levels`` leaves.  Other columns are ignored.  An empty table has no root.
    """
    width = CHILDREN**levels
    rows = docs.select(F.col(key).alias("key"), field(F.col(group)).alias("tree"), F.col(group).cast("string").alias("group"),
                       row_digest(*(F.col(c) for c in columns)).alias("digest"))
    leaves = saved(ranked(rows, "tree", ["key", "digest"], "manifest-leaves"), "manifest-leaves")
    groups = _tiers(leaves.select("tree", "rank", "digest"), levels)
    if not groups:
        return Manifest(leaves, [], [], None, width)
    names = leaves.where("rank = 0").select("tree", "group")
    ordered = ranked(_roots(groups, width).join(names, "tree").withColumn("all", F.lit("")), "all", ["group"], "manifest-groups")
    subroots = saved(ordered.select(F.lit("").alias("tree"), "rank", "digest", F.col("tree").alias("member")), "manifest-groups")
    top = _tiers(subroots.select("tree", "rank", "digest"), levels)
    top[0] = Tier(top[0].entries.join(subroots.select("rank", "member"), "rank"), top[0].nodes)
    return Manifest(leaves, groups, top, _roots(top, width).first().digest, width)


def _descend(nodes: pa.Table, entries: pa.Table) -> pa.Table:
    """Add to every entry of one block its way up: ``proof`` through this block, then on from the block's top.

    The digits of an entry's rank, to the base of ``CHILDREN``, choose the child at each level.
    """
    children = dict(zip(nodes["digest"].to_pylist(), nodes["children"].to_pylist()))
    top = nodes["top"].to_pylist().index(True)
    start, above = nodes["digest"][top].as_py(), nodes["above"][top].as_py() or []
    height, below = 0, start
    while children.get(below):
        below, height = children[below][0], height + 1
    proofs = []
    for rank in entries["rank"].to_pylist():
        digest, passed = start, []
        for level in reversed(range(height)):
            run, place = children[digest], rank // CHILDREN**level % CHILDREN
            passed.append({"place": place, "others": run[:place] + run[place + 1:]})
            digest = run[place]
        proofs.append(passed[::-1] + above)
    step = pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))])
    subroot = pa.array([nodes["subroot"][top].as_py() or start] * len(proofs), pa.string())
    return entries.append_column("proof", pa.array(proofs, pa.list_(step))).append_column("subroot", subroot)


def _ways_up(tiers: list[Tier], above_roots: DataFrame | None, leaves: DataFrame, width: int) -> DataFrame:
    """Descend all trees from their roots; ``leaves`` are the first tier's entries with any columns of their own."""
    spark = leaves.sparkSession
    above = spark.createDataFrame([], f"tree string, block long, above {STEPS}, subroot string")
    for tier, entries in reversed([*zip(tiers, [leaves, *(t.entries for t in tiers[1:])])]):
        starts = above
        if above_roots is not None:  # trees whose root lies in this tier
            starts = above.unionByName(_whole(tier, width).join(above_roots, "tree"))
        nodes = tier.nodes.join(starts.withColumn("top", F.lit(True)), ["tree", "block", "top"], "left")
        schema = T.StructType([*entries.schema, *T.StructType.fromDDL(f"proof {STEPS}, subroot string")])
        found = nodes.groupBy("tree", "block").cogroup(entries.groupBy("tree", "block")).applyInArrow(_descend, schema)
        above = found.select("tree", F.col("rank").alias("block"), F.col("proof").alias("above"), "subroot")
    return found


def membership_proofs(manifest: Manifest) -> DataFrame:
    """One row per row of the table: ``key``, ``leaf``, ``subroot`` (its group's root), ``root`` and ``proof``.

    ``proof`` lists, from the leaf up to the root, the other digests of each run and the place of the
    row's own among them.  Leaves below one node descend together, and each block of
    them is one small group, so no group of the table loads one task.
    """
    leaves = manifest.leaves.select("key", F.col("digest").alias("leaf"), "tree", "rank", F.floor(F.col("rank") / manifest.block).alias("block"))
    result = ["key", "leaf", "subroot", F.lit(manifest.root).alias("root"), "proof"]
    if not manifest.groups:
        return leaves.withColumns({"subroot": F.lit(None).cast("string"), "proof": F.lit(None).cast(STEPS)}).select(*result)
    groups = _ways_up(manifest.top, None, manifest.top[0].entries, manifest.block)
    above = groups.select(F.col("member").alias("tree"), F.col("proof").alias("above"), F.lit(None).cast("string").alias("subroot"))
    return _ways_up(manifest.groups, saved(above, "manifest-group-proofs"), leaves, manifest.block).select(*result)
