"""Near-duplicate classes from order-aware MinHash sketches, verified by banded alignment."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import saved

WINDOW = 5  # words
BINS = 256

# Lower-cased ASCII letters, digits and all bytes of non-ASCII characters make words; the rest separates them.
WORD_BYTES = np.array([b + 32 * (65 <= b <= 90) if b > 127 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word, in text order."""
    chars = WORD_BYTES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    at = np.flatnonzero(chars)
    if not len(at):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    sizes = np.diff(first, append=len(at))
    powers = np.cumprod(np.full(int(sizes.max()), 0x100000001B3, np.uint64))
    within = np.arange(len(at)) - np.repeat(first, sizes)
    return _mix(np.add.reduceat(chars[at] * powers[within], first))


def windows(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, in text order; a shorter text is one run."""
    run = min(WINDOW, len(words))
    out = np.zeros(len(words) - run + 1 if run else 0, np.uint64)
    for k in range(run):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - run + 1 + k]
    return _mix(out)


def numbered(found: np.ndarray) -> np.ndarray:
    """Windows hashed with the number of their occurrence in the text, so that repeats count."""
    order = np.argsort(found, kind="stable")
    new = np.diff(found[order], prepend=found[order[:1]] + np.uint64(1)) != 0
    occurrence = np.empty(len(found), np.uint64)
    place = np.arange(len(found))
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return _mix(found + occurrence * np.uint64(0xA0761D6478BD642F))


def sketch_keys(found: np.ndarray, sketches: int, minima: int) -> np.ndarray:
    """One key for each sketch: the ``minima`` smallest numbered windows by the sketch's own hash, in text order."""
    labelled = numbered(found)
    keys = np.empty(sketches, np.uint64)
    seeds = np.arange(1, sketches + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
    for k, seed in enumerate(seeds):
        hashed = _mix(labelled + seed)
        least = np.argpartition(hashed, minima)[:minima] if len(hashed) > minima else np.arange(len(hashed))
        key = np.uint64(k)
        for x in labelled[np.sort(least)]:
            key = np.uint64((int(key) * 0x100000001B3 + int(x)) & 0xFFFFFFFFFFFFFFFF)
        keys[k] = key
    return keys.view(np.int64)


def aligned_words(a: list[int], b: list[int], back: int, ahead: int, rows: int = 4096) -> int:
    """Most words that an alignment keeps in order while ``b`` is at most ``back`` behind or ``ahead`` before ``a``.

    A bit of ``flat`` stands for each word of ``b`` within the band.  It is cleared where the best
    alignment up to that word keeps one word more than up to the word before.  One addition
    updates all of them for the next word of ``a``, and the band moves on every ``rows`` words.
    """
    kept = low = high = flat = 0
    for start in range(0, len(a), rows):
        passed = min(max(start - back, 0), len(b)) - low
        kept += passed - (flat & ((1 << passed) - 1)).bit_count()
        low, end = low + passed, min(start + rows + ahead, len(b))
        flat = flat >> passed | ((1 << end - high) - 1) << high - low
        high, inside = end, (1 << end - low) - 1
        places: dict[int, int] = {}
        for at, word in enumerate(b[low:high]):
            places[word] = places.get(word, 0) | 1 << at
        for word in a[start:start + rows]:
            if word in places:
                met = flat & places[word]
                flat = (flat + met | flat - met) & inside
    return kept + high - low - flat.bit_count()


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether an alignment keeps at least the share ``least`` of all words of two texts.

    With ``kept`` words aligned, the share is ``kept / (len(a) + len(b) - kept)``.  The band starts narrow,
    which is enough for most copies however long they are, and widens to what texts of that share can drift apart.
    """
    need = int(np.ceil(least * (len(a) + len(b)) / (1 + least) - 1e-9))
    if min(len(a), len(b)) < need:
        return False
    x, in_a = np.unique(a, return_counts=True)
    y, in_b = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if np.minimum(in_a[i], in_b[j]).sum() < need:
        return False
    back, ahead, band = len(a) - need, len(b) - need, 512
    a, b = a.tolist(), b.tolist()
    while aligned_words(a, b, min(back, band), min(ahead, band)) < need:
        if band >= max(back, ahead):
            return False
        band *= 8
    return True


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, from undirected ``a``, ``b`` links.

    Alternates the large-star and small-star steps, which halve the distances to the smallest
    member without gathering a node's neighbours.  Returns ``node`` and ``root``.
    """
    def star(edges: DataFrame, both: bool) -> DataFrame:
        """Tie each node's larger neighbours (or else its smaller ones and itself) to the smallest one."""
        if both:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        tied = edges.join(least, "a")
        out = tied.where("b > a").select("b", "root") if both else tied.select("b", "root").unionByName(
            tied.select(F.col("a").alias("b"), "root"))
        return out.where("b > root").distinct().select(F.col("b").alias("a"), F.col("root").alias("b"))

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
        edges = saved(star(star(edges, both=True), both=False), "links")


def word_counts(words: np.ndarray) -> bytes:
    """How many words of a text fall into each of ``BINS`` bins, at most 255."""
    return np.minimum(np.bincount((words >> np.uint64(20)).astype(np.int64) % BINS, minlength=BINS), 255).astype(np.uint8).tobytes()


def possible_partners(key: tuple, rows: pd.DataFrame, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of a tile outside its largest class, the places of texts of other classes that may be similar, likeliest first.

    Two texts have at most as many words in common as their :func:`word_counts` have, so no similar pair is left out.
    A pair that meets in several buckets only counts in that of its first common key.
    """
    root, size, part = (rows[c].to_numpy() for c in ("root", "size", "part"))
    keys = np.stack(rows["keys"].to_numpy())
    counts = np.frombuffer(b"".join(rows.words), np.uint8).reshape(-1, BINS)
    uncounted = size - counts.sum(axis=1, dtype=np.int64)
    classes, sizes = np.unique(root, return_counts=True)
    apart = root != classes[sizes.argmax()]
    for at in np.flatnonzero(apart):
        other = (root != root[at]) & (np.minimum(size, size[at]) >= similarity * np.maximum(size, size[at]) - 1e-6)
        other[at:] &= ~apart[at:]
        if key[1] != key[2]:
            other &= part != part[at]
        other = np.flatnonzero(other)
        other = other[keys[at][(keys[other] == keys[at]).argmax(axis=1)] == key[0]]
        common = np.minimum(counts[other], counts[at]).sum(axis=1, dtype=np.int64) + np.minimum(uncounted[other], uncounted[at])
        share = common / (size[other] + size[at])
        likeliest = np.argsort(-share, kind="stable")
        yield at, other[likeliest[share[likeliest] >= similarity / (1 + similarity) - 1e-9]]


def links_between_classes(members: DataFrame, content: DataFrame, similarity: float, block: int = 1_000) -> DataFrame:
    """Links ``a``, ``b`` that join all classes with similar texts in one bucket.

    ``members`` has ``key``, ``node``, ``root`` (its class), ``size``, ``words`` and ``keys`` (all keys of the text), and ``content`` has
    ``node`` and ``text``.  Large buckets are cut into blocks, and each task looks at a tile of two of them.  Only texts with a possible partner
    are read.  They are aligned where they meet, and a pair whose classes are already joined there is passed over, so a tile
    gives fewer links than it has texts, however many of them are similar.
    """
    def with_partners(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        for at, others in possible_partners(key, rows, similarity):
            found[others] = True
            found[at] |= len(others) > 0
        return rows[found]

    def joined(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        node, root, hashed = rows.node.to_numpy(), rows.root.to_numpy(copy=True), [word_hashes(text or "") for text in rows.text]
        links = []
        for at, others in possible_partners(key, rows.assign(root=root.copy()), similarity):
            for other in others:
                if root[at] != root[other] and similar(hashed[at], hashed[other], similarity):
                    root[root == root[other]] = root[at]
                    links.append((node[at], node[other]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    parts = members.groupBy("key").agg(F.ceil(F.count("*") / block).alias("parts"))
    tiles = members.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tile = ["key", F.least("part", "with"), F.greatest("part", "with")]
    likely = saved(tiles.groupBy(*tile).applyInPandas(with_partners, tiles.schema), "possible-partners")
    return saved(likely.join(content.hint("merge"), "node").groupBy(*tile).applyInPandas(joined, "a long, b long"), "class-links")


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, sketches: int = 16, minima: int = 2) -> DataFrame:
    """Put documents into classes of near-duplicates: equal, or linked by an alignment that keeps ``similarity`` of their words.

    Texts with the same words are taken together first.  Every other text gets ``sketches``
    keys, each made of the ``minima`` least of its five-word windows in text order; texts that share a key are
    compared with the key's leader, the member that shares keys with most other texts, which in a group of edited
    copies is their common origin.  So a group of copies costs about as many comparisons as it has members,
    whatever its size.  Members still in different classes are then compared with each other wherever their words may be
    enough alike, until no two classes of a key have similar texts.  All matches are verified by aligning the texts, and
    classes are the connected components of the links.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class) and ``kept`` (true for
    that document).  NULL texts count as empty.  Texts without words are near-duplicates only if
    identical.  A row without ``doc_id`` only joins texts with the same words, and is kept if its class
    has no ``doc_id`` at all.  Rows repeated with one ``doc_id`` share their fate.  Other columns are
    ignored; an empty table gives an empty result.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, sizes, counts, keys = [], [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                words = word_hashes(text)
                prints.append(hashlib.blake2b(words.tobytes() or text.encode("utf-8", "replace"), digest_size=16,
                                              person=b"words" if len(words) else b"text").digest())
                sizes.append(len(words))
                counts.append(word_counts(words))
                keys.append(sketch_keys(windows(words), sketches, minima) if len(words) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.binary()), pa.array(sizes, pa.int32()), pa.array(counts, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "print", "size", "words", "keys"])

    rows = saved(docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, print binary, size int, words binary, keys array<long>"), "sketches")
    texts = saved(rows.groupBy("print", "size", "words", "keys").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "distinct-texts")

    keyed = texts.where("node is not null").select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(keyed.join(shared, "key"), "shared-keys")
    central = members.groupBy("node").agg(F.sum("members").alias("weight"))
    # All later comparisons read their texts from here.  Joins with texts are shuffled at every size, as no task could hold a large corpus' ids.
    content = saved(docs.select(F.col("doc_id").alias("node"), "text").join(
        central.select("node").hint("shuffle_hash"), "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [similar(word_hashes(a.as_py() or ""), word_hashes(b.as_py() or ""), similarity)
                    for a, b in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(same, pa.bool_())], names=["a", "b", "same"])

    leaders = members.join(central, "node").groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("node")).alias("least"))).alias("leader")).select("key", (-F.col("leader.least")).alias("leader"))
    led = members.join(leaders, "key").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).where("a < b").distinct()
    sizes = texts.select("node", "size")
    # Texts whose lengths alone rule out that they are similar are not read.
    close = saved(led.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b").where(
        F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-6).select("a", "b"), "pairs")
    with_texts = close.join(content.toDF("a", "text_a").hint("merge"), "a").join(
        content.toDF("b", "text_b").hint("merge"), "b").select("a", "b", "text_a", "text_b")
    matched = saved(with_texts.mapInArrow(compare, "a long, b long, same boolean"), "compared").where("same").select("a", "b")

    linked = connected_components(matched)
    classed = members.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = classed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    undecided = saved(classed.join(mixed.select("key"), "key", "left_semi").select("key", "node", "root").join(
        texts.select("node", "size", "words", "keys"), "node"), "undecided")
    linked = connected_components(links_between_classes(undecided, content, similarity).unionByName(
        linked.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))))
    classes = saved(
        texts.join(linked, "node", "left").where("copies > 1 or root is not null")
        .select("print", F.coalesce("root", "node").alias("class_id")), "near-classes")
    return rows.select("doc_id", "print").join(classes, "print", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
