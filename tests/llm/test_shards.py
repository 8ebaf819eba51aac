"""Shards: the cut against every possible cut, and the laws of slots and groups."""

import zlib
from itertools import combinations_with_replacement

import pytest

from tests.llm.helpers import documents, texts_of
from tripflow.llm.queries import shard_corpus
from tripflow.llm.shards import contiguous_shards, minimax_cuts


@pytest.mark.parametrize("sizes", [[5, 1, 1, 1, 5, 2], [9], [3, 3, 3, 3, 3], [1, 100, 1, 1, 1, 1, 1], [2, 7, 1, 8, 2, 8, 1, 8]])
def test_largest_shard_is_as_small_as_possible(sizes):
    for shards in (1, 2, 3, 4):
        def largest(cuts, n=len(sizes)):
            return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, n]))

        best = min(largest(c) for c in combinations_with_replacement(range(len(sizes) + 1), shards - 1)) if shards > 1 else sum(sizes)
        cuts = minimax_cuts(sizes, shards)
        assert cuts[-1] == len(sizes) and largest(cuts[:-1]) == best


def check(rows, texts, shards):
    assert sorted((r.doc_id is None, r.doc_id) for r in rows) == sorted((i is None, i) for i, _ in texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    texts, rows = texts_of(spark, folder), shard_corpus(spark, folder).collect()
    check(rows, texts.items(), 16)
    home, sizes = {}, [0] * 16
    for r in rows:
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert home.setdefault(text, r.shard) == r.shard
        sizes[r.shard] += r.size
    assert max(abs(size - sum(sizes) / 16) for size in sizes) <= max(r.size for r in rows) * 2


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (None, None), (4, "long " * 60_000)]
    rows = contiguous_shards(documents(spark, texts), shards=3).collect()
    check(rows, texts, 3)
    assert len({r.shard for r in rows if r.size == 2}) == 1


def test_empty_table(spark):
    assert contiguous_shards(documents(spark, {})).count() == 0
