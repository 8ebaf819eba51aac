"""The trie against one built turn by turn from dictionaries.  All turns are made up for the test."""

import hashlib
import random

from tripflow.llm.prefix_trie import id_list_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth int, parent string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        under = [other for other in members if other[:len(node)] == node]
        leaves = [u for u in under if not any(len(o) == len(u) + 1 and o[:-1] == u for o in under)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1]) for u in under if u)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(u) == len(node) + 1 for u in under), len(leaves), saved))
    return rows


def built(spark, conversations, turnless=True):
    rows = [(c, t, *turn, "x", 1, "p") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if turnless else None
    return prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)


def nodes(trie) -> list[tuple]:
    return [tuple(r)[1:] for r in trie.nodes.collect()]


def test_shared_beginnings_of_all_lengths(spark):
    choose = random.Random(7)
    conversations = {c: [("user", choose.choice(["a", "bé", ""])) for _ in range(choose.randrange(6))] for c in range(60)}
    conversations[60] = [("user", "a")] * 37
    conversations[61] = [("user", "a")] * 36 + [("assistant", "a")]
    trie = built(spark, conversations)
    got = nodes(trie)
    assert len(got) == len(set(got)) and set(got) == expected(conversations)
    depths = {r.name: r.depth for r in trie.nodes.collect()}
    assert {r.conv_id: depths[r.name] for r in trie.ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_missing_values_repeated_turns_and_rows_without_conversation(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "b")]
    trie = prefix_trie(spark.createDataFrame([(*r, "x", 1, "p") for r in rows], SCHEMA))
    assert set(nodes(trie)) == expected({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]})


def test_empty_table_and_turnless_conversation(spark):
    assert nodes(built(spark, {}, turnless=False)) == []
    assert nodes(built(spark, {5: []})) == [(5, 0, None, 1, 0, 1, 0)]


def test_digests_of_long_id_lists(spark):
    ids = {"a": range(0, 500_000, 3), "b": [70_000, 5], "c": [-1, 3]}
    table = spark.createDataFrame([(g, i) for g, many in ids.items() for i in many], "g string, i long")
    got = {r.g: r.sha256 for r in id_list_digests(table.repartition(5), "g", "i").collect()}
    assert got == {g: hashlib.sha256(",".join(map(str, sorted(many))).encode()).hexdigest() for g, many in ids.items()}
