"""Benchmark hits against a scan with Python sets."""

import hashlib
import re
import string

import pytest

from tests.llm.helpers import by_id, documents, texts_of
from tripflow.llm.decontaminate import benchmark_hits
from tripflow.llm.queries import find_benchmark_leaks

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(texts: dict[int, str | None], items: list[tuple]) -> dict[int, tuple]:
    grams: dict[tuple, set] = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            grams.setdefault(tuple(found[at:at + size]), set()).add(str(item))
    out = {}
    for i, text in texts.items():
        found, hit, seen = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for at in range(len(found) - size + 1):
                if (gram := tuple(found[at:at + size])) in grams:
                    hit |= set(range(at, at + size))
                    seen |= grams[gram]
        out[i] = (len(found), len(hit), sorted(seen))
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = {i: (n, hit, len(seen), hashlib.sha256(",".join(seen).encode()).hexdigest(), hit > 0)
            for i, (n, hit, seen) in expected(texts_of(spark, folder), items).items()}
    got = {i: tuple(r)[1:] for i, r in by_id(find_benchmark_leaks(spark, folder)).items()}
    assert got == want
    assert any(r[-1] for r in want.values()) and not all(r[-1] for r in want.values())


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_odd_rows(spark, limit):
    ten = " ".join(f"w{i}" for i in range(10))
    items = [(1, f"{ten} w10 w11"), (2, "Short item"), (3, None), (4, "..."), (5, "short ITEM"), (None, ten)]
    texts = {1: f"a {ten} b", 2: f"{ten} w10 {ten} w10 w11", 3: "short, item! short item", 4: None, 5: "", 6: "é short",
             7: "item short " * 3_000}
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, gram string")
    got = by_id(benchmark_hits(documents(spark, texts), benchmark, broadcast_limit=limit))
    want = expected(texts, [x for x in items if x[0]])
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in got.items()} == want
    assert [tuple(s) for s in got[1].spans] == [(2, 11)] and got[4].spans == []
    assert all(sum(s.last - s.first + 1 for s in r.spans) == r.n_hit for r in got.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(documents(spark, {}), none).count() == 0
    assert [r.n_hit for r in benchmark_hits(documents(spark, {1: "a b"}), none).collect()] == [0]
