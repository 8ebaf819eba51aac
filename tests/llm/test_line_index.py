"""Common lines against a count in plain Python, and an index that forgets documents."""

import random
import re
import string
from collections import Counter

import pytest

from tests.llm.helpers import documents, texts_of
from tripflow.llm import line_index
from tripflow.llm.line_index import _Filter, add_documents, cut_common_lines, empty_index, remove_documents
from tripflow.llm.queries import drop_common_lines
from tripflow.session import run_dir

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)


def expected(texts: list[tuple], least: int) -> list[tuple]:
    held = Counter(k for _, text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    rows = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < least]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(rows, key=repr)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def folder(spark) -> str:
    return f"{run_dir(spark, 'line-index')}/index"


ODD = [(i, f"Menu\n own {i}\n\t HOME \r\n\n\n{'É' * (i % 2)}é") for i in range(6)] + [
    (6, None), (7, ""), (7, ""), (8, "menu"), (8, "menu"), (None, "Home\n\x0bhome\x0c\nx"), (9, "\n".join(["a"] * 30_000) + "\nmenu")]


@pytest.mark.parametrize("least", [1, 2, 6])
@pytest.mark.parametrize("filter_bytes", [0, line_index.FILTER_BYTES])
def test_odd_rows_with_and_without_filters(spark, monkeypatch, least, filter_bytes):
    monkeypatch.setattr(line_index, "FILTER_BYTES", filter_bytes)
    docs = documents(spark, ODD)
    index = add_documents(empty_index(spark, folder(spark), least), docs, folder(spark))
    assert found(cut_common_lines(docs, index)) == expected(ODD, least)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.doc_id: (r.n_lines, r.n_dropped) for r in drop_common_lines(spark, tables).collect()}
    assert got == {i: (n, dropped) for i, n, dropped, _ in expected(list(texts_of(spark, tables).items()), 10)}


def test_removed_documents_leave_no_trace(spark):
    first, second = documents(spark, ODD[:5]), documents(spark, ODD[5:])
    before = add_documents(empty_index(spark, folder(spark), 3, shards=2), first, folder(spark))
    after = remove_documents(add_documents(before, second, folder(spark)), second, folder(spark))
    held = [sorted(tuple(r) for r in i.counts().where("docs > 0").select("a", "b", "docs").collect()) for i in (before, after)]
    assert held[0] == held[1]
    assert found(cut_common_lines(first, after)) == expected(ODD[:5], 3)
    marks = [sorted((r.shard, sum(map(bool, memoryview(r.slots).cast("H")))) for r in i.filters().collect()) for i in (before, after)]
    assert [m for m in marks[0] if m[1]] == [m for m in marks[1] if m[1]]
    with pytest.raises(Exception, match="never added"):
        remove_documents(before, second, folder(spark))


def test_filter_grows_and_forgets():
    choose = random.Random(3)
    lines = [(choose.getrandbits(64) - 2**63, choose.getrandbits(64) - 2**63) for _ in range(5000)]
    held = _Filter([])
    for line in lines:
        held.add(*line)
    assert len(held.parts) > 2 and sum(map(bool, b"".join(p.tobytes() for p in held.parts))) > 5000

    def holds(a, b):
        return any(mark in part[i * 4:i * 4 + 4] for part in held.parts for mark, *two in [held.places(part, a, b)] for i in two)

    assert all(holds(*line) for line in lines)
    for line in lines:
        held.remove(*line)
    assert not any(map(any, held.parts))


def test_empty_table(spark):
    docs = documents(spark, {})
    assert cut_common_lines(docs, add_documents(empty_index(spark, folder(spark)), docs, folder(spark))).count() == 0
