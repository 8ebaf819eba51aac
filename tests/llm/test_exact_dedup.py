"""Exact groups against a dictionary of lower-cased texts."""

import hashlib
import string

import pytest

from tests.llm.helpers import by_id, documents, texts_of
from tripflow.llm.exact_dedup import exact_groups
from tripflow.llm.queries import deduplicate_corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(texts: dict[int, str]) -> dict[int, tuple]:
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text.translate(LOWER), []).append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {i: tuple(r)[1:] for i, r in by_id(deduplicate_corpus(spark, folder)).items()}
    assert got == expected(texts_of(spark, folder))


def test_odd_rows(spark):
    texts = {1: "Same", 2: "sAME", 3: "sameé", 4: "sameÉ", 5: None, 6: "", 7: "x" * 300_000, 8: "X" * 300_000}
    got = {i: tuple(r)[1:] for i, r in by_id(exact_groups(documents(spark, texts))).items()}
    assert got == expected({i: t or "" for i, t in texts.items()})


def test_rows_without_or_with_one_id(spark):
    rows = exact_groups(documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


def test_empty_table(spark):
    assert exact_groups(documents(spark, {})).count() == 0
