"""Removed passages against a scan of every string of the given length."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import by_id, documents, texts_of
from tripflow.llm import repeats
from tripflow.llm.queries import remove_repeated_passages
from tripflow.llm.repeats import remove_repeats, surroundings


def expected(texts: list[str | None], least: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + least]) for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        end, kept, spans, last = -1, bytearray(), 0, False
        for i in range(len(d)):
            if i + least <= len(d) and seen[hash(d[i:i + least])] > 1:
                end = i + least
            spans += i < end and not last
            last = i < end
            if not last:
                kept.append(d[i])
        out.append((len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    texts = texts_of(spark, folder)
    got = {i: tuple(r)[1:] for i, r in by_id(remove_repeated_passages(spark, folder)).items()}
    assert got == dict(zip(texts, expected(list(texts.values()), 200)))


def digests(found) -> list[tuple]:
    return sorted((r.n_bytes, r.n_bytes - len(r.kept), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in found.collect())


def test_frequent_anchors_give_the_same_cuts(spark, sf_dir):
    texts = texts_of(spark, sf_dir)
    phrase = "a phrase that many texts hold in different places, "
    texts |= {10**9 + n: f"{n * 7919} " * (n % 40) + phrase * (n % 3 + 1) + f"{n % 5} and so on " * 9 for n in range(60)}
    for least in (100, 33):
        assert digests(remove_repeats(documents(spark, texts), least, together=1)) == sorted(expected(list(texts.values()), least))


def test_long_texts_choose_the_same_anchors_in_parts(monkeypatch):
    pick = random.Random(3)
    data = np.frombuffer(bytes(pick.choice(b"ab") for _ in range(3_000)) + b"x" * 900 + bytes(pick.choices(range(256), k=2_000)), np.uint8)
    whole = [np.concatenate(c) for c in zip(*surroundings(data, 50))]
    for part in (1, 7, 64, 1_000):
        monkeypatch.setattr(repeats, "PART", part)
        assert all(np.array_equal(a, np.concatenate(b)) for a, b in zip(whole, zip(*surroundings(data, 50))))


def test_odd_rows(spark):
    passage = "".join(f"{i * i}é" for i in range(40))
    rows = [(1, None), (2, ""), (3, f"x{passage}y"), (4, f"abc{passage}"), (5, passage[3:60]), (6, "a" * 500), (7, "ab" * 30),
            (8, passage[:30] + passage[10:50]), (9, "once and never again, whatever may come of it all, my friend"),
            (9, "twice the same id"), (None, f"{passage}{passage}"), (10, "same row " * 9), (10, "same row " * 9), (11, "z" * 40)]
    for least in (40, 17):
        found = remove_repeats(documents(spark, rows), least)
        assert digests(found) == sorted(expected([t for _, t in rows], least))
        assert all(sum(s.last - s.first for s in r.spans) == r.n_bytes - len(r.kept) for r in found.collect())
    assert remove_repeats(documents(spark, {})).count() == 0
