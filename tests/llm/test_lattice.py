"""The lattice against an enumeration of segmentations, and scores on held-out texts."""

import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import by_id, documents, texts_of
from tripflow.llm.lattice import WORD_START, Lattice, _text_hash, score_texts, word_scores
from tripflow.llm.queries import score_corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCORES = {WORD_START: -1.5, "a": -2.5, "ab": -3.5, f"{WORD_START}a": -2.2, "b": -1.7, "bab": -4.1, "é": -3.3}


def by_segmentation(model: Lattice, text: str) -> float:
    log_p = dict(zip(model.hashes.tolist(), model.log_p))
    if not text:
        return 1.0
    total = math.exp(model.other) / 256 ** len(text[0].encode()) * by_segmentation(model, text[1:])
    for size in range(1, len(text) + 1):
        if (h := _text_hash(text[:size])) in log_p:
            total += math.exp(log_p[h]) * by_segmentation(model, text[size:])
    return total


def test_all_segmentations_count():
    model = Lattice.from_scores(SCORES)
    words = ["a", "ab", "babab", "éb", "xa世", "bbbb"]
    want = [math.log(by_segmentation(model, WORD_START + w)) for w in words]
    assert np.allclose(word_scores([model, model], words), np.array([want, want]).T)
    better = model.refitted(model.piece_counts(words))
    assert word_scores([better], words).sum() > word_scores([model], words).sum()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER)), None] for i, t in texts_of(spark, folder).items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    seen = Counter(t for i, found in tokens.items() if not held_out[i] for t in found)
    n, v = sum(seen.values()), len(seen)
    rows = by_id(score_corpus(spark, folder))
    assert set(rows) == set(tokens)
    for i, r in rows.items():
        base = sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(tokens[i]), sum(t in seen for t in tokens[i]), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    unseen = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in unseen) > 1.03 * sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "a b a", 4: "x" * 20_000, 5: "a " * 50_000, 6: "世 é \U0001f600"}
    docs = documents(spark, texts)
    for held_out in (F.lit(False), F.lit(True), F.col("doc_id") == 3):
        rows = by_id(score_texts(docs, held_out, SCORES, class_column="label"))
        assert set(rows) == set(texts) and all(math.isfinite(r.score) and r.score <= 0 for r in rows.values())
    assert score_texts(documents(spark, {}), F.lit(False), SCORES, class_column="label").count() == 0
