"""The toxicity classifier on held-out labels and on odd rows."""

import math
import random
import zlib

from tests.llm.helpers import documents
from tripflow.llm.queries import rate_toxicity
from tripflow.llm.toxicity import char_ngrams, select_features, toxicity_scores, train_toxicity


def test_held_out_labels(spark, sf_dir):
    big = sf_dir.replace("sf0.01", "sf0.1")
    rows = {r.doc_id: r for r in rate_toxicity(spark, big).collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{big}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{big}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in rows.items())
    judged = [(labels[i], rows[i].predicted) for i in labels if i in rows and rows[i].held_out]
    caught = [p for t, p in judged if t == 1]
    false = [p for t, p in judged if t == 0]
    assert sum(caught) >= 0.85 * len(caught) and sum(false) <= 0.02 * len(false)


def test_odd_rows(spark):
    pick = random.Random(3)
    plain = [" ".join(pick.choice(["tree", "river", "cloud", "stone", "field"]) for _ in range(30)) for _ in range(80)]
    # Insults made up for the test.
    rows = [(t + " you zorgblat" * (i % 2), i % 2) for i, t in enumerate(plain)] + [(None, 0), ("", None)]
    learnt = documents(spark, [(i, text) for i, (text, _) in enumerate(rows)])
    labels = spark.createDataFrame([(i, y, "x") for i, (_, y) in enumerate(rows)] + [(999, 1, "x")], "doc_id long, toxic int, grams string")
    texts = {1: None, 2: "", 3: "a", 4: "river ZORGBLAT stone", 5: "river stone", 6: "cloud field " * 50_000, 7: "퟿ é 世"}

    def scores(model):
        score = toxicity_scores(spark, model)
        return {r.doc_id: r.s for r in documents(spark, texts).select("doc_id", score("text").alias("s")).collect()}

    found = scores(train_toxicity(learnt, labels))
    assert found[4] > 0.5 and all(found[i] < 0.3 for i in texts if i != 4)
    assert max(scores(train_toxicity(learnt, labels.where("toxic = 0"))).values()) < 0.1
    assert set(scores(train_toxicity(learnt, labels.limit(0))).values()) == {0.5}


def test_features_equal_a_count_in_plain_python(spark):
    """The kept n-grams, their ratios and who has them, on made-up texts that repeat and miss."""
    texts = [("you zorgblat", 1), ("you zorgblat", 1), ("Zorgblat!", 1), ("you river", 0), ("river bank", 0), ("river", 0), (None, 0), ("", 1)]
    found = select_features(spark.createDataFrame(texts, "text string, toxic int"), min_ratio=0.5)
    held = [set(char_ngrams(text or "").tolist()) for text, _ in texts]
    expected = {}
    for gram in set().union(*held):
        toxic, clean = (sum(gram in grams for grams, (_, y) in zip(held, texts) if y == label) for label in (1, 0))
        ratio = math.log((toxic + 1) / 6) - math.log((clean + 1) / 6)
        if toxic + clean >= 3 and abs(ratio) >= 0.5:
            expected[gram] = ratio
    assert expected and dict(zip(found.grams.tolist(), found.ratio.round(9))) == {g: round(r, 9) for g, r in expected.items()}
    owners = sorted((found.toxic[d], int(found.grams[f])) for f, d in zip(found.feature, found.document))
    assert owners == sorted((y == 1, g) for grams, (_, y) in zip(held, texts) for g in grams & set(expected))
    least = select_features(spark.createDataFrame(texts, "text string, toxic int"), min_ratio=0.5, most=2)
    assert len(least.grams) == 2 and set(abs(least.ratio).round(9)) == {max(abs(r).__round__(9) for r in expected.values())}
