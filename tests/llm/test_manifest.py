"""The manifest against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tripflow.llm.manifest import build_manifest, folded_root, membership_proofs

COLUMNS = ("doc_id", "source", "text")
SCHEMA = "doc_id long, source string, text string, digest string, rank int, tree string, block int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and per leaf the other digests of its runs from bottom to top."""
    under, level, proofs = [[i] for i in range(len(leaves))], leaves, [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf] += [level[other] for other in run if other != node]
        under = [[leaf for node in run for leaf in under[node]] for run in runs]
        level = [sha("".join(level[node] for node in run)) for run in runs]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str | None, list] = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha("".join(map(field, (doc_id, source, text)))), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf for *_, leaf, _ in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted(
        (str(doc_id), leaf, trees[name][0], root, "".join(proof + up))
        for name, up in zip(names, above)
        for (*_, leaf, doc_id), proof in zip(sorted(groups[name], key=lambda r: r[:3]), trees[name][1]))


def found(df) -> list[tuple]:
    joined = F.array_join(F.flatten(F.transform("proof", lambda s: s["others"])), "")
    rows = df.select("key", "leaf", "subroot", "root", joined.alias("others"), folded_root(F.col("leaf"), F.col("proof")).alias("up")).collect()
    assert all(r.up == r.root for r in rows)
    return sorted((str(r.key), r.leaf, r.subroot, r.root, r.others) for r in rows)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "t", 2) for r in rows], SCHEMA)


ODD = [(i, s, f"text {i}") for i, s in enumerate(["b", None, "", "é", "b", "a:b"] * 5)] + [
    (None, "b", None), (None, None, None), (7, "b", "again"), (7, "b", "again"), (99, "b", "x" * 200_000), (100, "one", "")]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_trees_of_several_heights(spark, levels):
    assert found(membership_proofs(build_manifest(table(spark, ODD), COLUMNS, levels=levels))) == expected(ODD)


def test_one_row_and_no_row(spark):
    assert found(membership_proofs(build_manifest(table(spark, ODD[:1]), COLUMNS))) == expected(ODD[:1])
    empty = build_manifest(table(spark, []), COLUMNS)
    assert empty.root is None and membership_proofs(empty).count() == 0


def test_changed_row_leads_to_another_root(spark):
    built = build_manifest(table(spark, ODD), COLUMNS)
    other = folded_root(F.lit(sha("another row")), F.col("proof")) == F.col("root")
    assert membership_proofs(built).where(other).count() == 0
