"""The manifest against trees that are built by hand, on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from masquerade.llm import manifest as mf

SCHEMA = "doc_id long, lang string, text string, tree string, item string, received string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def by_hand(leaves):
    """The top over ``leaves`` and, for each, the (left, right) digests beside its path."""
    proofs, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, own in enumerate(at):
            first = own - own % 2
            proofs[k].append(("".join(level[first:own]), "".join(level[own + 1:first + 2])))
            at[k] = own // 2
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


@pytest.mark.parametrize("steps", [10, 2])  # trees of one block, and of several layers of blocks
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, steps):
    monkeypatch.setattr(mf, "STEPS", steps)
    monkeypatch.setattr(mf, "BLOCK", 2**steps)
    rows = [(i * 10**15, "en", f"text {i}") for i in range(37)]
    rows += [(5, "", None), (6, None, "é"), (7, None, ""), (8, None, "12"), (None, "en", "no id"), (3, "de", "x")]
    rows += [(3, "de", "x"), (3, "de", "another row of this id")]
    docs = spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA).repartition(5)

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0], digest(*map(field, r))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: by_hand([leaf for _, leaf in sorted(groups[g], key=lambda x: (x[0] is not None, x))]) for g in order}
    root, rest = by_hand([trees[g][0] for g in order])
    expected = []
    for g, above in zip(order, rest):
        members = sorted(groups[g], key=lambda x: (x[0] is not None, x))
        expected += [(i, leaf, trees[g][0], root, p + above) for (i, leaf), p in zip(members, trees[g][1])]

    leaf = mf.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    changed = mf.row_digest(F.col("doc_id"), F.col("lang"), F.lit("another text"))
    proven = mf.manifest(docs, "doc_id", "lang", leaf, changed).withColumns({
        "same": mf.folded(F.col("leaf"), F.col("proof")) == F.col("root"),
        "detected": mf.folded(F.col("received"), F.col("proof")) != F.col("root"),
        "digest": mf.proof_digest(F.col("proof"))}).collect()
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in proven]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert all(r.same and r.detected for r in proven)
    assert all(r.digest == digest(*(side for step in r.proof for side in step)) for r in proven)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    leaf = mf.row_digest(F.col("doc_id"), F.col("text"))
    only = mf.manifest(docs, "doc_id", "lang", leaf).first()
    assert only.leaf == only.subroot == only.root == digest("1:1", "-") and only.proof == []
    assert mf.manifest(docs.limit(0), "doc_id", "lang", leaf).count() == 0
