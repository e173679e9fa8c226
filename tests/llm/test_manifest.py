"""The Merkle manifest against a plain rebuild: small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from curata.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][k : k + 16]) for k in range(0, len(out[-1]), 16)])
    return out


def by_hand(rows):
    """For (source, doc_id, leaf, changed or None): leaf, subroot, root, proof and the changed root."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources}
    trees = {s: levels([r[2] for r in own[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    out = []
    for n, s in enumerate(sources):
        for k, (_, doc_id, leaf, changed) in enumerate(own[s]):
            node, others = changed or leaf, []
            for tree, at in ((trees[s], k), (top, n)):
                for nodes in tree[:-1]:
                    start = at - at % 16
                    left, right = nodes[start:at], nodes[at + 1 : start + 16]
                    node, at = digest(*left, node, *right), at // 16
                    others += left + right
            out.append((doc_id, leaf, trees[s][-1][0], top[-1][0], digest(*others), node))
    return out


def versions(spark, rows):
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, changed string")
    found = manifest.versions(manifest.build(table, "changed"))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", F.element_at("copied", -1)).collect()


def some_rows(n):
    """Most leaves in one source, the others in sources of their own or without one; every third changes."""
    sources = [("hot" if k % 7 else None if k % 2 else f"é{k}") for k in range(n)]
    return [(sources[k], k, digest(str(k)), digest("new", str(k)) if k % 3 == 0 else None) for k in range(n)]


@pytest.mark.parametrize("n", [1, 2, 17, 300])
def test_versions_equal_a_plain_tree(spark, n):
    rows = [*some_rows(n), (None, None, digest("x"), None), ("hot", 1, digest("1"), None)]
    assert sorted(map(tuple, versions(spark, rows)), key=str) == sorted(by_hand(rows), key=str)


def test_trees_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 16)
    rows = some_rows(1500)
    assert sorted(map(tuple, versions(spark, rows))) == sorted(by_hand(rows))


def test_no_rows(spark):
    none = spark.createDataFrame([], "source string, doc_id long, leaf string")
    built = manifest.build(none)
    assert built.root is None and manifest.versions(built).count() == 0


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, "é", None)], "a long, b string, c string").select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("1:7", "2:é", "-")
