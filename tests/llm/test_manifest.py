"""Merkle manifest against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root and each leaf's siblings."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in zip(at, paths):
            path += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def expected(rows):
    order = lambda v: (v is not None, v)
    langs, found = sorted({r[2] for r in rows}, key=lambda v: order(v and v.encode())), []
    trees = []
    for lang in langs:
        own = sorted((order(r[0]), leaf(r)) for r in rows if r[2] == lang)
        trees.append((own, *tree([node for _, node in own])))
    root, upper = tree([subroot for _, subroot, _ in trees])
    for (own, subroot, paths), above in zip(trees, upper):
        found += [(i[1], node, subroot, root, digest("".join(path + above))) for (i, node), path in zip(own, paths)]
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [2, 12])
def test_roots_and_proofs_of_odd_rows(spark, levels):
    rnd = random.Random(levels)
    langs = ["en"] * 9 + ["de", "ß", None]
    rows = [(i, rnd.choice(["a", None]), rnd.choice(langs), rnd.choice([3, None]), rnd.choice(["", "é", None, "x" * 99]), 1, "t")
            for i in range(60)]
    rows += [rows[0], rows[0], (None, "b", "en", 1, "no id", 1, "t"), (7, "b", "en", 1, "id again", 1, "t"),
             (99, "b", "alone", 1, "\n", 1, "t"), (-5, "b", "en", 1, "long " * 100_000, 1, "t")]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = manifest.with_proofs(docs, levels, received=manifest.leaf_hash(n_chars=changed)).withColumns({
        "whole": manifest.folded(F.col("leaf"), F.col("proof")), "other": manifest.folded(F.col("received"), F.col("proof")),
        "proof": manifest.proof_hash(F.col("proof"))}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got), key=str) == expected(rows)
    assert all(r.whole == r.root and (r.other == r.root) == (r.leaf == r.received) for r in got)
    assert any(r.other != r.root for r in got)


def test_proofs_of_chosen_leaves_only(spark):
    names = [digest(str(i)) for i in range(45)]
    leaves = spark.createDataFrame([(0, i, 45, n) for i, n in enumerate(names)], "tree long, place long, size long, node string")
    root, paths = tree(names)
    nodes = manifest.tree_nodes(leaves, 3).cache()
    for row in manifest.proofs(leaves.where("place IN (0, 1, 17, 44)"), nodes, 3).collect():
        assert [s.left + s.right for s in row.proof if s.left + s.right] == paths[row.place]
    assert [r.node for r in nodes.where("size = 1").collect()] == [root]


def test_no_documents(spark):
    assert manifest.with_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
