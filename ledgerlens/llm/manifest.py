"""Merkle manifest of a dataset: one root that changes with any row, and proofs that a row belongs to it.

Every document is a leaf. The leaves of a language, by ascending id, form a tree,
and the roots of all languages form the tree above them. A node is the SHA-256 of
the two below it, or of one where a level ends with a single node.

Proofs are made in parts, as an octopus reaches for many things at once: the task
that holds a part of the leaves works out which nodes all their proofs together
lack, these are fetched once, what lies between is derived from the leaves at hand,
and each leaf's own proof is then read off.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved
from ledgerlens.operators.frames import number_rows

#: Levels of a tree that one task works out at a time; the leaves of a part are two to this power.
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(**changed: Column) -> Column:
    """SHA-256 of all fields of a row, each with its length in bytes; ``changed`` fields take the given values."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _parent(left: str, right: str = "") -> str:
    return sha256((left + right).encode()).hexdigest()


def _climb(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The nodes above a part of one level, up to where the part has one node or the tree ends."""
    nodes = nodes.sort_values("place")
    tree, level, size, first = int(nodes.tree.iloc[0]), int(nodes.level.iloc[0]), int(nodes["size"].iloc[0]), int(nodes.place.iloc[0])
    row, rows = nodes.node.tolist(), []
    for _ in range(levels):
        if size == 1:
            break
        row = [_parent(*row[i:i + 2]) for i in range(0, len(row), 2)]
        level, size, first = level + 1, (size + 1) // 2, first // 2
        rows += [(tree, level, first + i, size, node) for i, node in enumerate(row)]
    return pd.DataFrame(rows, columns=["tree", "level", "place", "size", "node"])


def tree_nodes(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees whose leaves are given as (tree, place, size, node), with their level from 0.

    ``place`` counts from 0 without gaps, ``size`` is the number of nodes on the
    level; the node on a level of size 1 is the root.
    """
    level = nodes = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "node")
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    for done in range(0, max(0, tallest - 1).bit_length(), levels):
        above = saved(level.groupBy("tree", F.floor(F.col("place") / (1 << levels))).applyInPandas(
            lambda part: _climb(part, levels), "tree long, level int, place long, size long, node string"), "nodes")
        nodes, level = nodes.unionByName(above), above.where(F.col("level") == done + levels)
    return nodes


def _lacking(leaves: pd.DataFrame) -> pd.DataFrame:
    """Coordinates of the nodes that the proofs of these leaves need and that do not follow from the leaves."""
    tree, part, size = (int(leaves[c].iloc[0]) for c in ("tree", "part", "size"))
    held, rows, level = np.unique(leaves.place), [], 0
    while size > 1:
        beside = held ^ 1
        rows += [(tree, part, level, int(i)) for i in beside[(beside < size) & ~np.isin(beside, held)]]
        held, size, level = np.unique(held >> 1), (size + 1) // 2, level + 1
    return pd.DataFrame(rows, columns=["tree", "part", "level", "place"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """``leaves`` with each one's proof: per level the node to its left and right, blank where there is none."""
    places, size, level = leaves["place"].to_pylist(), leaves["size"][0].as_py(), 0
    known = dict(zip(zip(fetched["level"].to_pylist(), fetched["place"].to_pylist()), fetched["node"].to_pylist()))
    known.update(((0, place), node) for place, node in zip(places, leaves["node"].to_pylist()))
    sides: dict[tuple[int, int], dict[str, str]] = {}
    held = sorted(set(places))
    while size > 1:
        for i in held:
            beside = known.get((level, i ^ 1), "")
            sides[level, i] = {"left": beside, "right": ""} if i & 1 else {"left": "", "right": beside}
            known[level + 1, i >> 1] = _parent(known[level, i & ~1], known.get((level, i | 1), ""))
        held, size, level = sorted({i >> 1 for i in held}), (size + 1) // 2, level + 1
    found = [[sides[k, place >> k] for k in range(level)] for place in places]
    side = pa.struct([("left", pa.string()), ("right", pa.string())])
    return leaves.drop_columns(["part"]).append_column("proof", pa.array(found, pa.list_(side)))


PROOF = "array<struct<left: string, right: string>>"


def proofs(leaves: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (tree, place, size, node and others), which may be any of the trees' leaves, with ``proof``."""
    parts = leaves.withColumn("part", F.floor(F.col("place") / (1 << levels)))
    lacking = parts.select("tree", "part", "place", "size").groupBy("tree", "part").applyInPandas(
        _lacking, "tree long, part long, level int, place long")
    fetched = lacking.join(nodes.select("tree", "level", "place", "node"), ["tree", "level", "place"])
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields)
    return parts.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        _expand, f"{kept}, proof {PROOF}")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all nodes of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["left"], side["right"])), ""), 256)


def with_proofs(docs: DataFrame, levels: int = LEVELS, **copies: Column) -> DataFrame:
    """doc_id, leaf, subroot (of the language), root and proof for each row of ``docs``, and the hashes in ``copies``.

    ``copies`` are further hashes of the same rows, such as what a recipient computes, to fold with the proof.
    Leaves are ordered by doc_id (NULL first) and, where ids repeat, by their
    hash. NULL languages come first and form one tree. No rows, no result.
    """
    hashed = saved(docs.select("lang", "doc_id", leaf_hash().alias("node"), *[c.alias(name) for name, c in copies.items()]), "leaves")
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "node")]
    placed = number_rows(hashed, order, "row", "long")
    sizes = placed.groupBy("lang").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    langs = saved(number_rows(sizes, [F.col("lang").asc_nulls_first()], "tree", "long"), "languages")
    leaves = saved(placed.join(langs.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("row") - F.col("first")).alias("place"), "size", "node", "doc_id", *copies), "placed-leaves")
    nodes = tree_nodes(leaves, levels)

    is_root = F.col("size") == 1
    roots = nodes.where(is_root).select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                        F.lit(langs.count()).alias("size"), "node")
    upper = tree_nodes(roots, levels)
    above = saved(proofs(roots, upper, levels).crossJoin(
        upper.where(is_root).select(F.col("node").alias("root"))).select(
        (F.col("place") + 1).alias("tree"), F.col("node").alias("subroot"), "root", F.col("proof").alias("upper")), "language-proofs")
    return proofs(leaves, nodes, levels).join(above, "tree").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", F.concat("proof", "upper").alias("proof"), *copies)
