"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node of its neighbourhood."""
    ends = edges.select(F.col("lo").alias("node"), F.col("lo").alias("near")).unionByName(
        edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")))
    smallest = ends.groupBy("node").agg(F.min("near").alias("root"))
    return edges.join(smallest, edges.lo == smallest.node).select("hi", F.col("root").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = edges.join(smallest, "hi").where(F.col("lo") != F.col("root")).select(F.col("lo").alias("hi"), "root")
    return moved.unionByName(smallest).select("hi", F.col("root").alias("lo")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column ``links``; component is its smallest reachable node.

    Large-star and small-star steps alternate until the edges stay the same,
    so a long chain takes few rounds and no link list leaves the executors.
    Links with a NULL end and links of a node to itself are ignored; nodes
    without any other link are not returned.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
