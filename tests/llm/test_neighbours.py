"""Neighbours found by hashing against exact search."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import neighbours


def _exact(rows, k):
    kept = {i: np.array(v, float) for i, v in rows if i is not None and v and len(v) == 24 and None not in v
            and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-(kept[q] * v).sum(), i) for i, v in kept.items() if i != q))[:k] for q in kept if q % 20 == 0}


def _rows():
    rnd = np.random.default_rng(1)
    rows = [(i, (v * (1 + i % 2)).tolist()) for i, v in enumerate(rnd.normal(size=(400, 24)))]
    copy = rows[3][1]
    rows += [(1000 + i, copy) for i in range(20)] + [rows[5], (2000, None), (2020, [0.0] * 24), (2040, [1.0]),
                                                     (2060, [None] * 24), (2080, [float("nan")] * 24), (None, copy)]
    return rows


def test_recall_order_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELL", 100)  # small cells, so that buckets are split
    rows = _rows()
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, bucket int")
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    exact = _exact(rows, 10)
    assert found.keys() == exact.keys()
    hits = [len({i for _, i in exact[q]} & {i for _, i in found[q].values()}) for q in exact]
    assert sum(hits) >= 0.9 * 10 * len(exact)
    for q, ranked in found.items():
        assert list(sorted(ranked)) == list(range(1, 11)) and sorted(ranked.values()) == [ranked[i] for i in range(1, 11)]
    every = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10, probes=64).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in every} == {
        (q, n, i) for q, best in exact.items() for n, (_, i) in enumerate(best, 1)}


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.5, 0.5]), (8, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, probes=4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 0.5), (0, 2, 8, -1.0)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).collect() == []


def test_every_query_has_all_its_neighbours_in_a_small_table(spark):
    vectors = np.random.default_rng(4).normal(size=(15, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(frame, F.lit(True)).collect()}
    products = vectors @ vectors.T
    assert found == {(q, n): i for q in range(15) for n, i in enumerate(
        sorted({*range(15)} - {q}, key=lambda i: -products[q, i]), 1)}


def test_recall_over_the_embeddings(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = frame.select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    asked = ids % 20 == 0
    products = np.where(ids[asked][:, None] == ids, -np.inf, vectors[asked] @ vectors.T)
    exact = {(q, i) for q, best in zip(ids[asked], np.argsort(-products, axis=1)[:, :20]) for i in ids[best]}
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect()}
    assert len(found & exact) >= 0.9 * len(exact)
