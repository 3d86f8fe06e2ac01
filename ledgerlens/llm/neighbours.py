"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns vectors by random signs and fast Hadamard transforms and
assigns them to the nearest signed axis. A query looks into the buckets of its
nearest axes in every table, and what it finds there is ranked by exact inner
products. A query that finds too few there is compared with all vectors.
Vectors of different length have buckets of their own by powers of
two, so that direction decides within a bucket also where lengths vary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved

#: Vectors, and queries, that meet in one cell of a bucket.
_CELL = 8192
_TURNS = 3


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pair = x.reshape(rows, -1, 2, half)
        x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, tables: int, probes: int, seed: int = 0) -> np.ndarray:
    """(rows, tables * probes) buckets: the nearest signed axes after each table's rotation, nearest first."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, _TURNS, width))
    found = []
    for table in range(tables):
        turned = padded
        for turn in range(_TURNS):
            turned = _hadamard(turned * signs[table, turn])
        both = np.concatenate([turned, -turned], axis=1)
        near = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        found.append(near + 2 * width * table)
    return np.concatenate(found, axis=1).astype(np.int32)


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _best(cell: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest vectors of a cell for each of its queries; equal products go to the smaller id."""
    queries, base = cell[cell.is_query], cell[~cell.is_query].drop_duplicates("vec_id")
    parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
    if len(queries) and len(base):
        vectors, ids = np.stack(base.vector).astype(float), base.vec_id.to_numpy()
        for start in range(0, len(queries), 512):
            part = queries.iloc[start:start + 512]
            own, names = np.stack(part.vector).astype(float), part.vec_id.to_numpy()
            products = own @ vectors.T
            products[names[:, None] == ids] = -np.inf
            # All that could be among the k nearest; products summed in one fixed order then decide.
            least = np.partition(products, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            slack = 1e-9 * np.abs(own).sum(axis=1) * np.abs(vectors).max()
            i, j = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
            score = np.concatenate([[], *((own[i[a:a + 65536]] * vectors[j[a:a + 65536]]).sum(axis=1)
                                          for a in range(0, len(i), 65536))])
            order = np.lexsort((ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            parts.append(pd.DataFrame({"query_id": names[i], "vec_id": ids[j], "score": score})[place < k])
    return pd.concat(parts)


def _ranked(both: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest vectors in the buckets of each query.

    ``both`` has vec_id, vector, is_query, band and bucket. Vectors and queries
    of a full bucket are dealt into parts, and each part of one meets each of
    the other.
    """
    parts = lambda flag: F.greatest(F.lit(1), F.ceil(F.count_if(flag) / _CELL)).cast("int")
    sizes = saved(both.groupBy("band", "bucket").agg(parts(~F.col("is_query")).alias("vector_parts"),
                                                     parts(F.col("is_query")).alias("query_parts")), "buckets")
    own, other = (F.when(F.col("is_query"), F.col(a)).otherwise(F.col(b))
                  for a, b in (("query_parts", "vector_parts"), ("vector_parts", "query_parts")))
    cells = (
        both.join(sizes, ["band", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), own))
        .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
        .select("vec_id", "vector", "is_query", "band", "bucket", F.when(F.col("is_query"), F.struct(
            F.col("other").cast("long").alias("a"), F.col("own").alias("b"))).otherwise(F.struct(
                F.col("own").alias("a"), F.col("other").cast("long").alias("b"))).alias("cell"))
    )
    id_type = both.schema["vec_id"].dataType.simpleString()
    found = cells.groupBy("band", "bucket", "cell").applyInPandas(
        lambda cell: _best(cell, k), f"query_id {id_type}, vec_id {id_type}, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    # A pair found in several tables has one rank.
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct().select(
        "query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: Column, k: int = 20, tables: int = 8, probes: int = 16,
            seed: int = 0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` nearest vectors found for each query.

    ``vectors`` has vec_id and embedding; ``queries`` tells which rows are
    queries. All other rows are candidates, the query's own id excepted. Nearest
    means the largest inner product, in double precision; ties go to the
    smaller id. Vectors that are NULL, zero, not finite or of another length
    than most take no part. Rows that repeat an id count once. Every query has
    ``k`` neighbours, or all candidates where there are fewer.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(
        "vec_id", F.col("embedding").alias("vector"), F.coalesce(queries, F.lit(False)).alias("is_query"))
    size = rows.agg(F.mode(F.when(F.size("vector") > 0, F.size("vector")), True)).first()[0] or 1
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    rows = rows.where(usable(F.col("vector"), size)).withColumn("band", F.round(F.log2(length)).cast("int"))

    def buckets(count: int):
        @F.pandas_udf("array<int>")
        def of(batch: pd.Series) -> pd.Series:
            found = [nearest_axes(np.stack(batch.iloc[a:a + 1024]).astype(float), tables, count, seed)
                     for a in range(0, len(batch), 1024)]
            return pd.Series([row for part in found for row in part], dtype=object)
        return of("vector")

    base = rows.select("vec_id", "vector", F.lit(False).alias("is_query"), "band", F.explode(buckets(1)).alias("bucket"))
    # A query looks into the same buckets of every length; there are as many lengths as powers of two.
    bands = F.array(*[F.lit(r[0]) for r in rows.select("band").distinct().orderBy("band").collect()]).cast("array<int>")
    asked = rows.where("is_query").select("vec_id", "vector", "is_query", F.explode(buckets(probes)).alias("bucket")).select(
        "vec_id", "vector", "is_query", F.explode(bands).alias("band"), "bucket")
    near = saved(_ranked(base.unionByName(asked), k), "near")
    full = near.where(F.col("rank") == k).select("query_id")
    short = saved(rows.where("is_query").join(full, F.col("vec_id") == F.col("query_id"), "left_anti").select(
        "vec_id", "vector", "is_query"), "short")
    if short.isEmpty():
        return near
    everything = rows.select("vec_id", "vector", F.lit(False).alias("is_query")).unionByName(short)
    return near.join(full, "query_id", "left_semi").unionByName(
        _ranked(everything.withColumns({"band": F.lit(0), "bucket": F.lit(0)}), k))
