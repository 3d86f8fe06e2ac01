"""Line dedup: runs of lines that stand earlier in the corpus are taken out of later documents.

A window is a shortest run of lines with the minimum of words, forwards from a line
or backwards to it. Winnowing picks the line with the smallest hash of every window:
two copies of a run pick the same lines, so only windows around lines that were
picked more than once can be repeated. Those are compared as wholes with the first
window like them in the corpus. An earlier document that has only a part of a run
therefore hides nothing. Matches grow both ways as neighbouring windows join up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def windows(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(first line, line after the last) of the shortest runs with ``least`` words, forwards from every line and backwards to it."""
    size = len(words)
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(size)
    first = np.concatenate([lines, np.searchsorted(total, total[1:] - least, "right") - 1])
    stop = np.concatenate([np.searchsorted(total, total[:-1] + least), lines + 1])
    return np.divmod(np.unique((first * (size + 1) + stop)[(first >= 0) & (stop <= size)]), size + 1)


def window_hashes(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    size = len(hashes)
    powers = np.full(size + 1, _BASE, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    found = (sums[stop] - sums[first]) * np.full(size, _INVERSE, np.uint64).cumprod()[first]
    return found ^ found >> np.uint64(31)


def picked_lines(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each window its line with the smallest hash, the earliest among equals."""
    order = np.argsort(hashes, kind="stable")
    least, size = np.empty(len(hashes), np.int64), 1
    least[order] = np.arange(len(hashes))
    found = np.zeros(len(first), np.int64)
    while len(least):  # least[i] is the smallest rank among ``size`` lines from i on
        now = (stop - first >= size) & (stop - first < 2 * size)
        found[now] = np.minimum(least[first[now]], least[stop[now] - size])
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return order[found]


def without_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs taken out of ``text``, and ``removed_lines``: their places [start, stop).

    Documents are read by ascending ``doc_id`` (NULL last), and the first
    occurrence always stays, also within one document. Rows equal in id and
    text count as one document and are cut alike. NULL texts stay NULL; a text
    that is wholly repeated becomes empty. Shorter repeats are left alone.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch.text:
                lines = text.encode("utf-8").split(b"\n")
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))
                words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
                picked = np.unique(picked_lines(hashes, *windows(words, min_words)))
                found.append((hashes.view(np.int64), words, picked))
            rest = pd.DataFrame(found, columns=["hashes", "words", "picked"])
            yield pd.concat([batch[["key", "doc_id"]].reset_index(drop=True), rest], axis=1)

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The windows that picked one of the ``shared`` lines."""
        for batch in batches:
            found = []
            for row in batch.itertuples():
                hashes = row.hashes.view(np.uint64)
                first, stop = windows(row.words, min_words)
                near = np.isin(picked_lines(hashes, first, stop), row.shared)
                first, stop = first[near], stop[near]
                found.append(pd.DataFrame({"key": row.key, "doc_id": row.doc_id, "hash": window_hashes(hashes, first, stop).view(np.int64),
                                           "start": first, "stop": stop}))
            if found:
                yield pd.concat(found).astype({"doc_id": batch.doc_id.dtype})

    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    texts = docs.where(F.col("text").isNotNull()).select(key.alias("key"), "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = saved(texts.mapInPandas(read, f"key long, doc_id {id_type}, hashes array<long>, words array<long>, picked array<long>"), "lines")
    picked = lines.select("key", F.explode("picked").alias("line"), F.get("hashes", F.col("line").cast("int")).alias("hash"))
    often = picked.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    shared = picked.join(often, "hash", "left_semi").groupBy("key").agg(F.collect_set("line").alias("shared"))
    near = saved(lines.drop("picked").join(shared, "key").mapInPandas(
        around, f"key long, doc_id {id_type}, hash long, start long, stop long"), "windows")

    at = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "start")
    firsts = near.groupBy("hash").agg(F.min(at).alias("first"), F.max(at).alias("final")).where("first < final").select("hash", "first")
    later = near.join(firsts, "hash").where(at > F.col("first")).select("key", "start", "stop").distinct()
    # Windows that touch or overlap become one run.
    before = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    joined = later.withColumn("opens", F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True)).cast("int"))
    numbered = joined.withColumn("run", F.sum("opens").over(Window.partitionBy("key").orderBy("start", "stop")))
    spans = "array<struct<start: int, stop: int>>"
    runs = numbered.groupBy("key", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).cast(spans).alias("runs"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key")).join(runs, "key", "left")
    split = rows.withColumn("lines", F.when(F.col("runs").isNotNull(), F.split("row.text", "\n")))
    # What stays lies between the end of one run and the start of the next.
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(0)), "runs.stop"), F.concat("runs.start", F.array(F.size("lines"))),
                                lambda a, b: F.slice("lines", a + 1, b - a)))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return split.select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce("runs", F.array().cast(spans)).alias("removed_lines"))
