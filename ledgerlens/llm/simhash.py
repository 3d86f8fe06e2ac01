"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a few differing bits.

Fingerprints are compared only where they can be near: of five bit blocks, two
agree whenever at most three bits differ, so each pair of blocks is a search
key. Equal fingerprints count once. Rows that share a key are compared 64 at a
time on vertical bit planes; carry-save counters hold all 64 distances and a
block is given up as soon as each of them exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved
from ledgerlens.operators.components import connected_components

SEED = 42
#: Shingles hashed at once, which bounds the memory a long text takes.
_SHINGLES = 1 << 16
#: Fingerprints of one key that are compared within one group of rows.
_CELL = 4096
#: Comparisons of one fingerprint with one block of 64 that run together.
_TASKS = 1 << 18


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number.

    A-Z count as a-z. A text with fewer words is one shingle; one without any
    (NULL too) has fingerprint 0. A bit is 1 if more than half the shingle
    hashes have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    digest, ones, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(tokens) - size + 1
    while len(hashes := np.fromiter((digest(s, SEED) for s in islice(shingles, _SHINGLES)), ">u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint as signed long), one row per input row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("fingerprint"))


def _planes(prints: np.ndarray) -> np.ndarray:
    """planes[b, k]: bit b of fingerprints 64k to 64k+63, the first in the lowest place."""
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    bits = np.concatenate([bits, np.zeros((-len(bits) % 64, 64), np.uint8)])
    words = np.packbits(bits.reshape(-1, 64, 64).transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(words).view("<u8")[:, :, 0]


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < ends[i] whose fingerprints differ in at most ``radius`` bits, in bounded portions."""
    planes, places = _planes(prints), np.arange(len(prints))
    width = max(radius, 1).bit_length()
    first = places // 64
    counts = (np.maximum(ends, places + 1) - 1) // 64 - first + 1
    stops = np.cumsum(counts)
    start = 0
    while start < len(prints):
        stop = max(start + 1, int(np.searchsorted(stops, stops[start] - counts[start] + _TASKS, "right")))
        rows = np.repeat(places[start:stop], counts[start:stop])
        blocks = first[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(counts[start:stop]) - counts[start:stop],
                                                                counts[start:stop])
        # Counters start so that they overflow at radius + 1.
        spare = (1 << width) - 1 - radius
        counter = [np.full(len(rows), -(spare >> k & 1) & 0xFFFFFFFFFFFFFFFF, np.uint64) for k in range(width)]
        over = np.zeros(len(rows), np.uint64)
        own = prints[rows]
        for b in range(64):
            carry = planes[b][blocks] ^ (np.uint64(0) - (own >> np.uint64(63 - b) & np.uint64(1)))
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
            if b % 8 == 7:
                left = over != np.uint64(0xFFFFFFFFFFFFFFFF)
                rows, blocks, own, over = rows[left], blocks[left], own[left], over[left]
                counter = [c[left] for c in counter]
        hit, place = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                              bitorder="little"))
        i, j = rows[hit], blocks[hit] * 64 + place
        kept = (j > i) & (j < ends[i])
        yield i[kept], j[kept]
        start = stop


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merges the groups of i and j; label leads each member straight to its group's first."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _links(prints: np.ndarray, cells: np.ndarray, radius: int) -> pd.DataFrame:
    """Links that join all near fingerprints of each cell (a tree per group, not every pair)."""
    ends = np.searchsorted(cells, cells, "right")
    label = np.arange(len(prints))
    for i, j in near_pairs(prints, ends, radius):
        _join(label, i, j)
    linked = label != np.arange(len(prints))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)})


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b): links among the distinct ``fingerprint`` values that connect all within ``radius`` bits."""
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keys = F.array(*[F.struct(F.lit(k).alias("search"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(signed)])
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key")).select(
        "fingerprint", "key.search", "key.bits")
    shared = keyed.groupBy("search", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A key with many fingerprints is split into parts, and every two parts meet in one cell.
    parts = F.ceil(F.col("n") / _CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    cells = (
        keyed.join(shared, ["search", "bits"])
        .withColumns({"parts": parts, "own": own})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", F.xxhash64("search", "bits", F.least("own", "other"), F.greatest("own", "other"))
                .alias("cell"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"fingerprint": np.zeros(0, np.int64), "cell": np.zeros(0, np.int64)})
        for batch in batches:
            held = pd.concat([held, batch])
            whole = np.searchsorted(held.cell.to_numpy(), held.cell.iloc[-1]) if len(held) else 0
            if whole:  # the last cell may go on in the next batch
                yield _links(held.fingerprint.to_numpy()[:whole].view(np.uint64), held.cell.to_numpy()[:whole], radius)
                held = held.iloc[whole:]
        yield _links(held.fingerprint.to_numpy().view(np.uint64), held.cell.to_numpy(), radius)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every input row.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits, the row's own included. ``fingerprint`` is 16
    lower-case hex digits. Repeated rows each return a row. NULL ids never
    name a component unless all of its ids are NULL.
    """
    prints = saved(fingerprints(docs, words, doc_id, text), "fingerprints")
    roots = connected_components(fingerprint_links(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(named, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
