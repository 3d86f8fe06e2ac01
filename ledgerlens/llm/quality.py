"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over every byte of a text. The text is covered by
overlapping chunks; in each the strongest answer of every filter counts, these
are averaged over the chunks, and a logistic unit turns them into one
probability. Only the text is an input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes from one chunk's start to the next; chunks overlap by the filter width less one.
STRIDE = 256
WIDTH = 6
FILTERS = 16
#: Probability from which a document counts as good.
GOOD = 0.7
#: Bytes that are filtered at once.
_PORTION = 1 << 18


def _covered(text: bytes) -> np.ndarray:
    """The bytes, with zeros after them so that the last chunk is whole; at least one chunk."""
    chunks = -(-max(1, len(text) - WIDTH + 1) // STRIDE)
    return np.frombuffer(text.ljust(chunks * STRIDE + WIDTH - 1, b"\0"), np.uint8)


@dataclass
class ConvNet:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): what each byte adds at each place of a filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Of every filter at every place of ``data`` that has room for it."""
        places = len(data) - WIDTH + 1
        out = self.filters[0].take(data[:places], axis=0)
        for k in range(1, WIDTH):
            out += self.filters[k].take(data[k:k + places], axis=0)
        return out

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean over all chunks of each filter's strongest answer."""
        data, total, chunks = _covered(text), np.zeros(FILTERS), 0
        for start in range(0, len(data) - WIDTH + 1, _PORTION):
            part = self.answers(data[start:start + _PORTION + WIDTH - 1])
            best = np.maximum.reduceat(part, np.arange(0, len(part), STRIDE), axis=0)
            total += np.maximum(best + self.bias, 0).sum(axis=0)
            chunks += len(best)
        return total / chunks

    def score(self, text: str | None) -> float:
        z = self.pooled((text or "").encode("utf-8")) @ self.weights + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def chunks_of(text: str) -> np.ndarray:
    """All chunks of a text, one per row."""
    data = _covered(text.encode("utf-8"))
    return np.lib.stride_tricks.sliding_window_view(data, STRIDE + WIDTH - 1)[::STRIDE]


def strongest(filters: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in each chunk each filter answers most strongly, and that answer."""
    places, answers = [], []
    for start in range(0, len(chunks), _PORTION // STRIDE):
        part = chunks[start:start + _PORTION // STRIDE]
        out = filters[0].take(part[:, :STRIDE], axis=0)
        for k in range(1, WIDTH):
            out += filters[k].take(part[:, k:k + STRIDE], axis=0)
        places.append(out.argmax(axis=1))
        answers.append(np.take_along_axis(out, places[-1][:, None], axis=1)[:, 0])
    return np.concatenate(places), np.concatenate(answers)


def fit(data: Sequence[np.ndarray], labels: Sequence[int], steps: int = 900, seed: int = 0) -> ConvNet:
    """Trains on the chunks of each text and its label, 0 or 1; both classes weigh the same."""
    rnd = np.random.default_rng(seed)
    net = ConvNet(rnd.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rnd.normal(0, 0.3, FILTERS), 0.0)
    y = np.asarray(labels, float)
    if not len(y):
        return net
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    values = [net.filters, net.bias, net.weights, np.zeros(1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        batch = rnd.choice(len(y), min(32, len(y)), replace=False)
        rate = 0.02 * (1 - step / (steps + 1))
        block = np.concatenate([data[i] for i in batch])
        counts = np.array([len(data[i]) for i in batch])
        owner = np.repeat(np.arange(len(batch)), counts)
        place, best = strongest(net.filters, block)
        best = best + values[1]
        active = np.maximum(best, 0)
        mean = np.add.reduceat(active, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        p = 1 / (1 + np.exp(-np.clip(mean @ values[2] + values[3][0], -30, 30)))
        error = (p - y[batch]) * balance[batch] / len(batch)
        back = (error / counts)[owner][:, None] * values[2] * (best > 0)
        slope = np.zeros_like(values[0])
        rows = np.arange(len(block))[:, None]
        for k in range(WIDTH):
            np.add.at(slope[k], (block[rows, place + k], np.arange(FILTERS)), back)
        slopes = [slope, back.sum(axis=0), mean.T @ error, np.array([error.sum()])]
        for v, g, m, s in zip(values, slopes, first, second):  # Adam
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    net.offset = float(values[3][0])
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ConvNet:
    """Fits the network on at most ``per_class`` documents of each quality label, by hash order of their ids.

    Their whole texts are learned from. Held-out documents, NULL texts and NULL labels take no part.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("quality = 0").orderBy(*order).limit(per_class).unionByName(
        known.where("quality = 1").orderBy(*order).limit(per_class))

    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit([chunks_of(r.text) for r in rows], [r.quality for r in rows])


def with_scores(docs: DataFrame, net: ConvNet) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality (0 to 1). NULL texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))
