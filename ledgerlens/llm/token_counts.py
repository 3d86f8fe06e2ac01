"""Exact token counts of a corpus, kept as a histogram of encoded lengths.

One row per length answers every later question without encoding again: sums
from the long end give the tokens that fit any context limit, the documents it
cuts, and the quantiles.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths whose sums are taken together.
_BAND = 4096


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """The rank file; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def length_histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per encoded length that occurs, with what a context limit of that length would mean.

    * ``length``, ``documents``: so many documents have exactly this length;
      NULL and empty texts have length 0
    * ``longer_documents``: those that the limit cuts
    * ``kept_tokens``: tokens left when every document is cut to the limit
    * ``total_tokens``: tokens of documents up to this length
    * ``share``: share of documents up to this length
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    counts = docs.select(tokens("text").alias("length")).groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    # Both uses below read what is saved here; otherwise every text would be encoded for each.
    counts = saved(counts.withColumn("band", F.floor(F.col("length") / _BAND)), "lengths")
    size = F.col("length") * F.col("documents")
    bands = counts.groupBy("band").agg(F.sum("documents").alias("n"), F.sum(size).alias("t"))
    after, upto = Window.orderBy(F.col("band").desc()), Window.orderBy("band")
    earlier = (Window.unboundedPreceding, -1)
    bands = bands.select("band", F.coalesce(F.sum("n").over(after.rowsBetween(*earlier)), F.lit(0)).alias("n_after"),
                         F.coalesce(F.sum("t").over(upto.rowsBetween(*earlier)), F.lit(0)).alias("t_before"),
                         F.sum("n").over(upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                         .alias("n_all"))
    inside = Window.partitionBy("band")
    longer = F.col("n_after") + F.coalesce(F.sum("documents").over(
        inside.orderBy(F.col("length").desc()).rowsBetween(*earlier)), F.lit(0))
    total = F.col("t_before") + F.sum(size).over(inside.orderBy("length").rowsBetween(Window.unboundedPreceding, 0))
    return (
        counts.join(bands, "band")
        .withColumns({"longer_documents": longer, "total_tokens": total})
        .select("length", "documents", "longer_documents",
                (F.col("total_tokens") + F.col("length") * F.col("longer_documents")).alias("kept_tokens"),
                "total_tokens", (1 - F.col("longer_documents") / F.col("n_all")).alias("share"))
    )


def tokens_within(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Tokens left when every document is cut to each of ``limits``, lengths that do not occur included."""
    sums = histogram.agg(*[F.sum(F.least("length", F.lit(n)) * F.col("documents")) for n in limits]).first()
    return {n: s or 0 for n, s in zip(limits, sums)}


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents stay within; NULL (None) without documents."""
    return histogram.where(F.col("share") >= share).agg(F.min("length")).first()[0]
