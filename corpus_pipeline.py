"""From raw documents to training pieces: judge quality, drop repeated lines and near copies, mix sources, encode.

Each stage works on all that the one before kept. Its result is written as
Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup, mixing, pieces, quality, simhash
from ledgerlens.llm.frames import saved, table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` in the given columns, with ``n_chars`` following the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality.with_scores(docs, quality.train(docs, table(spark, folder, "labels")))
    return scored.where(F.col("score") >= quality.GOOD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that stand earlier; wholly repeated ones stay as empty texts."""
    return _with_length(line_dedup.without_repeated_runs(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one row: that with the smallest id, or any where ids repeat or are missing."""
    rows = saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "rows")
    groups = simhash.near_duplicates(rows, words=3, radius=3, doc_id="row_id").select(
        F.col("doc_id").alias("row_id"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    kept = rows.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(
        F.min(place).alias("first")).select("first.row_id")
    return rows.join(kept, "row_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents repeated, cut or left out so that sources reach their target shares."""
    mixed = mixing.mixed_documents(docs, weights=(5, 2, 1), passes=1.5, max_passes=2.0)
    return _with_length(mixed, mixed.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of the mix, each repetition cut in its own way, and whether they decode to exactly the text."""
    model = pieces.read_model()
    coded = pieces.encode(docs.select("doc_id", "source", "turn", "text"), model, keys=("doc_id", "turn"), decoded="decoded")
    return coded.select("doc_id", "source", "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
