"""Mixing sources to target weights: capped water-filling, then seeded whole and fractional repetitions.

Each source gets words in proportion to its weight, but never more than a
maximum number of passes over it; what a capped source cannot take is shared
again among the rest by weight until nobody is above its cap.

A source's passes become repetitions of its documents: all of them as often as
whole passes fit, and for the rest of the target once more in the order of a
seeded hash, up to the word where the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import WORD, saved, word_count
from ledgerlens.operators.frames import number_rows

#: Steps into which the hash order of a source is summed up; within one, documents give equal parts.
_STEPS = 4096


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds ``weight``: the given weights over and over, by ``source`` in code point order, NULL last."""
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.withColumn("weight", F.get(cycle, (F.col("place") - 1) % len(weights))).drop("place")


def source_targets(sources: DataFrame, passes: float, max_passes: float) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): the words to take from each source.

    All targets together are ``passes`` times all sizes, or less where the
    caps of ``max_passes`` times each source's size leave no more.
    """
    cap = F.col("source_size") * F.lit(float(max_passes))
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * passes
    level, clamped = 0.0, -1
    while True:
        above = cap < F.col("weight") * F.lit(level)
        count, used, weight = sources.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if count == clamped or not weight:
            break
        level, clamped = max(level, (budget - used) / weight), count
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: float = 1.5, max_passes: float = 2.0,
            seed: int = 0) -> DataFrame:
    """How often each document is taken.

    Returns doc_id, source, size (its words), source_size, target (its
    source's), repetitions (whole ones), part (words of one more, cut after
    that many) and taken (words in all), one row per input row. NULL texts
    have size 0; NULL sources are one source, the last. Equal ids of a source
    share their place in the hash order, so repeated rows are taken alike; rows
    without an id are taken each on its own.
    """
    numbered = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return _row_mixture(numbered, weights, passes, max_passes, seed).drop("row")


def _row_mixture(docs: DataFrame, weights: Sequence[float], passes: float, max_passes: float, seed: int) -> DataFrame:
    """The mixture of numbered documents, with their ``row``."""
    step = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_STEPS))
    sizes = saved(docs.select("row", "doc_id", "source", word_count("text").alias("size"), step.alias("step")), "sizes")
    steps = sizes.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    sources = steps.groupBy("source").agg(F.sum("step_size").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, weights), passes, max_passes)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    before = F.coalesce(F.sum("step_size").over(Window.partitionBy("source").orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.col("target") - F.col("repetitions") * F.col("source_size") - F.col("before")
    share = F.when(F.col("step_size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest / F.col("step_size"))))
    shares = (
        steps.withColumn("before", before).alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "step", "step_size", "before", "source_size", "target", whole.alias("repetitions"))
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
    )
    # Rounded up or down by hash, so that many short documents do not all round the same way.
    own = F.when(F.col("doc_id").isNull(), F.col("row"))
    toss = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", own), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (
        sizes.alias("d")
        .join(shares.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.step") == F.col("s.step")))
        .select("row", "doc_id", "d.source", "size", "source_size", "target", "repetitions",
                F.floor(F.col("size") * F.col("share") + toss).alias("part"))
        .withColumn("part", F.least("part", "size"))
        .withColumn("taken", F.col("size") * F.col("repetitions") + F.col("part"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), passes: float = 1.5,
                    max_passes: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: one row per repetition, the last one cut where the target ends.

    The columns are those of ``docs`` and ``turn``, the number of the repetition.

    Documents without words are taken in whole repetitions only. ``doc_id``
    repeats with the document.
    """
    rows = saved(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("n")), "rows")
    taken = _row_mixture(rows.select(F.col("n").alias("row"), "row.doc_id", "row.source", "row.text"), weights, passes, max_passes, seed).select(
        F.col("row").alias("n"), "size", "repetitions", "part")
    turns = F.sequence(F.lit(1), F.col("repetitions") + F.when(F.col("part") > 0, 1).otherwise(0))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                               F.lit(1), F.col("part").cast("int")), "")
    text = F.when((F.col("turn") > F.col("repetitions")) & (F.col("part") < F.col("size")), cut).otherwise(
        F.col("row.text"))
    return (
        rows.join(taken, "n")
        .where((F.col("repetitions") > 0) | (F.col("part") > 0))
        .withColumn("turn", F.explode(turns))
        .select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "turn"], "turn")
    )
