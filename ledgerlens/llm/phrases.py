"""Phrase collocations: word sequences that occur together far more often than their parts would by chance.

Phrases are found by SON partitioning. The texts of each language are dealt into
shards that fit a task. A phrase with the wanted number of occurrences must reach
its proportional part of them in one shard at least, so every shard is mined
completely with that lower support. Of the phrases that are frequent somewhere,
those stay that could reach the support if every other shard fell just short of
its part. They are then counted exactly in every shard.

A filter of a fixed size tells the second pass which phrases to count. It may let
others through: they are counted exactly too, and fall short of the support.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved

#: Bytes of text in a shard.
SHARD_BYTES = 24 << 20
#: Shards of a language at least, so that a few languages keep many machines busy.
LEAST_SHARDS = 8
#: Bits of the filter, as a power of two, and how many of them each phrase sets.
_BITS, _SET = 27, 3
#: 64-bit words of the filter that one task puts together.
_BLOCK = 1 << 14
#: Bytes of text that are split into words together.
_PORTION = 1 << 20
#: Stands between pieces, which no phrase crosses. It ends pieces itself, so it is never a word.
_STOP = b"."
_UPPER = bytes(range(65, 91))
_PLAIN = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r" + _UPPER, b" " + _STOP * 10 + _UPPER.lower())


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return len(self) - 1


def read_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, list[bytes]]:
    """The words of all texts in a row, as places in a list of distinct ones; 0 stands between pieces."""
    numbers, found, portion, size = _Numbers({_STOP: 0}), [np.zeros(1, np.int64)], [], 0

    def flush() -> None:
        words = (b" . ".join(portion)).translate(_PLAIN).replace(_STOP, b" . ").split()
        found.extend([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)])
        portion.clear()

    for text in texts:
        portion.append((text.as_py() or "").encode())
        size += len(portion[-1])
        if size >= _PORTION:
            flush()
            size = 0
    flush()
    return np.concatenate(found), list(numbers)


def frequent_phrases(words: np.ndarray, hashes: np.ndarray, longest: int, is_kept: Callable[[np.ndarray, np.ndarray], np.ndarray]
                     ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, a place where each begins, count, hash) of the distinct phrases that ``is_kept`` keeps by count and hash.

    A phrase is looked at only where both phrases that are one word shorter were kept.
    """
    places = np.flatnonzero(words)
    key, before = words[places], None
    for length in range(1, longest + 1):
        if not len(places):
            return
        _, first, own, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        last = hashes[words[places[first] + length - 1]]
        found = last if before is None else (before[first] * np.uint64(0x9E3779B97F4A7C15)) ^ last
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        kept = is_kept(count, found)
        yield length, places[first[kept]], count[kept], found[kept]
        stays = kept[own]
        places, own = places[stays], own[stays]
        pair = np.flatnonzero(np.diff(places) == 1)
        key, before, places = own[pair] << 32 | own[pair + 1], found[own[pair]], places[pair]


def _word_hashes(distinct: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))


def _bits(hashes: np.ndarray) -> list[np.ndarray]:
    """The places in the filter that each hash sets."""
    step = hashes >> np.uint64(32) | np.uint64(1)
    return [(hashes + np.uint64(i) * step) & np.uint64((1 << _BITS) - 1) for i in range(_SET)]


def _filter_of(candidates: DataFrame) -> np.ndarray:
    """The filter as 64-bit words. Tasks put it together in blocks, so the driver gets 16 MB however many candidates there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.concatenate(_bits(batch.column("phrase").to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)), pa.array(
                (np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["word", "bit"])

    def block(rows: pa.Table) -> pa.Table:
        words = np.zeros(_BLOCK, np.int64)
        words[rows["word"].to_numpy() % _BLOCK] = rows["bits"].to_numpy()
        return pa.table({"block": rows["block"][:1], "words": pa.array([words.tobytes()], pa.binary())})

    words = candidates.mapInArrow(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    blocks = words.withColumn("block", F.floor(F.col("word") / _BLOCK)).groupBy("block").applyInArrow(block, "block long, words binary")
    found = np.zeros(1 << _BITS - 6, np.uint64)
    for row in blocks.collect():
        found[row.block * _BLOCK:(row.block + 1) * _BLOCK] = np.frombuffer(row.words, np.uint64)
    return found


def phrase_counts(docs: DataFrame, support: int, longest: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``longest`` words that occur ``support`` times or more in a language.

    The empty phrase stands for all words of the language. NULL languages are ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.monotonically_increasing_id().alias("row"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = saved(texts.groupBy("lang").agg(F.sum(size).alias("lang_bytes")), "language-sizes")
    count = F.greatest(F.ceil(F.col("lang_bytes") / shard_bytes), F.lit(LEAST_SHARDS))
    shards = texts.join(sizes, "lang").where("lang_bytes > 0").select(
        "lang", "lang_bytes", F.pmod(F.xxhash64("row"), count).alias("shard"), "text").groupBy("lang", "shard")

    def mine(shard: pa.Table) -> pa.Table:
        words, distinct = read_words(shard["text"])
        own = sum(len((t.as_py() or "").encode()) for t in shard["text"])
        least = -(-support * own // shard["lang_bytes"][0].as_py())
        found = list(frequent_phrases(words, _word_hashes(distinct, shard["lang"][0].as_py()), longest, lambda count, _: count >= least))
        # Phrases that are not listed may occur up to one time less than the local support: the row without a phrase says so.
        phrase = pa.array(np.concatenate([np.zeros(1, np.uint64), *(hashes for *_, hashes in found)]).view(np.int64),
                          mask=np.arange(1 + sum(len(hashes) for *_, hashes in found)) == 0)
        return pa.table({"lang": pa.repeat(shard["lang"][0].as_py(), len(phrase)), "phrase": phrase, "above": np.concatenate(
            [np.array([least - 1]), *(count - (least - 1) for _, _, count, _ in found)])})

    above = saved(shards.applyInArrow(mine, "lang string, phrase long, above long").groupBy("lang", "phrase").agg(
        F.sum("above").alias("above")), "local-phrases")
    rest = above.where("phrase IS NULL").select("lang", F.col("above").alias("rest"))
    candidates = above.where("phrase IS NOT NULL").join(rest, "lang").where(F.col("above") + F.col("rest") >= support).select("phrase")
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_of(candidates))

    def count_all(shard: pa.Table) -> pa.Table:
        lang = shard["lang"][0].as_py()
        words, distinct = read_words(shard["text"])
        names, counts = [b""], [np.array([np.count_nonzero(words)])]
        is_set = lambda bits: wanted.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)
        is_wanted = lambda _, hashes: np.logical_and.reduce([is_set(bits) for bits in _bits(hashes)])
        for length, places, count, _ in frequent_phrases(words, _word_hashes(distinct, lang), longest, is_wanted):
            names += [b" ".join([distinct[w] for w in row]) for row in words[places[:, None] + np.arange(length)].tolist()]
            counts.append(count)
        return pa.table({"lang": pa.repeat(lang, len(names)), "phrase": pa.array(names, pa.binary()).cast(pa.string()),
                         "count": np.concatenate(counts)})

    return shards.applyInArrow(count_all, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")).where((F.col("count") >= support) | (F.col("phrase") == ""))


def _first(rows: DataFrame, top: int, order: list[Column]) -> DataFrame:
    """The first ``top`` rows of each language with ``rank``; parts of a language are cut down before they meet."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
        F.col("rank") <= top)
    return ranked(ranked(rows.withColumn("part", part), "lang", "part"), "lang").drop("part")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, absorbed: int = 100,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's strongest phrases of two words or more.

    ``a`` is how often the phrase occurs and ``n`` how many words there are.
    Of all ways to cut the phrase in two, that with the lowest score counts:
    1000 * a * n / (l * r), rounded down, for parts that occur ``l`` and ``r``
    times. Phrases are left out where a longer one around them occurs at least
    ``absorbed`` percent as often. Words are lower-cased (A to Z only); no
    phrase crosses a line or one of ``.,;:!?``. NULL and empty texts have no words.
    """
    counts = saved(phrase_counts(docs, support, longest, shard_bytes), "phrases")
    words = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    size, part = F.size("words"), lambda start, length: F.array_join(F.slice("words", start, length), " ")
    # Counts only fall as phrases grow, so among longer ones those with one more word decide.
    around = words.where(size > 2).select("lang", "count", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias(
        "phrase")).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = words.where(size > 1).join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("count") * absorbed))
    cuts = kept.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("head"), part(F.col("cut") + 1, size).alias("tail"))
    side = lambda name, value: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(value))
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    scored = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"]).join(total, "lang").withColumns(
        {"over": (F.col("a") * 1000).cast("decimal(18,0)") * whole("n"), "under": whole("l") * whole("r")})
    lowest = scored.select("lang", "phrase", "a", "n", F.struct(F.expr("over div under").alias("score"), "cut", "l", "r").alias("at"))
    rows = lowest.groupBy("lang", "phrase", "a", "n").agg(F.min("at").alias("at")).select(
        "lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    return _first(rows, top, [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
