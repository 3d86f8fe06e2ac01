"""LM scoring by cross-entropy difference.

Two n-gram models of the same order, smoothing and vocabulary predict each word
of a text, and its end, from the two words before: one learned from target
documents, one from the whole corpus as background. A document's score is its
loss per token under the target model less that under the background model: the
lower, the more it reads like the target. The vocabulary is the words of the
corpus and the end of a text.

Texts are counted in blocks. A block asks for each of its different n-grams
once, however often they occur in it, and gets the counts of the whole corpus
back in the order in which it asked. The n-grams are split by hash into parts
whose number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import saved

#: Words to a block of texts. A longer text is a block of its own.
BLOCK = 1 << 21
#: Words of the corpus to a part of the n-grams.
PART = 1 << 20
#: Bits of a hash beyond those that number the corpus's words: about one n-gram in 50,000 shares its hash with another.
SPARE_BITS = 16
#: Occurrences that the chance after one word less counts as (Dirichlet smoothing).
PRIOR = 1.0

MODELS = ("target", "background")
_START, _END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Places(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _packed(numbers: np.ndarray) -> bytes:
    """8-byte numbers, compressed with all their first bytes together, then all second ones and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _ascended(steps: bytes) -> np.ndarray:
    """Numbers from the packed differences between them."""
    return np.cumsum(_unpacked(steps, np.uint64), dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many texts to a row: their words as numbers, and the hashes of the words that the numbers stand for."""

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
        line = np.concatenate(words)
        # Frequent words get small numbers, and words as frequent as each other ascend by hash: both compress well.
        order = np.lexsort((hashes, -np.bincount(line, minlength=len(hashes))))
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.arange(len(order))
        return pa.RecordBatch.from_pydict({
            "doc_ids": pa.array([ids], pa.list_(id_type)), "sizes": [_packed(np.array(tokens, np.int64))],
            "tokens": [sum(tokens)],
            "hashes": [_packed(np.diff(hashes[order], prepend=np.uint64(0)))], "words": [_packed(numbers[line])]})

    places, words, tokens, ids, held = _Places(), [], [], [], 0
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            found = (text.as_py() or "").encode("utf-8").split()
            if tokens and held + len(found) > BLOCK:
                yield block()
                places, words, tokens, ids, held = _Places(), [], [], [], 0
            words.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
            tokens.append(len(found))
            ids.append(doc_id)
            held += len(found) + 1
    if tokens:
        yield block()


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, from the hashes of all but their last word and of that."""
    mixed = (before ^ (before >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + word
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _grams(block: dict, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the one, two and three words that end at each place, which of them count, and each place's text.

    A text with words has two starts before it and an end after it. A key is a
    hash of ``bits`` bits and one more that only single words have, so that the
    vocabulary can be told from the rest.
    """
    sizes = _unpacked(block["sizes"])
    texts = np.flatnonzero(sizes)
    lengths = sizes[texts] + 3
    begins = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    line = np.full(len(place), _START)
    line[begins + lengths - 1] = _END
    line[(place > 1) & (line != _END)] = _ascended(block["hashes"])[_unpacked(block["words"])]
    two = _joined(np.roll(line, 1), line)
    grams = np.stack([line, two, _joined(np.roll(two, 1), line)])
    grams >>= np.uint64(64 - bits)
    grams <<= np.uint64(1)
    grams[0] |= np.uint64(1)
    return grams, place >= np.array([[1], [1], [2]]), np.repeat(texts, lengths)


def _marked(targets: pa.Table) -> pa.Table:
    """One bit for each text of a block up to the last that the target model learns from: whether it does."""
    places = targets["place"].to_numpy()
    marks = np.zeros(places.max() + 1, bool)
    marks[places] = True
    return pa.table({"block": targets["block"][:1], "marks": pa.array([zstandard.compress(np.packbits(marks).tobytes())])})


def _asked(parts: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's different n-grams by part, ascending, with their number in its target texts and in all its texts."""
    edges = np.array([(part << bits + 1) // parts for part in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                grams, counts, text = _grams(block, bits)
                keys, background = np.unique(grams[counts], return_counts=True)
                marks = zstandard.decompress(block["marks"]) if block["marks"] else b""
                is_target = np.isin(text, np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8))))
                own, number = np.unique(grams[counts & is_target], return_counts=True)
                target = np.zeros_like(background)
                target[np.searchsorted(keys, own)] = number
                bounds = np.array([0, *np.searchsorted(keys, edges), len(keys)])
                filled = np.flatnonzero(np.diff(bounds))
                slices = [slice(bounds[part], bounds[part + 1]) for part in filled]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(filled, pa.int64()), "block": pa.array([block["block"]] * len(filled), pa.int64()),
                    "steps": pa.array([_packed(np.diff(keys[s], prepend=np.uint64(0))) for s in slices], pa.binary()),
                    "target": pa.array([_packed(target[s]) for s in slices], pa.binary()),
                    "background": pa.array([_packed(background[s]) for s in slices], pa.binary())})
    return ask


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the different ones, ascending."""
    order = np.argsort(keys)
    keys = keys[order]
    ranks, steps = np.empty(len(keys), np.int32), np.zeros(len(keys), bool)
    steps[1:] = keys[1:] != keys[:-1]
    ranks[order] = np.cumsum(steps, dtype=np.int32)
    return ranks


def _answered(bits: int) -> Callable[[pa.Table], pa.Table]:
    """For one part of the n-grams the counts of the whole corpus, as each block asked for them.

    Each row also has the part's number of different words and of their
    occurrences. The start of a text, which is never predicted, is no word.
    """
    start = np.uint64(int(_START) >> 64 - bits << 1 | 1)

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_ascended(steps) for steps in asked["steps"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        every = np.concatenate(keys)
        ranks = _ranks(every)
        is_word = np.zeros(ranks.max() + 1, bool)
        is_word[ranks[(every & np.uint64(1) == 1) & (every != start)]] = True
        found = {"part": asked["part"], "block": asked["block"]}
        totals = {"words": is_word.sum()}
        for model in MODELS:
            sums = np.zeros(len(is_word), np.int64)
            np.add.at(sums, ranks, np.concatenate([_unpacked(counts) for counts in asked[model].to_pylist()]))
            found[model] = pa.array([_packed(sums[r]) for r in np.split(ranks, ends)], pa.binary())
            totals[f"{model}_words"] = sums[is_word].sum()
        return pa.table(found | {name: pa.array([int(n)] * len(keys), pa.int64()) for name, n in totals.items()})
    return answer


def _losses(vocabulary: int, totals: dict[str, int], bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Bits per token of each text of a block under both models."""

    def losses(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, = blocks.to_pylist()
        sizes = _unpacked(block["sizes"])
        found = {"doc_id": blocks["doc_ids"].combine_chunks().flatten(), "tokens": pa.array(sizes)}
        grams, counts, text = _grams(block, bits)
        grams = grams[counts]
        places = np.zeros(counts.shape, np.int32)
        places[counts] = _ranks(grams)
        predicted = np.flatnonzero(counts[2])
        # Where the answers for each token's n-grams stand, and those for the words before it.
        own, before = places[:, predicted], places[:2, predicted - 1]
        answers = answers.sort_by("part")
        for model in MODELS:
            seen = np.concatenate([np.zeros(0), *map(_unpacked, answers[model].to_pylist())])
            chance = 1 / vocabulary
            for place, context in zip(own, (totals[model], *(seen[p] for p in before)), strict=True):
                chance = (seen[place] + PRIOR * chance) / (context + PRIOR)
            bits_by_text = np.bincount(text[predicted], -np.log2(chance), len(sizes))
            found[f"{model}_loss"] = pa.array(bits_by_text / (sizes + 1), mask=sizes == 0)
        return pa.table(found)
    return losses


def with_losses(docs: DataFrame, is_target: DataFrame) -> DataFrame:
    """doc_id, tokens, target_loss, background_loss (bits per token) and score, their difference, per input row.

    ``is_target`` has the ``doc_id`` of the documents that the target model
    learns from. ``tokens`` is the number of words; losses are means over the
    words and the end. NULL texts and those without words have no tokens, NULL
    losses and score 0.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = saved(docs.select("doc_id", "text").mapInArrow(
        _blocks, f"doc_ids array<{id_type}>, sizes binary, tokens long, hashes binary, words binary").withColumn(
        "block", F.monotonically_increasing_id()), "blocks", "zstd")
    # Only ids are shuffled to find the target documents; texts stay where they are.
    marks = saved(blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(
        is_target.select("doc_id"), "doc_id", "left_semi").select("block", "place").groupBy("block").applyInArrow(
        _marked, "block long, marks binary"), "marks")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    bits = min(63, tokens.bit_length() + SPARE_BITS)
    asked = blocks.select("block", "sizes", "hashes", "words").join(marks, "block", "left").mapInArrow(
        _asked(tokens // PART + 1, bits), "part long, block long, steps binary, target binary, background binary")
    answers = saved(asked.groupBy("part").applyInArrow(
        _answered(bits), "part long, block long, target binary, background binary, words long, target_words long, "
                         "background_words long"), "counts", "zstd")
    sums = ["words", *[f"{m}_words" for m in MODELS]]
    words, *totals = answers.groupBy("part").agg(*[F.max(c).alias(c) for c in sums]).agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in sums]).first()
    losses = blocks.select("block", "doc_ids", "sizes", "hashes", "words").groupBy("block").cogroup(
        answers.drop(*sums).groupBy("block")).applyInArrow(
        _losses(max(words, 1), dict(zip(MODELS, totals, strict=True)), bits),
        f"doc_id {id_type}, tokens long, target_loss double, background_loss double")
    return losses.withColumn("score", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))
