"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Encoding follows the model's merge order with an agenda of candidate merges.
Each candidate is skipped with a given probability, decided by a hash keyed
with the seed, the document and its copy, the word and its place in the text, so
every occurrence of a word is cut anew while a rerun repeats every cut.
Without dropout the pieces are those of the SentencePiece library.

As the hash alone decides, the agendas of many words can be worked off side by
side: each turn takes the next merge of every word that still has one. And a word
keeps its cut without dropout unless one of the merges that led there is skipped,
so only words that lose one have an agenda at all.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Parts of a text that no piece crosses: letters, or other characters, with the space marks before them.
_SEGMENTS = re.compile(rf"\n+|{SPACE}*+(?:[^\W\d_²]++|(?:[^\w{SPACE}\n]|[\d_²])++)|{SPACE}+")
#: Stands among segments for a space mark of the text itself.
_MARK = ""
#: Segments encoded without dropout that a process keeps; a full store starts anew.
_KEPT = 300_000
#: Characters of documents that are encoded together.
_PORTION = 2_000_000
#: Documents that are passed on together, which bounds the memory their pieces take.
_ROWS = 1000
#: Segments whose agendas are worked off side by side.
_TOGETHER = 1 << 15
#: Longer segments have an agenda of their own.
_LONG = 100
_NEVER = np.iinfo(np.int64).max
_ALL = (1 << 64) - 1


def _place_keys(document: int, seed: int, count: int) -> np.ndarray:
    """A 64-bit key for each of the first ``count`` places of a document."""
    start = np.uint64(xxhash.xxh64_intdigest((document & _ALL).to_bytes(8, "little"), seed & _ALL))
    mixed = (start + np.arange(count, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _word_hashes(points: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in a row of code points, keyed with its own of the ``keys``."""
    sizes = np.diff(starts, append=len(points))
    place = np.arange(len(points)) - np.repeat(starts, sizes)
    mixed = (points + np.repeat(keys, sizes)) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(mixed ^ mixed >> np.uint64(32), starts)


def _packed(left, middle, right):
    """A merge's places in its word as one 64-bit value; all values are 64-bit, one each or arrays."""
    return left << np.uint64(40) | middle << np.uint64(20) | right


def _tossed(mixed, merge, limit):
    """Whether a merge is skipped in the word with the given hash."""
    toss = (mixed ^ merge) * np.uint64(0x9E3779B97F4A7C15)
    return ((toss ^ toss >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) < limit


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Rows(NamedTuple):
    """Arrays of different lengths in a row; ``stops`` has where each ends, after a 0."""

    values: np.ndarray
    stops: np.ndarray

    def take(self, places: np.ndarray) -> Rows:
        sizes = self.stops[places + 1] - self.stops[places]
        return Rows(self.values[_ranges(self.stops[places], sizes)], np.concatenate([[0], np.cumsum(sizes)]))

    def then(self, others: Rows) -> Rows:
        return Rows(np.concatenate([self.values, others.values]), np.concatenate([self.stops, self.stops[-1] + others.stops[1:]]))


def _rows(arrays: list, kind: type) -> Rows:
    return Rows(np.concatenate([np.zeros(0, kind), *arrays]).astype(kind), np.cumsum([0, *map(len, arrays)]))


def _grouped(group: np.ndarray, values: np.ndarray, count: int) -> Rows:
    """``values`` by their group, in the order in which they stand."""
    turn = np.argsort(group, kind="stable")
    return Rows(values[turn], np.searchsorted(group[turn], np.arange(count + 1)))


class PieceCodec:
    """Merge-type (BPE) SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.vocab_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.order = {names[i]: -lib.get_score(i) for i in plain}
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback, so decoding could lose text")
        if crossing := [p for p in self.ids if len(_SEGMENTS.findall(p)) > 1]:
            raise ValueError(f"pieces of the model join letters and other characters, such as {crossing[0]!r}")
        self.text = [names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.names = names
        self._pairs()
        self._forget()

    def _forget(self) -> None:
        """Empties the store of plain cuts: the place of each word, its pieces and the merges that led to them."""
        self.places: dict[str, int] = {}
        self.pieces, self.merges = _rows([], np.int32), _rows([], np.uint64)

    def _fallback(self, text: str) -> list[int]:
        return [self.bytes[b] for b in text.encode("utf-8")]

    def _pairs(self) -> None:
        """A hash table from two neighbouring symbols to the piece that they make; characters of pieces are symbols."""
        symbols = dict(self.ids)
        for piece in self.ids:
            for c in piece:
                symbols.setdefault(c, len(self.text) + len(symbols))
        self.symbol = np.full(0x110000, -1, np.int64)
        for name, i in symbols.items():
            if len(name) == 1:
                self.symbol[ord(name)] = i
        made = {(symbols[p[:k]] << 32 | symbols[p[k:]]): i for p, i in self.ids.items() for k in range(1, len(p))
                if p[:k] in symbols and p[k:] in symbols}
        self.pair, self.made = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, np.int64)
        for key, i in made.items():
            slot = self._slot(key)
            while self.pair[slot] >= 0:
                slot = slot + 1 & 0xFFFFF
            self.pair[slot], self.made[slot] = key, i
        self.cost = np.full(len(self.text), _NEVER, np.int64)
        for place, i in enumerate(sorted(self.ids.values(), key=lambda i: self.order[self.names[i]])):
            self.cost[i] = place

    @staticmethod
    def _slot(key):
        return ((key >> 32) * 40503 + (key & 0xFFFFFFFF) * 30011) >> 3 & 0xFFFFF

    def _merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Piece that symbols a and b make, or -1."""
        key, found = a << 32 | b, np.full(len(a), -1, np.int64)
        left = np.flatnonzero((a >= 0) & (b >= 0))
        slot = self._slot(key[left])
        while len(left):
            there = self.pair[slot]
            hit = there == key[left]
            found[left[hit]] = self.made[slot[hit]]
            on = ~hit & (there >= 0)
            left, slot = left[on], slot[on] + 1 & 0xFFFFF
        return found

    def cut(self, word: str, key: int = 0, dropout: float = 0.0) -> list[int]:
        """Ids of one segment. ``key`` decides, with each merge's place, which merges are skipped."""
        size, order, u = len(word), self.order, np.uint64
        limit, points = u(dropout * (1 << 32)), np.frombuffer(word.encode("utf-32-le"), np.uint32)
        mixed = _word_hashes(points.astype(u), np.zeros(1, np.int64), np.full(1, key & _ALL, u))[0]
        end, before, agenda = list(range(1, size + 1)), list(range(-1, size - 1)), []

        def propose(left: int, middle: int, right: int) -> None:
            if (cost := order.get(word[left:right])) is not None:
                if not limit or not _tossed(mixed, _packed(u(left), u(middle), u(right)), limit):
                    heappush(agenda, (cost, left, middle, right))

        with np.errstate(over="ignore"):
            for i in range(size - 1):
                propose(i, i + 1, i + 2)
            while agenda:
                _, left, middle, right = heappop(agenda)
                if end[left] != middle or end[middle] != right:
                    continue  # one side has been merged meanwhile
                end[left], end[middle] = right, 0
                if right < size:
                    before[right] = left
                    propose(left, right, end[right])
                if before[left] >= 0:
                    propose(before[left], left, right)
        found, i = [], 0
        while i < size:
            piece = word[i:end[i]]
            found += [self.ids[piece]] if piece in self.ids else self._fallback(piece)
            i = end[i]
        return found

    def cut_all(self, words: list[str], keys: int | np.ndarray, dropout: float) -> tuple[Rows, Rows]:
        """What ``cut`` gives for each word and its key, all agendas worked off side by side, and the merges made."""
        keys = np.broadcast_to(np.asarray(keys, np.uint64), len(words))
        u, limit = np.uint64, np.uint64(dropout * (1 << 32))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        starts = np.cumsum(sizes) - sizes
        start = np.arange(len(points)) - np.repeat(starts, sizes)
        end, symbol = start + 1, self.symbol[points]
        mixed = _word_hashes(points.astype(u), starts, keys)
        piece, cost = np.full(len(word), -1, np.int64), np.full(len(word), _NEVER, np.int64)

        def propose(i: np.ndarray) -> None:
            """The merge of symbol i with the one after it."""
            i = i[i >= 0]
            last = i == len(word) - 1
            after = np.where(last, i, i + 1)
            found = np.where(last | (word[after] != word[i]), -1, self._merge(symbol[i], symbol[after]))
            if limit:
                skipped = _tossed(mixed[word[i]], _packed(start[i].astype(u), end[i].astype(u), end[after].astype(u)), limit)
                found = np.where(skipped, -1, found)
            piece[i] = found
            cost[i] = np.where(found < 0, _NEVER, self.cost[found] << 32 | start[i])

        propose(np.arange(len(word)))
        done_word, done_symbol, done_start, merged, merges = [], [], [], [word[:0]], [mixed[:0]]
        while len(word):
            firsts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(firsts, append=len(word))
            best = np.minimum.reduceat(cost, firsts)
            over = np.repeat(best == _NEVER, lengths)
            chosen = np.flatnonzero((cost == np.repeat(best, lengths)) & ~over)
            done_word.append(word[over])
            done_symbol.append(symbol[over])
            done_start.append(start[over])
            merged.append(word[chosen])
            merges.append(_packed(*(x.astype(u) for x in (start[chosen], end[chosen], end[chosen + 1]))))
            symbol[chosen], end[chosen] = piece[chosen], end[chosen + 1]
            stays = ~over
            stays[chosen + 1] = False
            chosen = np.cumsum(stays)[chosen] - 1
            word, start, end, symbol, piece, cost = (x[stays] for x in (word, start, end, symbol, piece, cost))
            propose(np.concatenate([chosen - 1, chosen]))
        word, symbol, start = map(np.concatenate, (done_word, done_symbol, done_start))
        found = _grouped(word, symbol.astype(np.int32), len(words))
        odd = np.unique(word[(symbol < 0) | (symbol >= len(self.text))])  # words with characters without a piece
        if len(odd):
            place = np.arange(len(words))
            place[odd] = len(words) + np.arange(len(odd))
            found = found.then(_rows([self.cut(words[i], int(keys[i]), dropout) for i in odd.tolist()], np.int32)).take(place)
        return found, _grouped(np.concatenate(merged), np.concatenate(merges), len(words))

    def encode_all(self, texts: list[str | None], documents: list[int], seed: int = 0,
                   dropout: float = 0.0) -> list[np.ndarray | None]:
        """Piece ids of each text. A space mark in the text itself is written as bytes, and stays one.

        ``documents`` has a number for each text, which decides about its merges with dropout.
        """
        own = [i for i, text in enumerate(texts) if text is not None]
        words, stops = [], [0]
        for i in own:
            if texts[i]:
                first, *others = f" {texts[i]}".split(SPACE)
                words += _SEGMENTS.findall(first.replace(" ", SPACE))
                for other in others:
                    words.append(_MARK)
                    words += _SEGMENTS.findall(other.replace(" ", SPACE))
            stops.append(len(words))
        at = self._known(words)
        cuts = self.pieces.take(at)
        if dropout:
            keys = [_place_keys(documents[i], seed, stop - start) for i, start, stop in zip(own, stops, stops[1:])]
            cuts = self._varied(words, at, np.concatenate([np.zeros(0, np.uint64), *keys]), dropout, cuts)
        ends = cuts.stops[stops].tolist()
        found: list[np.ndarray | None] = [None] * len(texts)
        for i, start, stop in zip(own, ends, ends[1:]):
            found[i] = cuts.values[start:stop]
        return found

    def _known(self, words: list[str]) -> np.ndarray:
        """Places of all words in the store; words met before are not cut again."""
        new = list(dict.fromkeys(w for w in words if w not in self.places))
        if len(self.places) + len(new) > _KEPT:
            self._forget()
            new = list(dict.fromkeys(words))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        pieces, merges = self._cuts(new, np.zeros(len(new), np.uint64), 0.0)
        self.pieces, self.merges = self.pieces.then(pieces), self.merges.then(merges)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def _varied(self, words: list[str], at: np.ndarray, keys: np.ndarray, dropout: float, plain: Rows) -> Rows:
        """The cuts with dropout: those in ``plain`` for words of which no merge is skipped."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        own = np.flatnonzero(sizes)
        if not len(own):
            return plain
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        mixed = _word_hashes(points, np.cumsum(sizes[own]) - sizes[own], keys[own])
        merges = self.merges.take(at[own])
        word = np.repeat(np.arange(len(own)), np.diff(merges.stops))
        skipped = _tossed(mixed[word], merges.values, np.uint64(dropout * (1 << 32)))
        changed = own[(np.bincount(word[skipped], minlength=len(own)) > 0) | (sizes[own] > _LONG)]
        place = np.arange(len(words))
        place[changed] = len(words) + np.arange(len(changed))
        return plain.then(self._cuts([words[i] for i in changed.tolist()], keys[changed], dropout)[0]).take(place)

    def _cuts(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[Rows, Rows]:
        """Pieces of each segment and its merges; merges of long ones are not kept."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        short, rest = np.flatnonzero((sizes > 0) & (sizes <= _LONG)), np.flatnonzero((sizes == 0) | (sizes > _LONG))
        pieces, merges = _rows([], np.int32), _rows([], np.uint64)
        for start in range(0, len(short), _TOGETHER):
            part = short[start:start + _TOGETHER]
            found = self.cut_all([words[i] for i in part.tolist()], keys[part], dropout)
            pieces, merges = pieces.then(found[0]), merges.then(found[1])
        others = [self.cut(words[i], int(keys[i]), dropout) if words[i] else self._fallback(SPACE) for i in rest.tolist()]
        place = np.argsort(np.concatenate([short, rest]))
        return pieces.then(_rows(others, np.int32)).take(place), merges.then(_rows([[]] * len(rest), np.uint64)).take(place)

    def encode(self, text: str, document: int = 0, seed: int = 0, dropout: float = 0.0) -> list[int]:
        return self.encode_all([text], [document], seed, dropout)[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids))[1:].decode("utf-8")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _with_columns(docs: DataFrame, sources: list[str], added: dict[str, str], make: Callable[..., list[pa.Array]],
                  dropped: tuple[str, ...] = ()):
    """``docs`` with the ``added`` columns (name and type), which ``make`` computes from the ``sources``.

    They take the place of older ones; ``dropped`` columns are read only.
    """
    kept = docs.drop(*added, *dropped)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                columns = {c: part.column(c) for c in part.schema.names if c not in added and c not in dropped}
                yield pa.RecordBatch.from_arrays([*columns.values(), *make(*map(part.column, sources))], [*columns, *added])

    fields = {f.name: f.dataType.simpleString() for f in kept.schema.fields} | added
    return docs.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in fields.items()))


def _texts(pieces: pa.Array, codec: PieceCodec) -> pa.Array:
    # One document at a time becomes Python numbers, which take nine times the room.
    return pa.array([codec.decode(p.values.to_numpy().tolist()) if p.is_valid else None for p in pieces], pa.string())


def encode(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0,
           keys: Sequence[str] = ("doc_id",), decoded: str | None = None) -> DataFrame:
    """``docs`` with ``pieces``, the ids of ``text``, and in the column named by ``decoded`` the text they stand for.

    The columns ``keys`` tell documents and their copies apart: together with the
    text and each word's place in it they decide which merges drop out.
    NULL texts have NULL pieces, empty texts none. An older ``pieces`` column
    is replaced. Decoding in the same pass needs half the Python processes,
    and so half the memory, of ``decode`` after ``encode``.
    """

    def ids(texts: pa.Array, documents: pa.Array) -> pa.Array:
        codec, found, portion, size = _codec(model), [], [], 0
        numbers = documents.to_pylist()

        def flush() -> None:
            found.extend(codec.encode_all(portion, numbers[len(found):len(found) + len(portion)], seed, dropout))
            portion.clear()

        for text in texts:
            portion.append(text.as_py())
            size += len(portion[-1] or "")
            if size >= _PORTION:
                flush()
                size = 0
        flush()
        ends = np.cumsum([0, *(0 if f is None else len(f) for f in found)], dtype=np.int32)
        values = pa.array(np.concatenate([np.zeros(0, np.int32), *(f for f in found if f is not None)]))
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([f is None for f in found], pa.bool_()))

    def columns(texts: pa.Array, documents: pa.Array) -> list[pa.Array]:
        coded = ids(texts, documents)
        return [coded] if decoded is None else [coded, _texts(coded, _codec(model))]

    added = {"pieces": "array<int>"} | ({decoded: "string"} if decoded else {})
    return _with_columns(docs.withColumn("_document", F.xxhash64(*keys, "text")), ["text", "_document"], added, columns,
                         ("_document",))


def decode(docs: DataFrame, model: bytes, name: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``pieces`` stand for in column ``name``; NULL where they are NULL."""
    return _with_columns(docs, ["pieces"], {name: "string"}, lambda coded: [_texts(coded, _codec(model))])
