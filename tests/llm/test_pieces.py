"""Pieces against the SentencePiece library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from ledgerlens.llm import pieces

ODD = ["", " ", "   two  spaces ", "\n\n a\n\tb \r\n", "plain words, twice plain words", "▁mark ▁▁ x▁",
       "École française 日本語 \U0001f600 \x00 \x7f", "<s> </s> <unk> <0x41>", "a" * 5000, "12,345.678 $$$###"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def test_without_dropout_equals_the_library(model, data_root):
    import pyarrow.parquet as pq

    lib, codec = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    texts = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet")).column("text").to_pylist()
    for text in [*ODD, *texts]:
        if text is not None and pieces.SPACE not in text:
            assert codec.encode(text) == lib.encode(text), text[:80]


def test_dropout_is_seeded_varied_and_lossless(model):
    codec = pieces.PieceCodec(model)
    rnd = random.Random(1)
    text = " ".join("".join(rnd.choices(["think", "ing", "re", "mark", "able", "engine", "water"], k=4)) for _ in range(200))
    cuts = {v: codec.encode(text, v, 3, 0.3) for v in range(4)}
    assert len({tuple(c) for c in cuts.values()}) == 4
    assert cuts[2] == codec.encode(text, 2, 3, 0.3)
    for t in [*ODD, text]:
        assert codec.decode(codec.encode(t, 1, 3, 0.5)) == t
    rare, often = (len(codec.encode(text, 0, 1, p)) for p in (0.05, 0.6))
    assert len(codec.encode(text)) < rare < often


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_side_by_side_equals_one_agenda_each(model, dropout):
    codec, rnd = pieces.PieceCodec(model), random.Random(7)
    words = [pieces.SPACE + "".join(rnd.choices("thearinowé日\u0378", k=rnd.randrange(1, 30))) for _ in range(3000)]
    found, _ = codec.cut_all(words, 11, dropout)
    assert [p.tolist() for p in np.split(found.values, found.stops[1:-1])] == [codec.cut(w, 11, dropout) for w in words]


def test_words_that_lose_no_merge_keep_their_cut(model, monkeypatch):
    monkeypatch.setattr(pieces, "_KEPT", 50)
    codec, rnd = pieces.PieceCodec(model), random.Random(8)
    texts = [" ".join("".join(rnd.choices("theari日\u0378", k=rnd.choice([1, 5, 9, 130]))) for _ in range(40)) for _ in range(20)]
    for seed, dropout in ((1, 0.05), (2, 0.4)):
        found = codec.encode_all(texts, list(range(20)), seed, dropout)
        for i, text in enumerate(texts):
            words = pieces._SEGMENTS.findall(f" {text}".replace(" ", pieces.SPACE))
            keys = pieces._place_keys(i, seed, len(words)).tolist()
            assert found[i].tolist() == [p for w, k in zip(words, keys) for p in codec.cut(w, k, dropout)]


def test_columns_round_trip(spark, model):
    rows = [(i, t, "old") for i, t in enumerate([*ODD, None, ODD[4]])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = pieces.decode(pieces.encode(docs, model, dropout=0.2), model).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((r[0], r[1]) for r in rows), key=str)
    assert all(r.decoded == r.text and (r.pieces is None) == (r.text is None) for r in found)
    assert pieces.encode(docs.limit(0), model).collect() == []
    in_one_pass = pieces.encode(docs, model, dropout=0.2, decoded="decoded").collect()
    assert sorted(in_one_pass, key=str) == sorted(found, key=str)


def test_dropout_varies_by_occurrence_and_copy(spark, model):
    word, count = " unbelievable", 300
    cuts = pieces.PieceCodec(model).encode(word[1:] + word * (count - 1), 5, 0, 0.3)
    texts, seen = pieces.PieceCodec(model), set()
    own = []
    for i in cuts:
        if texts.names[i].startswith(pieces.SPACE) and own:
            seen.add(tuple(own))
            own = []
        own.append(i)
    assert len(seen) > 4
    docs = spark.createDataFrame([(1, turn, word * 50) for turn in range(10)], "doc_id long, turn int, text string")
    found = pieces.encode(docs, model, keys=("doc_id", "turn")).collect()
    assert len({tuple(r.pieces) for r in found}) == 10
