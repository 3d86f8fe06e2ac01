"""The classifier on patterned texts made up for the test, and its treatment of odd rows."""

import random
import zlib

import numpy as np

from ledgerlens.llm import quality


def _text(rnd, good):
    words = rnd.choices(["stone", "river", "of", "the", "walks", "and"], k=rnd.randrange(3, 400))
    return " ".join(w if good else w + rnd.choice(["!!", "##"]) for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(1)
    rows = [(i, _text(rnd, i % 3 > 0), "x") for i in range(400)]
    odd = [(1000, None, "x"), (1001, "", "x"), (None, "stone river", "x"), (7, rows[7][1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1000, 1), (3, None), (None, 0)],
                                   "doc_id long, quality int")
    net = quality.train(docs, labels)
    scored = quality.with_scores(docs, net).withColumn("held_out", quality.held_out()).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.doc_id is not None and r.doc_id < 400 and r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in tested)
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in tested]
    assert len(right) > 60 and np.mean(right) > 0.95
    assert quality.with_scores(docs.limit(0), net).collect() == []


def test_chunks_cover_the_whole_text():
    net = quality.fit([], [])
    plain = "a" * 5000
    assert net.score(plain) == net.score("a" * 5000) != net.score(plain[:-3] + "!!!")
    data = np.frombuffer((plain[:600]).encode(), np.uint8)
    assert net.answers(data).shape == (600 - quality.WIDTH + 1, quality.FILTERS)


def test_training_needs_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert 0 <= quality.train(docs, spark.createDataFrame([], "doc_id long, quality int")).score("a") <= 1
