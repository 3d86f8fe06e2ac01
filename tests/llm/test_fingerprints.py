"""Fingerprints: likeness of long and of shifted texts, and paragraphs added and taken out."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp


def _likeness(spark, a, b):
    frame = spark.createDataFrame([(a, b)], "a string, b string")
    prints = frame.select(fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"))
    return prints.select(fp.likeness(F.col("a"), F.col("b"))).first()[0]


def _text(seed, words):
    rnd = random.Random(seed)
    return " ".join(str(rnd.randrange(10 ** 6)) for _ in range(words))


def test_unrelated_very_long_texts_are_not_alike(spark):
    assert _likeness(spark, _text(1, 210_000), _text(2, 210_000)) < 0.5


def test_one_word_in_front_of_a_long_line_changes_little(spark):
    line = _text(3, 600)
    assert _likeness(spark, line, f"new {line}") > 0.9
    assert _likeness(spark, line, _text(4, 600)) < 0.5


def test_paragraphs_added_and_taken_out(spark):
    frame = spark.createDataFrame([("a b c d\ne f", "g h i j", "g h i j\ne f\na b c d")], "a string, b string, whole string")
    a, b, whole = (fp.fingerprint(F.col(c)) for c in frame.columns)
    assert frame.select(fp.insert(a, b) == whole, fp.delete(whole, b) == a).first()[:] == (True, True)
