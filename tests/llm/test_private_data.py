"""Personal data against the plain patterns. All addresses and numbers here are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from ledgerlens.llm import private_data as pd_


def plain(text):
    """Spans of the four plain kinds by searching from the left with the patterns as they are."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, ok) in rules.items() for m in re.finditer(pattern, text) if ok(m[0])]


def test_plain_kinds_are_those_of_the_patterns():
    rnd = random.Random(3)
    bits = ["a", "b@", "@", ".c", "x.y", "-", "+", "_", " ", "é", "1", "22", "255", "0256", ".", "+4", "(0)", "4111 1111 1111 1111",
            "5500-0000-0000-0004", "\n", "1.2.3.4", "a@b.de", "%"]
    for _ in range(4000):
        text = "".join(rnd.choices(bits, k=rnd.randrange(1, 25)))
        got = [(s["kind"], s["start"], s["stop"]) for s in pd_.find_spans(text) if s["kind"] in pd_.PLAIN_KINDS]
        assert got == plain(text), text


def test_check_digits_and_context():
    kinds = lambda text: [(s["kind"], text[s["start"]:s["stop"]]) for s in pd_.find_spans(text)]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds("pay to GB82 WEST 1234 5698 7654 32 TODAY")
    assert not [k for k, _ in kinds("pay to GB83 WEST 1234 5698 7654 32") if k == "iban"]
    assert kinds("RUT 12.345.678-5") == [("tax_id", "12.345.678-5")]
    assert kinds("part 12.345.678-5") == [] and kinds("RUT 12.345.678-6") == []
    near, far = pd_.find_spans("call +56 2 2345 6789"), pd_.find_spans("+56 2 2345 6789")
    assert near[0]["score"] > far[0]["score"] >= pd_.MIN_SCORE


def test_very_long_texts_take_linear_time():
    began = time.monotonic()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1.1 " * 500_000, "a@" * 1_000_000, "+1 " * 700_000, "A1" * 1_000_000):
        pd_.find_spans(text)
    assert time.monotonic() - began < 20


def test_rows_keep_their_columns(spark):
    rows = [(1, "x a@b.de, 1.2.3.4", "old", 5), (1, "x a@b.de, 1.2.3.4", "old", 5), (None, None, None, None), (2, "", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int")
    got = pd_.with_spans(docs).withColumns({"said": pd_.as_text(F.col("spans")), "masked": pd_.masked(F.col("text"), F.col("spans"))})
    assert sorted(((r.doc_id, r.kind, r.said, r.masked) for r in got.collect()), key=str) == sorted([
        (1, 5, "email:2:8,ip:10:17", "x [email], [ip]")] * 2 + [(None, None, "", None), (2, 1, "", "")], key=str)
    assert pd_.with_spans(docs.limit(0)).collect() == []
