"""Round trips through WARC files, with payloads that quote other archives, read in small splits."""

import base64
import hashlib
import random

import pytest

from ledgerlens.llm import warc
from ledgerlens.session import new_folder

#: A payload made up for the test: it looks like records, one of which would even end at a real one.
QUOTE = "see\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def _digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("split", ["900", "128m"])
def test_round_trip(spark, split):
    rnd = random.Random(3)
    html = ["".join(rnd.choices(["<p>", "été", "\r\n", "x" * 40, QUOTE, "WARC/1.", "\nWARC/1.1\r\n"], k=rnd.randrange(12)))
            for _ in range(30)] + [None, "", "same", "same", "same", QUOTE]
    pages = spark.createDataFrame([(i, f"http://a/{i} b" if i % 7 else None, t, 1) for i, t in enumerate(html)],
                                  "page_id long, url string, html string, size int")
    folder = new_folder(spark, "archive")
    warc.write_archive(pages.repartition(2), folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = warc.read_archive(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    found = {int(r.record_id[10:-1]): r for r in rows}
    assert len(rows) == len(html) == len(found)
    texts = [t or "" for t in html]
    for i, text in enumerate(texts):
        r, first = found[i], texts.index(text)
        assert (r.type, r.refers_to) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
        assert r.size == len(text.encode()) and r.digest == "sha1:" + _digest(text)
        assert bytes(r.payload) == (text.encode() if first == i else b"")
        assert r.uri == (f"http://a/{i}%20b" if i % 7 else None)


def test_small_payloads_repeated_rows_and_no_pages(spark):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "long enough"), (4, None, "long enough"), (4, None, "long enough"),
            (None, None, "long enough")]
    folder = new_folder(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, min_bytes=5)
    kinds = sorted((r.record_id, r.type) for r in warc.read_archive(spark, folder).collect())
    assert kinds == [("<urn:page:1>", "response"), ("<urn:page:2>", "response"), ("<urn:page:3>", "response"),
                     ("<urn:page:4>", "revisit"), ("<urn:page:4>", "revisit"), ("<urn:page:>", "revisit")]
    empty = new_folder(spark, "archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archive(spark, empty).collect() == []


def test_splits_may_change_during_a_read(spark, sf001, tmp_path):
    from ledgerlens.llm.frames import table

    pages = table(spark, sf001, "pages")
    warc.write_archive(pages, str(tmp_path / "archive"))
    size, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {name: spark.conf.get(name) for name in (size, cost)}
    try:
        spark.conf.set(cost, "0")
        spark.conf.set(size, str(150_000))
        records = warc.read_archive(spark, str(tmp_path / "archive"))
        spark.conf.set(size, str(230_000))
        assert records.select("record_id").distinct().count() == pages.count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
