"""Source mixing against water-filling by hand, on odd rows."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import mixing

WEIGHTS = (5, 2, 1)


def targets(sizes, passes, cap):
    """Words to take from each source: shares by weight, capped sources leaving the rest to the others."""
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    found, open_ = {}, {s for s in sizes if sizes[s]}
    rest = passes * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > cap * sizes[s]}
        if not over:
            return found | {s: weight[s] * level for s in open_} | {s: 0 for s in sizes if not sizes[s]}
        for s in over:
            found[s] = cap * sizes[s]
            rest -= found[s]
        open_ -= over
    return found | {s: 0 for s in sizes if not sizes[s]}


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    text = lambda n: " ".join(rnd.choices(["a", "bé", " ", "c\tc"], k=n))
    found = [(i, rnd.choice(["a", "b", "b", "ü", None, "d"]), text(rnd.randrange(40)), "x", 1) for i in range(900)]
    return found + [(2000, "b", text(3000), "x", 1), (2001, "only", None, "x", 1), (2002, "b", "", "x", 1), (2003, None, None, None, None)] + [
        (None, "many", "word", "x", 1)] * 2000 + [found[3]] * 2


SCHEMA = "doc_id long, source string, text string, size string, turn int"


def test_taken_words_meet_the_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken, own = Counter(), Counter(), Counter()
    for _, source, text, *_ in rows:
        sizes[source] += size(text)
    expected = targets(sizes, 1.5, 2.0)
    got = mixing.mixture(docs, WEIGHTS, 1.5, 2.0).collect()
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(r[0]), size(r[2])) for r in rows)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.repetitions * r.size + r.part
        taken[r.source] += r.taken
        own[r.source] += 1
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 3 * own[source] ** 0.5 + 0.02 * expected[source]
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixture(docs, WEIGHTS, 1.5, 2.0).collect()))


def test_mix_holds_the_taken_words(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] is not None][:-2], SCHEMA)
    words, texts = Counter(), {r[0]: r[2] for r in rows}
    mixed = mixing.mixed_documents(docs, WEIGHTS, 1.5, 2.0)
    assert mixed.columns == ["doc_id", "source", "text", "size", "turn"]
    for r in mixed.collect():
        assert (texts[r.doc_id] or "").startswith(r.text or "")
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert {r.doc_id: r.taken for r in mixing.mixture(docs, WEIGHTS, 1.5, 2.0).collect() if r.taken} == {i: n for i, n in words.items() if n}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mixture(none).collect() == [] and mixing.mixed_documents(none).collect() == []
