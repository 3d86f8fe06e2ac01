"""Length histogram against counting by hand."""

import random

from ledgerlens.llm import token_counts as tc


def test_histogram_answers_every_limit(spark, monkeypatch):
    monkeypatch.setattr(tc, "_BAND", 7)
    rnd, ranks = random.Random(4), tc.read_ranks()
    texts = [" ".join(rnd.choices(["alpha", "beta", "naïve", "42", "\n"], k=rnd.randrange(60))) for _ in range(120)]
    texts += [None, "", "same", "same"]
    sizes = [len(tc._encoding(ranks).encode_ordinary(t or "")) for t in texts]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, length int")
    hist = tc.length_histogram(docs, ranks).cache()
    rows = hist.collect()
    assert sorted(r.length for r in rows) == sorted(set(sizes))
    for r in rows:
        assert r.documents == sizes.count(r.length)
        assert r.longer_documents == sum(s > r.length for s in sizes)
        assert r.kept_tokens == sum(min(s, r.length) for s in sizes)
        assert r.total_tokens == sum(s for s in sizes if s <= r.length)
    limits = [0, 1, 5, 33, 10_000]
    assert tc.tokens_within(hist, limits) == {n: sum(min(s, n) for s in sizes) for n in limits}
    assert tc.length_quantile(hist, 0.5) == sorted(sizes)[len(sizes) // 2 - 1]


def test_no_documents(spark):
    hist = tc.length_histogram(spark.createDataFrame([], "text string"), tc.read_ranks())
    assert hist.collect() == [] and tc.tokens_within(hist, [8]) == {8: 0} and tc.length_quantile(hist, 0.5) is None
