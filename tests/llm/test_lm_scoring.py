"""Losses against models counted by hand, and the order that they give."""

import math
import random
from collections import Counter

import pytest

from ledgerlens.llm import lm_scoring


def _loss(texts, vocabulary, text):
    """Bits per token with Dirichlet smoothing, straight from the definition; a text's end is a token."""
    orders = [Counter(), Counter(), Counter()]
    for t in texts:
        data = ("<", "<", *t.split(), ">")
        for i in range(2, len(data)):
            for k in range(3):
                orders[k][data[i - k:i + 1]] += 1

    def chance(gram):
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / vocabulary
        total = sum(n for g, n in orders[len(gram) - 1].items() if g[:-1] == gram[:-1])
        return (orders[len(gram) - 1][gram] + lower) / (total + 1)

    data = ("<", "<", *text.split(), ">")
    return sum(-math.log2(chance(data[i - 2:i + 1])) for i in range(2, len(data))) / (len(data) - 2)


@pytest.mark.parametrize("block", [lm_scoring.BLOCK, 20])
def test_losses_and_order(spark, monkeypatch, block):
    # Small ones, so that there are many blocks and parts, and texts that are longer than a block.
    monkeypatch.setattr(lm_scoring, "BLOCK", block)
    monkeypatch.setattr(lm_scoring, "PART", block)
    rnd = random.Random(2)
    texts = {i: " ".join(rnd.choices(["sun", "sea", "été"] if i % 2 else ["0x", "!!", "#"], k=30)) for i in range(24)}
    rows = [*texts.items(), (90, None), (91, ""), (None, "sun")]
    docs = spark.createDataFrame([(i, t, False) for i, t in rows], "doc_id long, text string, is_target boolean")
    target = spark.createDataFrame([(i,) for i in range(1, 20, 2)] + [(1,), (None,)], "doc_id long")
    found = {r.doc_id: r for r in lm_scoring.with_losses(docs, target).collect()}
    assert len(found) == len(rows)
    vocabulary = len(set(" ".join(texts.values()).split())) + 1
    for i in (1, 2, 21):
        assert found[i].tokens == len(texts[i].split())
        assert found[i].target_loss == pytest.approx(_loss([texts[k] for k in range(1, 20, 2)], vocabulary, texts[i]), 1e-9)
        assert found[i].background_loss == pytest.approx(_loss([*texts.values(), "sun"], vocabulary, texts[i]), 1e-9)
    assert max(found[i].score for i in texts if i % 2) < min(found[i].score for i in texts if not i % 2)
    for i in (90, 91):
        assert found[i][1:] == (0, None, None, 0.0)


def test_word_order_counts(spark):
    words = [f"w{k}" for k in range(50)]
    shuffled = random.Random(1).sample(words, 50)
    docs = spark.createDataFrame([(i, " ".join(words)) for i in range(9)] + [(9, " ".join(shuffled))], "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.with_losses(docs, docs.where("doc_id < 5")).collect()}
    assert found[9].target_loss > 5 * found[8].target_loss


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm_scoring.with_losses(docs, docs).collect() == []
