"""SimHash fingerprints and groups against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import simhash


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "One two", "ÉCOLE Là bas\x0b x y İstanbul",
                                  "a b c d e f g", "the the the the the", "word " * 70_000 + "end"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.text_fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_bit_planes_find_every_near_pair(radius):
    rnd = random.Random(radius)
    base = [rnd.getrandbits(64) for _ in range(40)]
    values = [b ^ sum(1 << k for k in rnd.sample(range(64), rnd.randrange(7))) for b in base for _ in range(6)]
    prints = np.array(values, np.uint64)
    ends = np.full(len(values), len(values))
    found = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, ends, radius) for a, b in zip(i, j)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if (values[i] ^ values[j]).bit_count() <= radius}


def _components(ids, prints):
    group = {i: i for i in range(len(ids))}
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: min((ids[k] for k in group if group[k] == group[i] and ids[k] is not None), default=None) for i in group}


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_CELL", 8)  # small cells, so that large keys are split
    rnd = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(12):
        own = rnd.choices(words, k=150)
        for _ in range(6):
            edited = own[:]
            for _ in range(rnd.randrange(4)):
                edited[rnd.randrange(150)] = rnd.choice(words)
            texts.append(" ".join(edited))
    texts += [None, "", "  ", "one", "One", texts[0], texts[0]] + ["copy of one text"] * 20
    ids = list(range(100, 100 + len(texts)))
    ids[3] = None
    rows = [(i, t, "x", "y") for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    found = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = _components(ids, prints)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(
        ((i, f"{p:016x}", expected[k]) for k, (i, p) in enumerate(zip(ids, prints))), key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
