"""Phrase collocations against counting every phrase of every text."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, count int"


def expected(rows, support, longest, top, absorbed):
    counts, total = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    often = {k: c for k, c in counts.items() if c >= support}
    found = {}
    for (lang, words), a in often.items():
        longer = [c for (other, w), c in often.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if len(words) < 2 or any(100 * c >= absorbed * a for c in longer):
            continue
        sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("shard_bytes, absorbed, top", [(1 << 20, 100, 2000), (700, 80, 2000), (2500, 100, 3)])
def test_phrases_of_odd_texts(spark, shard_bytes, absorbed, top):
    rnd = random.Random(shard_bytes)
    words = ["the", "The", "of", "new", "york", "city", "São", "são", "a\x00b", "\x1c", "x", "état", "ÉTAT"]
    rows = []
    for i in range(150):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"]) for _ in range(rnd.randrange(40)))
        rows.append((i, rnd.choice(["en", "en", "en", "pt", None, "und"]), text + rnd.choice(["", "New York City", "?"]), "p", 1))
    rows += [(None, "en", None, None, None), (1, "en", "", "p", 1), (2, "nothing", None, "p", 1)] + [(3, "en", "a a a a a a a " * 20, "p", 1)] * 3
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 12, 5, top, absorbed, shard_bytes)
    assert sorted(map(tuple, got.collect())) == expected(rows, 12, 5, top, absorbed)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
