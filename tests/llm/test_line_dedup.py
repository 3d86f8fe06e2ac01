"""Repeated runs of lines against a search of all pairs of documents."""

import random
import time

from ledgerlens.llm.line_dedup import without_repeated_runs


def plain(rows, least):
    """Lines of every run of at least ``least`` words that also stands earlier in the corpus."""
    cut = {i: set() for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if j > i or a is None or b is None:
                continue
            x, y = a.split("\n"), b.split("\n")
            for shift in range(1 if i == j else 1 - len(y), len(x)):
                run = []
                for k in [*range(max(0, shift), min(len(x), len(y) + shift)), None]:
                    if k is not None and x[k] == y[k - shift]:
                        run.append(k)
                    else:
                        if sum(len(x[p].split()) for p in run) >= least:
                            cut[i] |= set(run)
                        run = []
    return {i: None if t is None else "\n".join(s for k, s in enumerate(t.split("\n")) if k not in cut[i])
            for i, t in rows}


def test_runs_match_all_pairs(spark):
    rnd = random.Random(3)
    line = lambda: " ".join(rnd.choices(["aa", "bb", "cc", "dd", "ee"], k=rnd.randrange(0, 14))) + str(rnd.random())
    passages = [[line() for _ in range(n)] for n in (1, 4, 6, 9)]
    rows = []
    for i in range(60):
        text = [line() for _ in range(rnd.randrange(6))]
        for p in rnd.sample(passages, rnd.randrange(3)):
            text += p + [line()]
        rows.append((i, "\n".join(text)))
    long_line = " ".join(map(str, range(70)))
    rows += [(60, None), (61, ""), (62, rows[5][1]), (63, long_line + "\nown"), (64, "x\n" + long_line + "\n\ny"),
             (65, f"{long_line}\n\n{long_line}"), (66, "same\n" * 80)]
    docs = spark.createDataFrame([(i, t, "k", [1]) for i, t in rows], "doc_id long, text string, key string, runs array<int>")
    found = without_repeated_runs(docs, 20)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == plain(rows, 20)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (2, "other")], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.text) for r in without_repeated_runs(docs).collect())
    assert found == [("2", text), ("2", "other"), ("3", ""), ("3", ""), ("None", "")]
    assert without_repeated_runs(docs.limit(0)).collect() == []


def test_a_part_that_stands_earlier_does_not_hide_a_repeated_passage(spark):
    rows = []
    for n in range(20):
        a, b = (f"{side}{n}" + " word" * 29 for side in "ab")
        rows += [(3 * n, a), (3 * n + 1, f"{a}\n{b}"), (3 * n + 2, f"{a}\n{b}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_runs(docs).collect()} == plain(rows, 50)


def test_very_many_equal_or_empty_lines_take_linear_time(spark):
    began = time.monotonic()
    rows = [(1, "same line\n" * 160_000), (2, "\n" * 300_000 + "word " * 60), (3, "a b\nc d\n" * 50_000)]
    found = {r.doc_id: r.text for r in without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].split("\n")[0] == "same line" and len(found[1]) < 100
    assert found[2] == rows[1][1] and len(found[3]) < 100
    assert time.monotonic() - began < 60
