"""Connected components against a plain union-find."""

import random

from ledgerlens.operators.components import connected_components


def _expected(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def _found(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    found = _found(spark, list(zip(ids, ids[1:])))
    assert len(found) == 1000 and set(found.values()) == {0}


def test_random_links_nulls_loops_and_repeats(spark):
    rnd = random.Random(2)
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(220)]
    pairs += pairs[:20] + [(None, 3), (5, None), (7, 7), (9999, 9999)]
    assert _found(spark, pairs) == _expected(pairs)


def test_no_links(spark):
    assert _found(spark, []) == {}
