"""Connected components against a union-find over small graphs."""

from __future__ import annotations

import random

from salesmart.operators.components import connected_components


def brute(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def run(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_links_with_loops_repeats_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += links[:20] + [(7, 7), (900, 900), (None, 3), (4, None)]
    assert run(spark, links) == brute(links)


def test_no_links(spark):
    assert run(spark, []) == {}


def test_long_chain_in_random_id_order(spark):
    ids = list(range(2000))
    random.Random(9).shuffle(ids)
    links = list(zip(ids, ids[1:]))
    assert run(spark, links) == {x: 0 for x in ids}
