"""Connected components against union-find on small graphs and a long chain."""

from __future__ import annotations

import random

from tessera.operators.components import connected_components


def expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {(x, find(x)) for x in parent}


def roots(spark, links):
    frame = spark.createDataFrame(links, "x long, y long")
    rows = [(r.node, r.root) for r in connected_components(frame).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_random_graph_with_repeats_and_nulls(spark):
    rng = random.Random(3)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    links += links[:10] + [(5, 5), (None, 4), (7, None)]
    assert roots(spark, links) == expected(links)


def test_chain_of_hundreds(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:]))
    assert roots(spark, links) == {(x, 0) for x in order}


def test_no_links(spark):
    assert roots(spark, []) == set()
