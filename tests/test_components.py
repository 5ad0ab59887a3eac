"""Connected components against a union-find on small random graphs and a long chain."""

from __future__ import annotations

import random

from kennel.operators.components import connected_components


def _expected(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_random_graphs_and_a_chain(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    links += [(i, i + 1) for i in range(100, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links + [(None, 1)], "a long, b long"), "a", "b").collect()
    expected = {n: c for n, c in _expected(links).items() if n != c}
    assert {r.node: r.component for r in found} == expected


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
