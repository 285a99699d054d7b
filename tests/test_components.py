"""Components of links against a union-find, on chains, stars and random graphs."""

import random

from arclake.operators import graph
from arclake.operators.components import star_components


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_random_links_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    links += [(1000, 1000 + i) for i in range(1, 60)] + [(2000 + i, 2001 + i) for i in range(150)]
    got = {r.node: r.component for r in star_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = _union_find([x for x in links if x[0] != x[1]])
    assert got == want


def test_nothing_to_link(spark):
    rows = spark.createDataFrame([(1, 1), (None, 2)], "a bigint, b bigint")
    assert star_components(rows).count() == 0


def test_a_chain_of_a_thousand_characters(spark):
    rng = random.Random(1)
    names = list(range(1, 1001))
    rng.shuffle(names)
    rows = [(i, c) for i, pair in enumerate(zip(names, names[1:])) for c in pair]
    edges = spark.createDataFrame(rows, "event_id bigint, character_id bigint")
    assert {r.component for r in graph.connected_components(edges).collect()} == {1}
