"""Graph operators against brute-force answers on small hand-built graphs
and on the memberships of a real snapshot."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from arclake.operators import graph

# (event, character) rows: event 1 is a large crossover, 5 repeats a row,
# 6 has a null member, 7 is a singleton and 8/9 form a separate universe.
ROWS = [
    (1, c) for c in range(1, 9)
] + [
    (2, 1), (2, 2), (2, 3),
    (3, 1), (3, 2),
    (4, 2), (4, 9),
    (5, 3), (5, 3), (5, 10),
    (6, 4), (6, None),
    (7, 11),
    (8, 20), (8, 21),
    (9, 21), (9, 22), (9, 20),
    (10, 1), (10, 2), (10, 3), (10, 4),
]


def _members(rows):
    groups = defaultdict(set)
    for e, c in rows:
        if c is not None:
            groups[e].add(c)
    return groups


def brute_pairs(rows):
    counts = defaultdict(int)
    for members in _members(rows).values():
        for a, b in itertools.combinations(sorted(members), 2):
            counts[(a, b)] += 1
    return counts


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(ROWS, "event_id bigint, character_id bigint")


@pytest.mark.parametrize("threshold", [2, 3, 100])
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_shared_counts(edges, threshold, min_shared):
    got = {(r.a, r.b): r.shared for r in graph.shared_counts(edges, min_shared, heavy_threshold=threshold).collect()}
    want = {k: v for k, v in brute_pairs(ROWS).items() if v >= min_shared}
    assert got == want


@pytest.mark.parametrize("threshold", [2, 3, 100])
def test_neighbour_counts(edges, threshold):
    groups = _members(ROWS)
    neighbours = defaultdict(set)
    events = defaultdict(set)
    for e, members in groups.items():
        for c in members:
            neighbours[c] |= members - {c}
            events[c].add(e)
    got = {r.character_id: (r.degree, r.groups) for r in graph.neighbour_counts(edges, heavy_threshold=threshold).collect()}
    assert got == {c: (len(neighbours[c]), len(events[c])) for c in events}


def test_components_and_hops(edges):
    groups = _members(ROWS)
    adj = defaultdict(set)
    for members in groups.values():
        for c in members:
            adj[c] |= members - {c}
    got = {r.character_id: r.component for r in graph.connected_components(edges).collect()}
    for c in adj:
        seen, todo = {c}, [c]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        assert got[c] == min(seen)
    hops = {r.character_id: r.hops for r in graph.hops_from(edges, 9).collect()}
    assert hops == {9: 0, 2: 1, 1: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 2, 10: 3}
    assert graph.hops_from(edges, 12345).count() == 0


def test_weighted_pagerank(edges):
    pairs = brute_pairs(ROWS)
    nodes = sorted({c for _, c in ROWS if c is not None})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), v in pairs.items():
        w[index[a], index[b]] = w[index[b], index[a]] = v
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.character_id: row.rank for row in graph.weighted_pagerank(edges, tol=1e-9).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for c in nodes:
        assert got[c] == pytest.approx(r[index[c]], rel=1e-6)


def test_many_overlapping_large_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(g, int(c)) for g in range(12) for c in rng.choice(90_000, 60, replace=False) // 600]
    frame = spark.createDataFrame(rows, "event_id bigint, character_id bigint")
    pairs = brute_pairs(rows)
    got = {(r.a, r.b): r.shared for r in graph.shared_counts(frame, 2, heavy_threshold=10).collect()}
    assert got == {k: v for k, v in pairs.items() if v >= 2}
    degree = defaultdict(int)
    for a, b in pairs:
        degree[a] += 1
        degree[b] += 1
    counted = graph.neighbour_counts(frame, heavy_threshold=10).collect()
    assert {r.character_id: r.degree for r in counted} == {c: degree[c] for _, c in rows}


def test_large_groups_of_scattered_ids_have_few_bitmaps(spark):
    rows = [(g, 1_000_000 * c) for c in range(300) for g in (c % 3, 3)]
    frame = spark.createDataFrame(rows, "event_id bigint, character_id bigint")
    _, heavy = graph.heavy_groups(frame, "event_id", "character_id", 50)
    bitmaps = graph.group_bitmaps(heavy).selectExpr("h", "bitmap_count(bits) AS members").collect()
    assert len(bitmaps) < 60
    assert sum(r.members for r in bitmaps if r.h == 3) == 300
    assert {r.degree for r in graph.neighbour_counts(frame, heavy_threshold=50).collect()} == {299}


def test_a_crowded_key_is_joined_in_many_tasks(spark, edges, monkeypatch):
    members = spark.range(50).selectExpr("1 as key", "id as member").unionByName(spark.range(3).selectExpr("2 as key", "id as member"))
    x, y = graph.block_pairs(members, "key", "member", block_members=10)
    met = x.withColumnRenamed("member", "a").join(y.withColumnRenamed("member", "b"), ["key", "left", "right"]).collect()
    assert len(met) == len({(r.key, r.a, r.b) for r in met}) == 50 * 50 + 9
    sizes = Counter((r.left, r.right) for r in met if r.key == 1)
    assert len(sizes) == 25 and max(sizes.values()) < 50 * 50 / 5
    want = {(r.a, r.b, r.shared) for r in graph.shared_counts(edges, 2, heavy_threshold=2).collect()}
    monkeypatch.setattr(graph, "BLOCK_MEMBERS", 2)
    assert {(r.a, r.b, r.shared) for r in graph.shared_counts(edges, 2, heavy_threshold=2).collect()} == want


def test_hops_along_a_chain(spark):
    chain = [(i, i + k) for i in range(9) for k in (0, 1)] + [(100, 4), (100, 5), (100, 6), (101, 50)]
    frame = spark.createDataFrame(chain + chain, "event_id bigint, character_id bigint")
    hops = {r.character_id: r.hops for r in graph.hops_from(frame, 0).collect()}
    assert hops == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 6, 8: 7, 9: 8}
