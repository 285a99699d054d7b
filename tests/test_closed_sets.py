"""Closed sets against intersections of all groups, and teams of a snapshot."""

import random
from collections import defaultdict

import pytest

from arclake.operators import closed_sets as module
from arclake.operators.closed_sets import closed_sets
from arclake.plans import network, silver


def plain(rows, least):
    """Every intersection of groups, with the groups that hold it."""
    groups = defaultdict(set)
    for group, member in rows:
        if None not in (group, member):
            groups[group].add(member)
    found = set()
    for own in groups.values():
        found |= {frozenset(own)} | {frozenset(own & other) for other in found}
    counts = {s: sum(s <= g for g in groups.values()) for s in found if s}
    return {(tuple(sorted(s)), n) for s, n in counts.items() if n >= least}


@pytest.mark.parametrize("block,chunk", [(16_384, 20_000), (5, 7)])
def test_random_groups(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(module, "BLOCK_GROUPS", block)
    monkeypatch.setattr(module, "CHUNK_SETS", chunk)
    rng = random.Random(6)
    rows = [(1, m) for m in range(12)] + [(None, 3), (2, None)]
    for group in range(2, 22):
        rows += [(group, m) for m in rng.choice([(0, 1, 2), (0, 1, 2, 7), (5,)])] + [(group, rng.randrange(12)) for _ in range(3)]
    frame = spark.createDataFrame(rows * 2, "g bigint, m bigint")
    for least in (2, 4) if block > 5 else (3,):
        assert {(tuple(r.members), r.groups) for r in closed_sets(frame, "g", "m", least).collect()} == plain(rows, least)


def test_members_of_every_group(spark):
    rows = [(g, m) for g in range(4) for m in (9, 8, g)]
    frame = spark.createDataFrame(rows, "g bigint, m bigint")
    assert {(tuple(r.members), r.groups) for r in closed_sets(frame, "g", "m", 2).collect()} == {((8, 9), 4)}
    assert closed_sets(frame, "g", "m", 5).count() == 0 and closed_sets(frame.limit(0), "g", "m", 1).count() == 0


def test_teams_of_a_snapshot(spark, sf001):
    rows = {(r.event_id, r.character_id) for r in silver.event_character_bridge_job(spark, sf001).collect()}
    want = {(members, len(members), n) for members, n in plain(rows, 5) if len(members) >= 3}
    got = network.character_teams_job(spark, sf001)
    assert want and {(tuple(r.members), r.size, r.shared_events) for r in got.collect()} == want
