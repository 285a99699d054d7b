"""Jobs without a DuckDB statement, checked against exact or brute-force
answers built from the DuckDB rows of the same tables."""

import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from arclake.plans import activity, gold, network, quality, silver, silver_sql
from tests.oracle import duck_rows, tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def _duck(sql, folder):
    cols, rows = duck_rows(sql, folder)
    return [dict(zip(cols, r)) for r in rows]


def _members(folder):
    rows = _duck("WITH" + silver_sql.EVENT_CTES + "\nSELECT DISTINCT event_id, character_id FROM bridge "
                 "WHERE character_id IS NOT NULL", folder)
    groups = defaultdict(set)
    for r in rows:
        groups[r["event_id"]].add(r["character_id"])
    return groups


def _sort_key(m):
    name, cid = m
    return (name is not None, name or "", cid is not None, cid or 0)


def test_silver_events_and_rosters(spark, folder):
    chosen = _duck("WITH" + silver_sql.EVENT_CTES + "\nSELECT event_id, character_name, character_id FROM chosen", folder)
    want = defaultdict(list)
    for r in chosen:
        want[r["event_id"]].append((r["character_name"], r["character_id"]))
    rows = silver.silver_events_job(spark, folder).collect()
    entries = _duck("WITH" + silver_sql.EVENT_CTES + "\nSELECT id FROM ev", folder)
    assert sorted(r.id for r in rows) == sorted(r["id"] for r in entries)
    for r in rows:
        expected = sorted(want[r.id], key=_sort_key) if r.id in want else None
        got = None if r.roster is None else [(m.character_name, m.character_id) for m in r.roster]
        assert got == expected, r.id
    for r in silver.event_rosters_job(spark, folder).collect():
        got = [(m.character_name, m.character_id) for m in r.roster]
        assert got == sorted(want[r.event_id], key=_sort_key)
        assert r.source == ("overflow" if r.overflow is not None else "embedded")


def test_name_collisions(spark, folder):
    chars = _duck("WITH" + silver_sql.CHARACTER_CTES + "\nSELECT " + silver_sql.CHARACTER_COLUMNS + " FROM char_recs",
                  folder)
    keys = defaultdict(set)
    for r in chars:
        if r["name"] is not None and r["id"] is not None:
            keys[" ".join(unicodedata.normalize("NFKC", r["name"]).split()).casefold()].add(r["id"])
    want = {k: sorted(v) for k, v in keys.items() if len(v) >= 2}
    got = {r.name_key: list(r.ids) for r in quality.name_collisions_job(spark, folder).collect()}
    assert got == want
    assert all(r.id_count == len(r.ids) for r in quality.name_collisions_job(spark, folder).collect())


def test_approximate_counts(spark, folder):
    exact = {r.event_year: r.distinct_characters for r in gold.active_characters_per_year_job(spark, folder).collect()}
    approx = {r.event_year: r.distinct_characters
              for r in activity.approx_active_characters_per_year_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n
    members = _members(folder)
    for r in activity.approx_distinct_members_per_event_job(spark, folder).collect():
        n = len(members.get(r.event_id, ()))
        assert abs(r.members - n) <= 0.05 * n


def test_approximate_quantiles(spark, folder):
    chars = _duck("WITH" + silver_sql.CHARACTER_CTES + "\nSELECT " + silver_sql.CHARACTER_COLUMNS + " FROM char_recs",
                  folder)
    values = sorted(r["comics_available"] for r in chars if r["comics_available"] is not None)
    n = len(values)
    for r in activity.approx_comics_quantiles_job(spark, folder).collect():
        rank = sum(1 for v in values if v <= r.value)
        assert r.value in values
        assert abs(rank - r.p * n) <= max(0.001 * n, 1) or values.count(r.value) > 1


def _adjacency(members):
    adj = defaultdict(set)
    for group in members.values():
        for c in group:
            adj[c] |= group - {c}
    return adj


def test_universes_and_hops(spark, folder):
    adj = _adjacency(_members(folder))
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        for c in seen:
            comp[c] = (min(seen), len(seen))
    got = {r.character_id: (r.component, r.size) for r in network.character_universes_job(spark, folder).collect()}
    assert got == comp
    source = gold.top_characters_job(spark, folder, k=1).first().id
    hops = {r.character_id: r.hops for r in network.degrees_of_separation_job(spark, folder).collect()}
    if source in adj:
        dist, frontier = {source: 0}, [source]
        while frontier:
            nxt = []
            for c in frontier:
                for d in adj[c]:
                    if d not in dist:
                        dist[d] = dist[c] + 1
                        nxt.append(d)
            frontier = nxt
        assert hops == dist
    else:
        assert hops == {}


def test_influence_rank(spark, folder):
    members = _members(folder)
    nodes = sorted({c for g in members.values() for c in g})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for group in members.values():
        ids = [index[c] for c in group]
        for a in ids:
            for b in ids:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * (trans.T @ r + r[out == 0].sum() / n)
    got = {row.character_id: row.rank for row in network.character_influence_rank_job(spark, folder).collect()}
    assert len(got) == n
    for c in nodes:
        assert got[c] == pytest.approx(r[index[c]], rel=1e-3)
