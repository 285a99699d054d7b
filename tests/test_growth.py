"""Counters as of an event, and deleted characters, against looking them up
snapshot by snapshot."""

import datetime
from collections import defaultdict

import pytest

from arclake.plans import growth, silver
from arclake.plans.history import CHARACTER_FIELDS, apply_snapshot, snapshot_state
from arclake.plans.silver import COUNTERS
from arclake.sources.storage import read_current


@pytest.fixture(scope="module")
def states(spark, sf001):
    pages = growth._with_archive(spark, sf001, "character_pages", "archive_character_pages")
    rows = snapshot_state(silver.character_entries(pages, None), CHARACTER_FIELDS).collect()
    by_id = defaultdict(dict)
    for r in rows:
        by_id[r.id][r.first_uploaded_at] = r
    return by_id


def test_growth_of_a_snapshot(spark, sf001, states):
    dates = defaultdict(lambda: ([], []))
    for r in silver.event_character_bridge_job(spark, sf001).where("character_id is not null").collect():
        starts, ends = dates[r.event_id, r.character_id]
        starts += [r.start_date] if r.start_date else []
        ends += [r.end_date] if r.end_date else []

    def as_of(character, day):
        taken = lambda ts: datetime.datetime.fromtimestamp(ts, datetime.timezone.utc).date()
        return max((r for ts, r in states.get(character, {}).items() if taken(ts) <= day), default=None, key=lambda r: r.first_uploaded_at)

    want = set()
    for (event, character), (starts, ends) in dates.items():
        if starts:
            start, end = min(starts), max(ends, default=None)
            first = as_of(character, start)
            last = as_of(character, end) if end and end >= start else None
            counters = [getattr(first, c) if first else None for c in COUNTERS]
            both = first and last and None not in (counters[0], last.comics_available)
            want.add((event, character, first and first.first_uploaded_at, *counters, last.comics_available - counters[0] if both else None))
    got = [tuple(r) for r in growth.event_member_growth_job(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[-1] for r in got)


def test_a_missing_counter_is_not_replaced(spark):
    day = datetime.date(2020, 1, 10)
    at = lambda n: int(datetime.datetime(2020, 1, n, 21, tzinfo=datetime.timezone.utc).timestamp())
    bridge = spark.createDataFrame([(1, 7, day, datetime.date(2020, 1, 12)), (1, 7, day, None), (2, 7, day, datetime.date(2020, 1, 9)), (3, 8, None, day)],
                                   "event_id bigint, character_id bigint, start_date date, end_date date")
    states = spark.createDataFrame([(7, 5, 1, 1, 1, at(8)), (7, None, 2, 2, 2, at(10)), (7, 9, 3, 3, 3, at(12))],
                                   "id bigint, comics_available bigint, events_available bigint, stories_available bigint, "
                                   "series_available bigint, first_uploaded_at bigint")
    got = sorted(tuple(r) for r in growth.event_member_growth(bridge, states).collect())
    assert got == [(1, 7, at(10), None, 2, 2, 2, None), (2, 7, at(10), None, 2, 2, 2, None)]


def test_deleted_characters_of_all_snapshots(spark, sf001, states, tmp_path):
    pages = growth._with_archive(spark, sf001, "character_pages", "archive_character_pages")
    runs = growth._with_archive(spark, sf001, "fetch_runs", "archive_runs")
    complete = sorted(r.uploaded_at for r in growth.complete_snapshots(runs, pages).collect())
    latest = {}
    for r in runs.where("endpoint = 'characters'").orderBy("started_at", "run_id").collect():
        latest[r.uploaded_at] = r.status
    assert complete and all(latest[ts] == "finished" for ts in complete) and len(complete) < len(latest)
    want = set()
    for character, seen in states.items():
        last = max(seen)
        later = [ts for ts in complete if ts > last]
        if len(later) >= 2:
            want.add((character, seen[last].name, last, later[0], len(later)))
    got = growth.deleted_characters_job(spark, sf001)
    assert want and {tuple(r) for r in got.collect()} == want


def test_retired_characters_come_back(spark, tmp_path):
    store, schema = str(tmp_path / "current"), "id bigint, name string, first_uploaded_at bigint, last_uploaded_at bigint"
    snapshot = lambda ts, *ids: spark.createDataFrame([(i, "a", ts, ts) for i in ids], schema)
    for ts, ids in [(1, (1, 2)), (2, (1,)), (3, (1,))]:
        apply_snapshot(spark, store, snapshot(ts, *ids), ["name"])
    complete = spark.createDataFrame([(1,), (2,), (3,)], "uploaded_at bigint")
    everything = snapshot(1, 1, 2).unionByName(snapshot(2, 1)).unionByName(snapshot(3, 1))
    growth.retire_characters(spark, store, growth.deleted_characters(everything, complete))
    assert [r.id for r in read_current(spark, store).collect()] == [1]
    apply_snapshot(spark, store, snapshot(4, 1, 2), ["name"])
    assert sorted(r.id for r in read_current(spark, store).collect()) == [1, 2]
    assert growth.deleted_characters(everything, complete.limit(0)).count() == 0
