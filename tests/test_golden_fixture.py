"""Silver and gold results on a hand-sized catalogue with known answers."""

import datetime as dt

import pytest

from arclake.plans import gold, silver
from tests.fixture_pages import PAGE_SCHEMA, TS, character_rows, event_rows, roster_rows


@pytest.fixture(scope="module")
def pages(spark):
    return {
        "character_pages": spark.createDataFrame(character_rows(), PAGE_SCHEMA),
        "event_pages": spark.createDataFrame(event_rows(), PAGE_SCHEMA),
        "roster_pages": spark.createDataFrame(roster_rows(), PAGE_SCHEMA),
    }


@pytest.fixture(scope="module")
def bridge(pages):
    return silver.event_character_bridge(pages["event_pages"], pages["roster_pages"], TS)


def top(pages, k):
    return gold.top_characters(silver.silver_characters(pages["character_pages"], TS), k)


def test_silver_characters(pages):
    rows = silver.silver_characters(pages["character_pages"], TS, run_date="2024-01-01").collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 4, 5, 6]
    ed = [r for r in rows if r.id == 6][0]
    assert ed.comics_available is None and ed.run_date == dt.date(2024, 1, 1)
    di = [r for r in rows if r.id == 4][0]
    assert di.comics_available == 30  # the later attempt of page 1 wins


def test_rosters(pages):
    rows = silver.silver_events(pages["event_pages"], pages["roster_pages"], TS).collect()
    rosters = {r.id: None if r.roster is None else [m.character_id for m in r.roster] for r in rows}
    assert rosters == {10: [1, 2, 4], 11: [1, 5], 12: [2], 13: [1], 14: None}
    dates = {r.id: (r.start_date, r.end_date) for r in rows}
    assert dates[13] == (None, None)
    assert dates[11] == (dt.date(2001, 6, 1), dt.date(2001, 6, 1))


def test_top_profile(pages, bridge):
    got = {tuple(r) for r in gold.top_profile(top(pages, 3), bridge).collect()}
    assert got == {("Ada", 1, 50, 3, 70, 10, 368), ("Bo", 2, 40, 2, 60, 9, 358), (None, None, 30, 0, 5, 1, None)}


def test_active_characters_per_year(bridge):
    got = [tuple(r) for r in gold.active_characters_per_year(bridge).collect()]
    assert got == [(2000, 3), (2001, 4), (2002, 3), (2003, 1), (2004, 1)]


def test_top_activity_per_year(pages, bridge):
    got = [tuple(r) for r in gold.top_activity_per_year(top(pages, 3), bridge).collect()]
    assert got == [("Ada", 2000, 1), ("Ada", 2001, 2), ("Ada", 2002, 1), ("Bo", 2000, 1), ("Bo", 2001, 1),
                   ("Bo", 2002, 1), ("Bo", 2003, 1), ("Bo", 2004, 1)]
    wider = [tuple(r) for r in gold.top_activity_per_year(top(pages, 5), bridge).collect()]
    assert wider == got + [("Di", 2000, 1), ("Di", 2001, 1), ("Di", 2002, 1)]


def test_decade_heatmap(pages, bridge):
    heat = gold.decade_heatmap(gold.top_activity_per_year(top(pages, 3), bridge))
    assert {tuple(r) for r in heat.collect()} == {("Ada", 2000, 4), ("Bo", 2000, 5)}


def test_metrics_long_keeps_nulls(pages, bridge):
    rows = gold.metrics_long(gold.top_profile(top(pages, 3), bridge)).collect()
    assert len(rows) == 12
    assert {(r.metric, r.value) for r in rows if r.character_id is None} == {
        ("comics_available", 30), ("events_available", 0), ("stories_available", 5), ("series_available", 1)
    }


def test_pages_without_records(pages):
    rows = silver.pages_without_records(pages["character_pages"], TS).collect()
    assert [(r.file_name, r.page, r.http_status, r.fetch_id) for r in rows] == [("characters_2.json", 2, 200, 5)]
