"""Render small logical catalogue rows as landed page-table rows.

Everything here is made up for the tests: names, ids, dates and bodies.
"""

from __future__ import annotations

import datetime as dt
import json

BASE = "https://api.catalogue.example/v1/public"
TS = 1700000000


def character(cid, name, comics, events=0, stories=0, series=0):
    rec = {"id": cid, "name": name, "description": "", "resourceURI": f"{BASE}/characters/{cid}",
           "events": {"available": events}, "stories": {"available": stories}, "series": {"available": series}}
    if comics is not None:
        rec["comics"] = {"available": comics, "items": [], "returned": 0}
    return rec


def event(eid, start, end, members, available=None):
    items = [{"resourceURI": f"{BASE}/characters/{cid}", "name": name} for cid, name in members]
    return {"id": eid, "title": f"Event {eid}", "description": "", "start": start, "end": end,
            "characters": {"available": len(items) if available is None else available,
                           "collectionURI": f"{BASE}/events/{eid}/characters", "items": items,
                           "returned": len(items)}}


def body(records, total=None):
    return json.dumps({"code": 200, "status": "Ok",
                       "data": {"offset": 0, "limit": 100, "total": total or len(records),
                                "count": len(records), "results": records}})


def row(fetch_id, page, file_name, text, minute, status=200, ts=TS):
    fetched = dt.datetime(2023, 11, 14, 22, 0) + dt.timedelta(minutes=minute)
    return (fetch_id, ts, page, page * 100, 100, fetched, status, file_name, text)


PAGE_SCHEMA = ("fetch_id bigint, uploaded_at bigint, page int, request_offset bigint, request_limit int, "
               "fetched_at timestamp, http_status int, file_name string, body string")

CHARACTERS = [
    character(1, "Ada", 50, 3, 70, 10),
    character(2, "Bo", 40, 2, 60, 9),
    character(3, "Cy", 30, 0, 5, 1),
    character(4, "Di", 30, 1, 4, 1),
    character(5, "Ada", 10, 1, 2, 1),
    character(6, "Ed", None, 0, 0, 0),
]

EVENTS = [
    event(10, "2000-12-30 00:00:00", "2002-01-02 00:00:00", [(1, "Ada"), (2, "Bo")], available=3),
    event(11, "2001-06-01", "2001-06-01 00:00:00", [(1, "Ada"), (5, "Ada")]),
    event(12, "2004-01-10 00:00:00", "2003-12-31 00:00:00", [(2, "Bo")]),
    event(13, None, "TBD", [(1, "Ada")]),
    event(14, "2005-01-01", "2005-02-01", []),
]


def character_rows():
    old_page_1 = body([character(4, "Di", 1)])  # replaced by the later attempt
    return [
        row(1, 0, "characters_0.json", None, 0, status=None),  # a timeout, retried
        row(2, 0, "characters_0.json", body(CHARACTERS[:3]), 5),
        row(3, 1, "characters_1.json", old_page_1, 1),
        row(4, 1, "characters_1.json", body(CHARACTERS[3:]), 9),
        row(5, 2, "characters_2.json", body(CHARACTERS)[:40], 2),  # cut short, never retried
    ]


def event_rows():
    return [row(11, 0, "events_0.json", body(EVENTS), 3)]


def roster_rows():
    first = row(21, 0, "char_events_10_0.json", body([{"id": 1, "name": "Ada"}, {"id": 2, "name": "Bo"}]), 4)
    second = row(22, 1, "char_events_10_1.json", body([{"id": 4, "name": "Di"}]), 4)
    return [first, first, second]  # the first page is stored twice
