"""Reading a page-per-file JSON landing folder into page-table rows."""

import json

from arclake.plans.silver import event_character_bridge, roster_page_members
from arclake.sources.json_files import read_json_pages


def _write(folder, name, payload):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(payload if isinstance(payload, str) else json.dumps(payload))


def test_json_landing_folder(spark, tmp_path):
    # made-up landing files: two listing pages of events, roster pages with the event id in the name
    root = tmp_path / "landing"
    snap = root / "events" / "uploaded_at=42"
    _write(snap, "events_0.json", {"code": 200, "data": {"results": [
        {"id": 7, "start": "2001-01-01", "end": "2002-06-01 00:00:00",
         "characters": {"available": 30, "items": [{"resourceURI": "https://x/characters/1", "name": "A"}]}}]}})
    _write(snap, "events_1.json", '{"code": 200, "data": {"results": [{"id": 8')  # cut short on purpose
    ro = root / "event_characters" / "uploaded_at=42"
    _write(ro, "char_events_7_0.json", {"code": 200, "data": {"results": [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]}})
    _write(ro, "char_events_7_1.json", {"code": 409, "status": "You must pass an integer limit greater than 0."})
    _write(ro, "notes.txt", "not a page")

    events = read_json_pages(spark, str(root), "events")
    rows = {r.file_name: r for r in events.collect()}
    assert set(rows) == {"events_0.json", "events_1.json"}
    assert rows["events_0.json"].uploaded_at == 42 and rows["events_0.json"].page == 0
    assert rows["events_0.json"].http_status == 200

    rosters = read_json_pages(spark, str(root), "event_characters", ts=42)
    members = roster_page_members(rosters, 42).collect()
    assert sorted((m.event_id, m.page, m.character_id) for m in members) == [(7, 0, 1), (7, 0, 2)]

    bridge = event_character_bridge(events, rosters, 42).collect()
    assert sorted((b.event_id, b.character_id, b.event_days) for b in bridge) == [(7, 1, 516), (7, 2, 516)]
    assert read_json_pages(spark, str(root), "characters").count() == 0
