"""Snapshot acceptance and record checks against plain loops."""

import json

import pytest

from arclake.plans import acceptance, activity, history, silver
from arclake.sources.tables import PAGE_TABLES, load
from tests.oracle import tables_dir


def judge(rows, max_change):
    """``rows``: (snapshot, values); the same verdicts by a loop."""
    out, base = set(), [None] * 4
    for ts, values in sorted(rows):
        ok = [v > 0 and (b is None or 100 * abs(v - b) <= max_change * b) for v, b in zip(values, base)]
        out |= {(ts, m, v, b, o, all(ok)) for m, v, b, o in zip(acceptance.METRICS, values, base, ok)}
        base = values if all(ok) else base
    return out


def test_gate_skips_broken_reloads(spark):
    rows = [(5, (100, 10, 50, 900)), (1, (90, 10, 50, 900)), (2, (0, 10, 50, 900)), (3, (60, 10, 50, 900)),
            (4, (108, 12, 40, 900)), (6, (200, 20, 100, 1800)), (7, (131, 12, 40, 900))]
    metrics = spark.createDataFrame([(ts, *v) for ts, v in rows], "uploaded_at bigint, " + ", ".join(f"{m} bigint" for m in acceptance.METRICS))
    for max_change in (20, 1000):
        got = {tuple(r) for r in acceptance.snapshot_quality_gate(metrics, max_change).collect()}
        assert got == judge(rows, max_change)
    assert acceptance.snapshot_quality_gate(metrics.limit(0)).count() == 0


def test_gate_over_tables(spark, tmp_path):
    folder = tables_dir("sf0.01")
    got = acceptance.snapshot_quality_gate_job(spark, folder).collect()
    values = {(r.uploaded_at, r.metric): r.value for r in got}
    for r in history.snapshot_row_counts_job(spark, folder).collect():
        assert (values[r.uploaded_at, "characters"], values[r.uploaded_at, "events"]) == (r.characters, r.events)
    ts = silver._ts(spark, folder, None)
    assert values[ts, "members"] == silver.event_character_bridge_job(spark, folder).count()
    pages = {name: load(spark, folder, name) for name in PAGE_TABLES}
    rejected = next(r.uploaded_at for r in got if not r.accepted)
    with pytest.raises(acceptance.SnapshotRejected, match="events 0"):
        acceptance.refresh_accepted(spark, pages, rejected, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert acceptance.refresh_accepted(spark, pages, ts, str(tmp_path / "out")).count() == 5


# Records made up for this test, each with a fault.
FAULTY = [
    '{"id": 1, "name": "a"}', '{"id": "1", "name": null}', '{"id": 1.0, "name": 5}', '{"id": 1e3}', '{"id": null, "name": {}}',
    '{"id": 123456789012345678901234, "name": ""}', "null", '"text"', "[1]", '{"id": true, "name": ["a"], "more": 1}',
]


def problem(record, field, kind):
    for key in field.split("."):
        if not isinstance(record, dict) or key not in record:
            return "missing"
        record = record[key]
    types = {"integer": int, "string": str, "array": list}
    if record is None:
        return "null"
    return None if isinstance(record, types[kind]) and not isinstance(record, bool) else "wrong_type"


def test_ranks_across_value_ranges(spark):
    values = [0, 0, 5, 65_535, 65_536, 70_000, 70_000, 2**31, -3, None]
    rows = [(i, *[v] * 4) for i, v in enumerate(values)] + [(0, 1, 1, 1, 1), (None, 9, 9, 9, 9)]
    frame = spark.createDataFrame(rows, "id bigint, " + ", ".join(f"{c} bigint" for c in silver.COUNTERS))
    values[0] = 1
    order = sorted({v for v in values if v is not None}, reverse=True)
    want = {(i, *[None if v is None else order.index(v) + 1] * 4) for i, v in enumerate(values)}
    assert {tuple(r) for r in activity.character_metric_ranks(frame).collect()} == want
