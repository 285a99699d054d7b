"""Streaming jobs reach the same final state as the batch jobs, whatever
the arrival order, and a restart neither loses nor doubles rows."""

import os

import pytest
from pyspark.sql import functions as F

from arclake.plans import gold, silver
from arclake.sources.tables import load, snapshots_with_events
from arclake.streaming import pages_stream
from tests.oracle import as_bag


def _split(spark, folder, table, dest, parts=4, descending=False):
    order = F.col("fetched_at").desc() if descending else F.col("fetched_at")
    df = load(spark, folder, table).repartitionByRange(parts, order)
    df.write.mode("overwrite").parquet(dest)
    return dest


@pytest.fixture(scope="module")
def folder():
    from tests.oracle import tables_dir

    return tables_dir("sf0.01")


def test_silver_characters_stream_matches_batch(spark, folder, tmp_path):
    source = _split(spark, folder, "character_pages", str(tmp_path / "src"), descending=True)
    out = str(tmp_path / "out")
    pages_stream.stream_silver_characters(spark, source, out, max_files_per_trigger=1)
    got = pages_stream.silver_characters_view(spark, out)
    pages = load(spark, folder, "character_pages")
    snaps = [r.uploaded_at for r in pages.select("uploaded_at").distinct().collect()]
    want = None
    for ts in snaps:
        part = silver.character_entries(pages, ts).select(*got.columns)
        want = part if want is None else want.unionByName(part)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_restart_resumes_without_doubles(spark, folder, tmp_path):
    pages = load(spark, folder, "character_pages")
    src = tmp_path / "src"
    ordered = pages.repartitionByRange(2, "fetched_at")
    first, second = [ordered.where(F.spark_partition_id() == i) for i in (0, 1)]
    first.write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    pages_stream.stream_silver_characters(spark, str(src / "*"), out, max_files_per_trigger=1)
    partial = pages_stream.silver_characters_view(spark, out).count()
    second.write.parquet(str(src / "b"))
    pages_stream.stream_silver_characters(spark, str(src / "*"), out, max_files_per_trigger=1)
    pages_stream.stream_silver_characters(spark, str(src / "*"), out, max_files_per_trigger=1)
    full = pages_stream.silver_characters_view(spark, out)
    batch = silver.character_entries(pages, None)
    assert partial <= full.count() == batch.count()
    assert as_bag(full.collect()) == as_bag(batch.select(*full.columns).collect())


def test_page_health_stream(spark, folder, tmp_path):
    sources = {name: _split(spark, folder, name, str(tmp_path / name))
               for name in ("character_pages", "event_pages", "roster_pages")}
    alerts = []
    out = str(tmp_path / "out")
    pages_stream.stream_page_health(spark, sources, out, alert=lambda *a: alerts.append(a), max_files_per_trigger=1)
    got = {(r.table_name, r.uploaded_at, r.outcome): (r.attempts, r.late)
           for r in pages_stream.page_health_view(spark, out).collect()}
    assert sum(v[0] for v in got.values()) == sum(
        load(spark, folder, n).select("fetch_id").distinct().count() for n in sources
    )
    bad = {k: v[0] for k, v in got.items() if k[2] in ("http_error", "timeout")}
    alerted = {}
    for table, ts, kind, n in alerts:
        alerted[(table, ts, kind)] = alerted.get((table, ts, kind), 0) + n
    assert set(alerted) == set(bad)


def test_active_characters_stream_matches_batch(spark, folder, tmp_path):
    events = _split(spark, folder, "event_pages", str(tmp_path / "ev"), parts=2)
    rosters = _split(spark, folder, "roster_pages", str(tmp_path / "ro"), parts=3, descending=True)
    out = str(tmp_path / "out")
    pages_stream.stream_active_characters_per_year(spark, events, rosters, out, max_files_per_trigger=1)
    got = pages_stream.active_characters_view(spark, out, events)
    ev, ro = load(spark, folder, "event_pages"), load(spark, folder, "roster_pages")
    want = []
    for ts in [r.uploaded_at for r in ev.select("uploaded_at").distinct().collect()]:
        q2 = gold.active_characters_per_year(silver.event_character_bridge(ev, ro, ts))
        want += [(ts, r.event_year, r.distinct_characters) for r in q2.collect()]
    assert as_bag(got.collect()) == as_bag(want)
