"""Outputs brought up to date equal a full refresh, and unchanged ones are
left alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arclake.plans import gold, incremental
from arclake.sources.storage import read_snapshot, snapshot_path
from arclake.sources.tables import PAGE_TABLES, load
from tests.oracle import as_bag, tables_dir


@pytest.fixture(scope="module")
def pages(spark):
    return {name: load(spark, tables_dir("sf0.001"), name) for name in PAGE_TABLES}


def rows(spark, root, output, ts):
    return as_bag(read_snapshot(spark, root, output, ts).drop("run_date", "uploaded_at").collect())


def files(root, output, ts):
    return sorted(os.listdir(snapshot_path(root, output, ts)))


def test_up_to_date_outputs_equal_a_full_refresh(spark, pages, tmp_path):
    root, last = str(tmp_path / "lake"), max(p.agg(F.max("fetched_at")).first()[0] for p in pages.values())
    snapshots = sorted(r.uploaded_at for r in pages["character_pages"].select("uploaded_at").distinct().collect())
    instants = [dt.datetime.fromtimestamp(snapshots[0]) + dt.timedelta(minutes=3), dt.datetime.fromtimestamp(snapshots[1]), last]
    held = {}
    for as_of in instants:
        report = {(r.uploaded_at, r.output): r for r in incremental.refresh_changed(spark, pages, root, as_of).collect()}
        known = {name: p.where(F.col("fetched_at") <= F.lit(as_of)) for name, p in pages.items()}
        full = str(tmp_path / f"full-{as_of:%d%H%M}")
        for ts in snapshots:
            if all(p.where(F.col("uploaded_at") == ts).isEmpty() for p in known.values()):
                continue
            gold.refresh(spark, known, ts, full)
            for output in gold.REFRESH_OUTPUTS:
                old, new = held.get((ts, output), as_bag([])), rows(spark, full, output, ts)
                assert rows(spark, root, output, ts) == new
                changes = report.pop((ts, output), None)
                if old == new:
                    assert changes is None
                else:
                    assert tuple(changes)[2:] == (sum(old.values()), sum(new.values()), sum((old - new).values()), sum((new - old).values()))
                held[ts, output] = new
        assert not report
    before = {key: files(root, key[1], key[0]) for key in held}
    assert incremental.refresh_changed(spark, pages, root, last).count() == 0

    # the same records fetched again: looked at, but nothing is written
    again = dict(pages)
    good = pages["character_pages"].where("http_status = 200").withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 9 days"))
    latest = good.where(F.col("uploaded_at") == snapshots[0]).orderBy(F.desc("fetched_at"), F.desc("fetch_id")).limit(1)
    again["character_pages"] = pages["character_pages"].unionByName(latest.withColumn("fetch_id", F.lit(10**9).cast("bigint")))
    assert incremental.refresh_changed(spark, again, root, last + dt.timedelta(days=30)).count() == 0
    assert {key: files(root, key[1], key[0]) for key in held} == before
