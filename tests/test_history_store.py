"""The stored history equals one built from all snapshots at once, in
whatever order they come."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from arclake.plans import history_store
from arclake.plans.history import CHARACTER_FIELDS, character_history
from arclake.plans.history_store import add_snapshots, held_snapshots, read_history
from tests.oracle import as_bag

SCHEMA = ("uploaded_at bigint, page int, position int, id bigint, name string, description string, "
          "comics_available bigint, events_available bigint, stories_available bigint, series_available bigint")


def entries(spark, snapshots, seed, ids=40):
    """Characters that come, go and change back; some are listed twice."""
    rng = random.Random(seed)
    rows = []
    for ts in snapshots:
        for i in range(ids):
            for copy in range(rng.choice([0, 1, 1, 1, 1, 2])):
                rows.append((ts, copy, i, i or None, rng.choice(["A", "A", "A", None]), "", 1, i, None, rng.choice([1, 1, 1, 2])))
    return spark.createDataFrame(rows, SCHEMA)


def same(spark, store, frame, snapshots):
    want = character_history(frame.where(F.col("uploaded_at").isin(*snapshots)))
    got = read_history(spark, store)
    return as_bag(got.select(*want.columns).collect()) == as_bag(want.collect())


@pytest.mark.parametrize("order", [[[3, 1], [5], [2], [4, 6], [2]], [[6], [5], [4], [3, 2], [1]]])
def test_any_order_gives_the_same_table(spark, tmp_path, order):
    store, frame, held = str(tmp_path / "history"), entries(spark, range(1, 7), seed=1), set()
    for step in order:
        add_snapshots(spark, store, lambda ts: frame.where(F.col("uploaded_at").isin(*ts)), step)
        held |= set(step)
        assert held_snapshots(spark, store) == held
        assert same(spark, store, frame, held)


def test_a_snapshot_whose_pages_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history_store, "PARTS", 2)
    store, old, new = str(tmp_path / "history"), entries(spark, range(1, 6), 2), entries(spark, range(1, 6), 3, ids=30)
    add_snapshots(spark, store, lambda ts: old.where(F.col("uploaded_at").isin(*ts)), [1, 2, 3, 4, 5])
    for changed in itertools.accumulate([[3], [1], [5], [2], [4]]):
        now = old.where(~F.col("uploaded_at").isin(*changed)).unionByName(new.where(F.col("uploaded_at").isin(*changed)))
        add_snapshots(spark, store, lambda ts: now.where(F.col("uploaded_at").isin(*ts)), changed[-1:])
        assert same(spark, store, now, range(1, 6))


def test_only_changed_characters_are_written(spark, tmp_path):
    store = str(tmp_path / "history")
    row = lambda ts, i, name: (ts, 0, i, i, name, "", 1, 1, 1, 1)
    frame = spark.createDataFrame(
        [row(1, i, "a") for i in range(50)] + [row(3, i, "a") for i in range(50)] + [row(2, i, "b" if i < 3 else "a") for i in range(50)],
        SCHEMA)
    source = lambda ts: frame.where(F.col("uploaded_at").isin(*ts))
    for step in ([1], [3], [2], [2]):
        add_snapshots(spark, store, source, step)
    parts = [spark.read.parquet(f"{store}/{part['folder']}").count() for part in history_store._log(spark, store)]
    assert parts == [50, 0, 9, 0]
    assert [(r.version, r.name, r.valid_from, r.valid_to) for r in read_history(spark, store).where("id = 1").orderBy("version").collect()] == [
        (1, "a", 1, 2), (2, "b", 2, 3), (3, "a", 3, None)]
    assert set(CHARACTER_FIELDS) < set(read_history(spark, store).columns)
