"""Stored current tables: snapshots late or twice, and a store that can't be read."""

import glob

import pytest

from arclake.plans.history import apply_snapshot, merge_states


def _state(spark, ts, names):
    rows = [(i, name, ts, ts) for i, name in names.items()]
    return spark.createDataFrame(rows, "id bigint, name string, first_uploaded_at bigint, last_uploaded_at bigint")


def test_snapshots_late_and_twice(spark, tmp_path):
    snapshots = {1: {1: "a", 2: "b"}, 2: {1: "c", 3: "d"}, 3: {2: "e"}}
    states = {ts: _state(spark, ts, names) for ts, names in snapshots.items()}
    for ts in (2, 3, 1, 3, 1):
        out = apply_snapshot(spark, f"{tmp_path}/store", states[ts], ["name"])
    every = states[1].unionByName(states[2]).unionByName(states[3])
    assert sorted(out.collect()) == sorted(merge_states(every, ["name"]).collect())


def test_an_unreadable_store_is_left_alone(spark, tmp_path):
    store = f"{tmp_path}/store"
    apply_snapshot(spark, store, _state(spark, 1, {i: "a" for i in range(50)}), ["name"])
    files = glob.glob(f"{store}/version-1/*.parquet")
    for file in files:
        with open(file, "wb") as f:
            f.write(b"damaged on purpose for this test")
    with pytest.raises(Exception):
        apply_snapshot(spark, store, _state(spark, 2, {1: "b"}), ["name"])
    assert sorted(glob.glob(f"{store}/version-*/*.parquet")) == sorted(files)
