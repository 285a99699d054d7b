"""Member tables, timelines, periods, versions and schedules against plain loops."""

import datetime

import pytest
from pyspark.sql import functions as F

from arclake.plans import history, history_store, silver
from tests.oracle import tables_dir

DAY = datetime.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def bridge(spark, folder):
    return silver.event_character_bridge_job(spark, folder).collect()


def test_history_ends_in_the_current_table(spark, folder):
    versions = history_store.character_history_job(spark, folder)
    current = history.character_current_upsert_job(spark, folder)
    fields = ["id", *history.CHARACTER_FIELDS]
    latest = versions.where(F.col("valid_to").isNull()).select(*fields)
    assert sorted(latest.collect(), key=str) == sorted(current.select(*fields).collect(), key=str)


def test_versions(spark):
    rows = [(3, 1, "b"), (1, 1, "a"), (2, 2, None), (4, 1, "b"), (5, 1, "a"), (5, 2, None)]
    entries = spark.createDataFrame([(ts, 0, 0, i, name) for ts, i, name in rows],
                                    "uploaded_at bigint, page int, position int, id bigint, name string")
    got = sorted((tuple(r) for r in history.character_history(entries, ["name"]).collect()), key=str)
    assert got == [(1, 1, "a", 1, 3), (1, 2, "b", 3, 5), (1, 3, "a", 5, None), (2, 1, None, 2, None)]
