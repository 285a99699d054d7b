"""The hot-key split gives the same rows whether or not keys count as hot,
and sends hot keys through a broadcast."""

import pytest

from arclake.operators.skew import HOT_ROWS_CONF, hot_keys, split_hot_join
from arclake.plans import gold, network, silver
from tests.oracle import as_bag, tables_dir


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_hot_join_matches_plain_join(spark, how):
    # one hot key (1) holding most rows, a cold key, a key missing on the right and a null key
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (2, 1), (3, 5), (None, 9)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k int, w string")
    got = split_hot_join(big, small, ["k"], how, hot_rows=10)
    assert as_bag(got.collect()) == as_bag(big.join(small, ["k"], how).collect())
    assert [r.k for r in hot_keys(big, ["k"], 10).collect()] == [1]


JOBS = [silver.event_character_bridge_job, silver.silver_events_job, gold.top_profile_job,
        network.top_partners_job, network.character_universes_job, network.degrees_of_separation_job,
        network.character_degree_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_with_every_event_hot(spark, job):
    folder = tables_dir("odd")

    def rows():
        df = job(spark, folder)
        return as_bag((df.drop("run_date") if "run_date" in df.columns else df).collect())

    base = rows()
    spark.conf.set(HOT_ROWS_CONF, "1")
    try:
        assert rows() == base
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
