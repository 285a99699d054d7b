"""Results do not depend on the number of shuffle partitions, on adaptive
execution or on broadcast joins being allowed."""

import pytest

from arclake.plans import gold, network, silver
from tests.oracle import as_bag, tables_dir

JOBS = [
    silver.silver_events_job,
    gold.top_profile_job,
    gold.active_characters_per_year_job,
    gold.member_stats_job,
    network.co_appearance_pairs_job,
    network.character_degree_job,
]

SETTINGS = [
    {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false",
     "spark.sql.autoBroadcastJoinThreshold": "-1"},
    {"spark.sql.shuffle.partitions": "31", "spark.sql.adaptive.enabled": "true",
     "spark.sql.adaptive.coalescePartitions.enabled": "false"},
]


def _rows(df):
    return (df.drop("run_date") if "run_date" in df.columns else df).collect()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_under_other_settings(spark, job):
    folder = tables_dir("odd")
    base = as_bag(_rows(job(spark, folder)))
    for settings in SETTINGS:
        old = {k: spark.conf.get(k, None) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            assert as_bag(_rows(job(spark, folder))) == base, settings
        finally:
            for k, v in old.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
