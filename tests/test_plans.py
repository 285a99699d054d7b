"""Physical plans: no Python in silver and gold, top-k without a full sort,
the snapshot filter and column pruning reach the Parquet scan."""

from arclake.plans import gold, silver
from arclake.sources.tables import default_snapshot, load
from tests.oracle import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_stay_in_the_jvm(spark):
    folder = tables_dir("sf0.01")
    for df in (silver.silver_characters_job(spark, folder), silver.silver_events_job(spark, folder),
               gold.top_profile_job(spark, folder), gold.active_characters_per_year_job(spark, folder),
               gold.top_activity_per_year_job(spark, folder)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark):
    folder = tables_dir("sf0.01")
    chars = silver.silver_characters(load(spark, folder, "character_pages"), default_snapshot(spark, folder))
    plan = gold.top_characters(chars, 10)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_snapshot_filter_and_pruning_reach_the_scan(spark):
    folder = tables_dir("sf0.01")
    ts = default_snapshot(spark, folder)
    plan = silver.silver_characters(load(spark, folder, "character_pages"), ts)._jdf.queryExecution() \
        .sparkPlan().toString()
    assert f"EqualTo(uploaded_at,{ts})" in plan
    assert "ReadSchema: struct<fetch_id:bigint,uploaded_at:bigint,fetched_at:timestamp,file_name:string>" in plan
    assert "request_offset" not in plan
