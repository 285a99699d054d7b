"""The daily refresh writes one snapshot, reruns change nothing, and other
snapshots stay untouched."""

from arclake.plans import gold, silver
from arclake.sources.storage import read_snapshot
from arclake.sources.tables import snapshots_with_events
from tests.oracle import as_bag, tables_dir


def test_refresh_replaces_only_its_snapshot(spark, tmp_path):
    folder = tables_dir("sf0.01")
    old, new = snapshots_with_events(spark, folder)[-2:]
    out = str(tmp_path / "lake")
    first = {r.output: r.row_count for r in gold.refresh_snapshot_job(spark, folder, ts=new, out_root=out).collect()}
    assert first == {
        "silver_characters": silver.silver_characters_job(spark, folder, ts=new).count(),
        "silver_events": silver.silver_events_job(spark, folder, ts=new).count(),
        "top_profile": gold.top_profile_job(spark, folder, ts=new).count(),
        "active_characters_per_year": gold.active_characters_per_year_job(spark, folder, ts=new).count(),
        "top_activity_per_year": gold.top_activity_per_year_job(spark, folder, ts=new).count(),
    }
    q2_new = as_bag(read_snapshot(spark, out, "active_characters_per_year", new).collect())
    gold.refresh_snapshot_job(spark, folder, ts=old, out_root=out)
    again = {r.output: r.row_count for r in gold.refresh_snapshot_job(spark, folder, ts=new, out_root=out).collect()}
    assert again == first
    assert as_bag(read_snapshot(spark, out, "active_characters_per_year", new).collect()) == q2_new
    both = read_snapshot(spark, out, "silver_characters").groupBy("uploaded_at").count().collect()
    assert {r.uploaded_at for r in both} == {old, new}
    q1 = read_snapshot(spark, out, "top_profile", new).drop("uploaded_at")
    assert as_bag(q1.collect()) == as_bag(gold.top_profile_job(spark, folder, ts=new).collect())
