"""Silver and gold jobs against independent DuckDB statements of the same rows."""

import pytest

from arclake.plans import gold, gold_sql, silver, silver_sql
from tests.oracle import assert_same_rows

CASES = [
    (silver.silver_characters_job, silver_sql.SILVER_CHARACTERS_SQL),
    (silver.event_member_entries_job, silver_sql.EVENT_MEMBER_ENTRIES_SQL),
    (silver.roster_page_members_job, silver_sql.ROSTER_PAGE_MEMBERS_SQL),
    (silver.event_character_bridge_job, silver_sql.EVENT_CHARACTER_BRIDGE_SQL),
    (gold.top_characters_job, gold_sql.TOP_CHARACTERS_SQL),
    (gold.top_profile_job, gold_sql.TOP_PROFILE_SQL),
    (gold.active_characters_per_year_job, gold_sql.ACTIVE_CHARACTERS_PER_YEAR_SQL),
    (gold.top_activity_per_year_job, gold_sql.TOP_ACTIVITY_PER_YEAR_SQL),
    (gold.decade_heatmap_job, gold_sql.DECADE_HEATMAP_SQL),
    (gold.metrics_long_job, gold_sql.METRICS_LONG_SQL),
    (gold.span_years_job, gold_sql.SPAN_YEARS_SQL),
    (gold.top_member_bridge_job, gold_sql.TOP_MEMBER_BRIDGE_SQL),
    (gold.member_stats_job, gold_sql.MEMBER_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    from tests.oracle import tables_dir

    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)
