"""DuckDB statements of the gold jobs (default snapshot, k = 10), used to check them."""

from arclake.plans.silver_sql import ALL_CTES, CHARACTER_COLUMNS

GOLD_CTES = (
    ALL_CTES
    + """,
chars AS (SELECT """
    + CHARACTER_COLUMNS
    + """ FROM char_recs),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY comics_available DESC NULLS LAST, id ASC NULLS FIRST,
           name ASC NULLS FIRST, events_available ASC NULLS FIRST, stories_available ASC NULLS FIRST,
           series_available ASC NULLS FIRST) AS INTEGER) AS rank,
         id, name, comics_available, events_available, stories_available, series_available
  FROM chars
  QUALIFY rank <= 10
),
top_bridge AS (SELECT * FROM bridge WHERE character_id IN (SELECT id FROM top)),
spans AS (
  SELECT event_id, character_id, character_name,
         CAST(unnest(generate_series(least(year(start_date), year(end_date)),
                                     greatest(year(start_date), year(end_date)))) AS INTEGER) AS event_year
  FROM bridge WHERE start_date IS NOT NULL AND end_date IS NOT NULL
),
q1 AS (
  SELECT g.character_name, g.character_id, t.comics_available, t.events_available,
         t.stories_available, t.series_available, CAST(g.total_event_days AS BIGINT) AS total_event_days
  FROM top t LEFT JOIN (
    SELECT character_id, character_name, sum(event_days) AS total_event_days
    FROM top_bridge GROUP BY ALL) g ON t.id = g.character_id
),
q3 AS (
  SELECT character_name, event_year, count(DISTINCT event_id) AS distinct_events
  FROM spans WHERE character_id IN (SELECT id FROM top) GROUP BY ALL
)"""
)

TOP_CHARACTERS_SQL = "WITH" + GOLD_CTES + "\nSELECT * FROM top\n"

TOP_PROFILE_SQL = "WITH" + GOLD_CTES + "\nSELECT * FROM q1\n"

ACTIVE_CHARACTERS_PER_YEAR_SQL = (
    "WITH" + GOLD_CTES + "\nSELECT event_year, count(DISTINCT character_id) AS distinct_characters\n"
    "FROM spans GROUP BY event_year\n"
)

TOP_ACTIVITY_PER_YEAR_SQL = "WITH" + GOLD_CTES + "\nSELECT * FROM q3\n"

DECADE_HEATMAP_SQL = (
    "WITH" + GOLD_CTES + "\nSELECT character_name, CAST(floor(event_year / 10) * 10 AS INTEGER) AS year_bin,\n"
    "       CAST(sum(distinct_events) AS BIGINT) AS event_years\nFROM q3 GROUP BY ALL\n"
)

METRICS_LONG_SQL = (
    "WITH" + GOLD_CTES + """
SELECT character_name, character_id, 'comics_available' AS metric, comics_available AS value FROM q1
UNION ALL SELECT character_name, character_id, 'events_available', events_available FROM q1
UNION ALL SELECT character_name, character_id, 'stories_available', stories_available FROM q1
UNION ALL SELECT character_name, character_id, 'series_available', series_available FROM q1
"""
)

SPAN_YEARS_SQL = "WITH" + GOLD_CTES + "\nSELECT * FROM spans\n"

TOP_MEMBER_BRIDGE_SQL = "WITH" + GOLD_CTES + "\nSELECT * FROM top_bridge\n"

MEMBER_STATS_SQL = (
    "WITH" + GOLD_CTES + """
SELECT b.character_id, b.character_name, count(DISTINCT b.event_id) AS event_count,
       list_sort(list_distinct(list(b.event_id))) AS event_ids,
       coalesce((SELECT list_sort(list_distinct(list(s.event_year))) FROM spans s
                 WHERE s.character_id IS NOT DISTINCT FROM b.character_id
                   AND s.character_name IS NOT DISTINCT FROM b.character_name), []) AS event_years,
       CAST(sum(b.event_days) AS BIGINT) AS total_event_days
FROM bridge b GROUP BY ALL
"""
)
