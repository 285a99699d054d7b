"""DuckDB statements of the activity jobs (default snapshot), used to check them."""

from arclake.plans.gold_sql import GOLD_CTES

ACTIVE_EVENTS_PER_YEAR_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
flagged AS (
  SELECT id, start_date, end_date, id IN (SELECT event_id FROM chosen) AS has_members FROM ev
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL
),
years AS (
  SELECT id, has_members, unnest(generate_series(least(year(start_date), year(end_date)),
                                                greatest(year(start_date), year(end_date)))) AS event_year
  FROM flagged
)
SELECT CAST(event_year AS INTEGER) AS event_year, count(DISTINCT id) AS distinct_events,
       count(DISTINCT id) FILTER (WHERE has_members) AS with_members
FROM years GROUP BY 1
"""
)

CHARACTER_ACTIVITY_PER_YEAR_SQL = (
    "WITH"
    + GOLD_CTES
    + """
SELECT character_id, event_year, count(DISTINCT event_id) AS distinct_events
FROM spans WHERE character_id IS NOT NULL GROUP BY ALL
"""
)

NEW_CHARACTERS_PER_YEAR_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
firsts AS (SELECT character_id, min(event_year) AS first_year FROM spans WHERE character_id IS NOT NULL GROUP BY 1),
per_year AS (SELECT first_year, count(*) AS new_characters FROM firsts GROUP BY 1)
SELECT CAST(first_year AS INTEGER) AS first_year, new_characters,
       CAST(sum(new_characters) OVER (ORDER BY first_year) AS BIGINT) AS cumulative_characters
FROM per_year
"""
)

CHARACTER_CAREER_SPAN_SQL = (
    "WITH"
    + GOLD_CTES
    + """
SELECT b.character_id, min(b.start_date) AS first_start, max(b.end_date) AS last_end,
       (SELECT count(DISTINCT s.event_year) FROM spans s WHERE s.character_id = b.character_id) AS active_years,
       count(DISTINCT b.event_id) AS events
FROM bridge b WHERE b.character_id IS NOT NULL GROUP BY b.character_id
"""
)

EVENT_SIZE_HISTOGRAM_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
sizes AS (
  SELECT ev.id, coalesce((SELECT count(*) FROM chosen c WHERE c.event_id = ev.id), 0) AS size FROM ev
)
SELECT CASE WHEN size = 0 THEN '0' WHEN size <= 20 THEN '1-20' WHEN size <= 100 THEN '21-100'
            WHEN size <= 1000 THEN '101-1000' ELSE '1001+' END AS bucket,
       count(*) AS events, CAST(sum(size) AS BIGINT) AS members
FROM sizes GROUP BY 1
"""
)

CHARACTER_METRIC_RANKS_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
per_id AS (
  SELECT id, max(comics_available) AS c, max(events_available) AS e, max(stories_available) AS s,
         max(series_available) AS r
  FROM chars WHERE id IS NOT NULL GROUP BY id
)
SELECT id,
       CAST(CASE WHEN c IS NULL THEN NULL ELSE (SELECT count(DISTINCT p.c) FROM per_id p WHERE p.c > per_id.c) + 1 END AS INTEGER) AS comics_rank,
       CAST(CASE WHEN e IS NULL THEN NULL ELSE (SELECT count(DISTINCT p.e) FROM per_id p WHERE p.e > per_id.e) + 1 END AS INTEGER) AS events_rank,
       CAST(CASE WHEN s IS NULL THEN NULL ELSE (SELECT count(DISTINCT p.s) FROM per_id p WHERE p.s > per_id.s) + 1 END AS INTEGER) AS stories_rank,
       CAST(CASE WHEN r IS NULL THEN NULL ELSE (SELECT count(DISTINCT p.r) FROM per_id p WHERE p.r > per_id.r) + 1 END AS INTEGER) AS series_rank
FROM per_id
"""
)
