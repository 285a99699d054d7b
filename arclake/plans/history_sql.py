"""DuckDB statements of the history jobs (all snapshots, or the two newest
snapshots holding character and event pages), used to check them."""

from arclake.plans.silver_sql import CHARACTER_COLUMNS, event_parts, latest_cte, results_cte

PAIR_CTE = """
both_snaps AS (
  SELECT uploaded_at FROM (SELECT DISTINCT uploaded_at FROM character_pages)
  JOIN (SELECT DISTINCT uploaded_at FROM event_pages) USING (uploaded_at)
  ORDER BY uploaded_at DESC LIMIT 2
),
pair AS (SELECT min(uploaded_at) AS old_ts, max(uploaded_at) AS new_ts FROM both_snaps)"""

CHARACTER_STATE_CTES = (
    latest_cte("char_latest", "character_pages", "TRUE")
    + ","
    + results_cte("char_recs", "char_latest", "uploaded_at, page")
    + """,
chars_all AS (SELECT uploaded_at, page, position, """
    + CHARACTER_COLUMNS
    + """ FROM char_recs),
char_state AS (
  SELECT * FROM chars_all WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, id ORDER BY page DESC, position DESC) = 1
)"""
)

EVENT_STATE_CTES = (
    event_parts("TRUE")
    + """,
sizes AS (SELECT uploaded_at, event_id AS id, count(*) AS size FROM chosen GROUP BY ALL),
rosters AS (
  SELECT uploaded_at, event_id AS id,
         list_sort(list({'character_name': character_name, 'character_id': character_id})) AS roster
  FROM chosen GROUP BY ALL
),
ev_state AS (
  SELECT ev.*, CAST(coalesce(s.size, 0) AS BIGINT) AS size, r.roster
  FROM ev LEFT JOIN sizes s USING (uploaded_at, id) LEFT JOIN rosters r USING (uploaded_at, id)
  WHERE ev.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ev.uploaded_at, ev.id ORDER BY ev.page DESC, ev.position DESC) = 1
)"""
)

CHARACTER_CURRENT_UPSERT_SQL = (
    "WITH"
    + CHARACTER_STATE_CTES
    + """
SELECT id, name, description, comics_available, events_available, stories_available, series_available,
       min(uploaded_at) OVER (PARTITION BY id) AS first_uploaded_at, uploaded_at AS last_uploaded_at
FROM char_state
QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC) = 1
"""
)

EVENT_CURRENT_UPSERT_SQL = (
    "WITH"
    + EVENT_STATE_CTES
    + """
SELECT id, title, description, roster, start_date, end_date,
       min(uploaded_at) OVER (PARTITION BY id) AS first_uploaded_at, uploaded_at AS last_uploaded_at
FROM ev_state
QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC) = 1
"""
)

CHARACTER_SNAPSHOT_DIFF_SQL = (
    "WITH"
    + PAIR_CTE
    + ","
    + CHARACTER_STATE_CTES
    + """,
o AS (SELECT * FROM char_state WHERE uploaded_at = (SELECT old_ts FROM pair)),
n AS (SELECT * FROM char_state WHERE uploaded_at = (SELECT new_ts FROM pair))
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN n.id IS NULL THEN 'removed' WHEN o.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.name AS old_name, n.name AS new_name, o.comics_available AS old_comics_available,
       n.comics_available AS new_comics_available, o.events_available AS old_events_available,
       n.events_available AS new_events_available
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.description IS DISTINCT FROM n.description
   OR o.comics_available IS DISTINCT FROM n.comics_available
   OR o.events_available IS DISTINCT FROM n.events_available
   OR o.stories_available IS DISTINCT FROM n.stories_available
   OR o.series_available IS DISTINCT FROM n.series_available
"""
)

EVENT_SNAPSHOT_DIFF_SQL = (
    "WITH"
    + PAIR_CTE
    + ","
    + EVENT_STATE_CTES
    + """,
o AS (SELECT * FROM ev_state WHERE uploaded_at = (SELECT old_ts FROM pair)),
n AS (SELECT * FROM ev_state WHERE uploaded_at = (SELECT new_ts FROM pair))
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN n.id IS NULL THEN 'removed' WHEN o.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.end_date AS old_end_date, n.end_date AS new_end_date, o.size AS old_size, n.size AS new_size
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.title IS DISTINCT FROM n.title
   OR o.start_date IS DISTINCT FROM n.start_date OR o.end_date IS DISTINCT FROM n.end_date
   OR o.size IS DISTINCT FROM n.size
"""
)

ROSTER_MEMBERSHIP_DIFF_SQL = (
    "WITH"
    + PAIR_CTE
    + ","
    + event_parts("TRUE")
    + """,
common AS (
  SELECT id FROM ev WHERE uploaded_at = (SELECT old_ts FROM pair)
  INTERSECT SELECT id FROM ev WHERE uploaded_at = (SELECT new_ts FROM pair)
),
o AS (SELECT DISTINCT event_id, character_id FROM bridge_all WHERE uploaded_at = (SELECT old_ts FROM pair)
      AND character_id IS NOT NULL AND event_id IN (SELECT id FROM common)),
n AS (SELECT DISTINCT event_id, character_id FROM bridge_all WHERE uploaded_at = (SELECT new_ts FROM pair)
      AND character_id IS NOT NULL AND event_id IN (SELECT id FROM common))
SELECT event_id, character_id, 'joined' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT event_id, character_id, 'left' FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
"""
)

TOP_RANK_CHANGES_SQL = (
    "WITH"
    + PAIR_CTE
    + ","
    + CHARACTER_STATE_CTES
    + """,
ranked AS (
  SELECT uploaded_at, id, row_number() OVER (PARTITION BY uploaded_at ORDER BY comics_available DESC NULLS LAST,
           id ASC NULLS FIRST, name ASC NULLS FIRST, events_available ASC NULLS FIRST,
           stories_available ASC NULLS FIRST, series_available ASC NULLS FIRST) AS rank
  FROM chars_all
),
o AS (SELECT id, min(rank) AS r FROM ranked WHERE uploaded_at = (SELECT old_ts FROM pair) AND rank <= 10 GROUP BY id),
n AS (SELECT id, min(rank) AS r FROM ranked WHERE uploaded_at = (SELECT new_ts FROM pair) AND rank <= 10 GROUP BY id)
SELECT coalesce(o.id, n.id) AS id, CAST(o.r AS INTEGER) AS old_rank, CAST(n.r AS INTEGER) AS new_rank,
       CASE WHEN o.r IS NULL THEN 'entered' WHEN n.r IS NULL THEN 'left'
            WHEN o.r - n.r > 0 THEN '+' || CAST(o.r - n.r AS VARCHAR)
            ELSE CAST(o.r - n.r AS VARCHAR) END AS movement
FROM o FULL OUTER JOIN n ON o.id = n.id
"""
)

SNAPSHOT_ROW_COUNTS_SQL = (
    "WITH"
    + CHARACTER_STATE_CTES
    + ","
    + event_parts("TRUE")
    + """,
snaps AS (SELECT uploaded_at FROM character_pages UNION SELECT uploaded_at FROM event_pages),
c AS (SELECT uploaded_at, count(*) AS characters, count(DISTINCT id) AS distinct_characters FROM chars_all GROUP BY 1),
e AS (
  SELECT uploaded_at, count(*) AS events,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM chosen k WHERE k.event_id = ev.id AND k.uploaded_at = ev.uploaded_at)) AS events_with_roster
  FROM ev GROUP BY 1
),
counts AS (
  SELECT s.uploaded_at, coalesce(c.characters, 0) AS characters, coalesce(c.distinct_characters, 0) AS distinct_characters,
         coalesce(e.events, 0) AS events, coalesce(e.events_with_roster, 0) AS events_with_roster
  FROM snaps s LEFT JOIN c USING (uploaded_at) LEFT JOIN e USING (uploaded_at)
)
SELECT uploaded_at, CAST(characters AS BIGINT) AS characters, CAST(distinct_characters AS BIGINT) AS distinct_characters,
       CAST(events AS BIGINT) AS events, CAST(events_with_roster AS BIGINT) AS events_with_roster,
       CAST(lag(characters) OVER (ORDER BY uploaded_at) AS BIGINT) AS prev_characters,
       CASE WHEN lag(characters) OVER (ORDER BY uploaded_at) > 0
            THEN characters / lag(characters) OVER (ORDER BY uploaded_at) - 1 END AS change_ratio
FROM counts
"""
)
