"""DuckDB statement of the snapshot gate, used to check it."""

from arclake.plans.history_sql import CHARACTER_STATE_CTES
from arclake.plans.silver_sql import event_parts

# Each recursion step judges the next snapshot against the last accepted one.
SNAPSHOT_QUALITY_GATE_SQL = (
    "WITH RECURSIVE"
    + CHARACTER_STATE_CTES
    + ","
    + event_parts("TRUE")
    + """,
snaps AS (SELECT uploaded_at FROM character_pages UNION SELECT uploaded_at FROM event_pages),
totals AS MATERIALIZED (
  SELECT uploaded_at, row_number() OVER (ORDER BY uploaded_at) AS n,
         coalesce(characters, 0) AS characters, coalesce(events, 0) AS events,
         coalesce(members, 0) AS members, CAST(coalesce(comics, 0) AS BIGINT) AS comics
  FROM snaps
  LEFT JOIN (SELECT uploaded_at, count(*) AS characters, sum(comics_available) AS comics FROM chars_all GROUP BY 1) USING (uploaded_at)
  LEFT JOIN (SELECT uploaded_at, count(*) AS events FROM ev GROUP BY 1) USING (uploaded_at)
  LEFT JOIN (SELECT uploaded_at, count(*) AS members FROM bridge_all GROUP BY 1) USING (uploaded_at)
),
judged AS (
  SELECT CAST(0 AS BIGINT) AS n, CAST(NULL AS BIGINT) AS last_good, false AS accepted
  UNION ALL
  SELECT t.n, CASE WHEN j.accepted THEN j.n ELSE j.last_good END,
         least(t.characters, t.events, t.members, t.comics) > 0
         AND (b.n IS NULL OR (100 * abs(t.characters - b.characters) <= 20 * b.characters
                              AND 100 * abs(t.events - b.events) <= 20 * b.events
                              AND 100 * abs(t.members - b.members) <= 20 * b.members
                              AND 100 * abs(t.comics - b.comics) <= 20 * b.comics))
  FROM judged j JOIN totals t ON t.n = j.n + 1
  LEFT JOIN totals b ON b.n = CASE WHEN j.accepted THEN j.n ELSE j.last_good END
),
long AS (UNPIVOT totals ON characters, events, members, comics INTO NAME metric VALUE value)
SELECT l.uploaded_at, l.metric, l.value, b.value AS baseline,
       l.value > 0 AND (b.value IS NULL OR 100 * abs(l.value - b.value) <= 20 * b.value) AS in_range, j.accepted
FROM long l JOIN judged j ON j.n = l.n LEFT JOIN long b ON b.n = j.last_good AND b.metric = l.metric
"""
)
