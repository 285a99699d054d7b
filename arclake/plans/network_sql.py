"""DuckDB statements of the co-appearance jobs (default snapshot), used to
check them.  They enumerate pairs inside events, which is exactly what the
jobs avoid; they serve as brute-force answers on small tables."""

from arclake.plans.gold_sql import GOLD_CTES

MEMBERSHIP_CTE = (
    GOLD_CTES
    + """,
memb AS (SELECT DISTINCT event_id, character_id FROM bridge WHERE character_id IS NOT NULL),
pair_counts AS (
  SELECT a.character_id AS character_a, b.character_id AS character_b, count(*) AS shared_events
  FROM memb a JOIN memb b ON a.event_id = b.event_id AND a.character_id < b.character_id
  GROUP BY ALL
)"""
)

CO_APPEARANCE_PAIRS_SQL = "WITH" + MEMBERSHIP_CTE + "\nSELECT * FROM pair_counts WHERE shared_events >= 2\n"

TOP_PARTNERS_SQL = (
    "WITH"
    + MEMBERSHIP_CTE
    + """,
both_ways AS (
  SELECT character_a AS character_id, character_b AS partner_id, shared_events FROM pair_counts
  UNION ALL SELECT character_b, character_a, shared_events FROM pair_counts
)
SELECT character_id, partner_id, shared_events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY character_id ORDER BY shared_events DESC, partner_id ASC) AS rank
  FROM both_ways WHERE character_id IN (SELECT id FROM top)
) WHERE rank <= 5
"""
)

CHARACTER_DEGREE_SQL = (
    "WITH"
    + MEMBERSHIP_CTE
    + """
SELECT m.character_id,
       (SELECT count(DISTINCT o.character_id) FROM memb s JOIN memb o ON s.event_id = o.event_id
        WHERE s.character_id = m.character_id AND o.character_id <> m.character_id) AS degree,
       count(DISTINCT m.event_id) AS events
FROM memb m GROUP BY m.character_id
"""
)

OVERLAPPING_EVENT_PAIRS_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
dated AS (SELECT * FROM bridge WHERE character_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
spans_ev AS (
  SELECT event_id, least(min(start_date), min(end_date)) AS lo, greatest(max(start_date), max(end_date)) AS hi
  FROM dated GROUP BY 1
),
m AS (SELECT DISTINCT d.character_id, d.event_id, s.lo, s.hi FROM dated d JOIN spans_ev s USING (event_id))
SELECT a.character_id, a.event_id AS event_a, b.event_id AS event_b,
       CAST(datediff('day', greatest(a.lo, b.lo), least(a.hi, b.hi)) + 1 AS INTEGER) AS overlap_days
FROM m a JOIN m b ON a.character_id = b.character_id AND a.event_id < b.event_id
WHERE greatest(a.lo, b.lo) <= least(a.hi, b.hi)
"""
)
