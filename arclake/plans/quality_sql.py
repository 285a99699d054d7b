"""DuckDB statements of the data-quality jobs (default snapshot), used to check them."""

from arclake.plans.gold_sql import GOLD_CTES
from arclake.plans.silver_sql import EVENT_CTES, SNAPSHOT_CTE

ROSTER_COMPLETENESS_SQL = (
    "WITH"
    + EVENT_CTES
    + """,
claimed AS (SELECT id AS event_id, max(available) AS available FROM ev WHERE id IS NOT NULL GROUP BY id),
e AS (SELECT event_id, count(*) AS embedded, count(DISTINCT character_id) AS embedded_distinct FROM emb GROUP BY 1),
o AS (SELECT event_id, count(*) AS overflow_records, count(DISTINCT character_id) AS overflow_distinct FROM ovf GROUP BY 1)
SELECT c.event_id, c.available, CAST(coalesce(e.embedded, 0) AS BIGINT) AS embedded,
       CAST(coalesce(o.overflow_records, 0) AS BIGINT) AS overflow_records,
       CAST(coalesce(o.overflow_distinct, 0) AS BIGINT) AS overflow_distinct,
       CAST(CASE WHEN coalesce(o.overflow_records, 0) > 0 THEN c.available - o.overflow_distinct
                 ELSE c.available - coalesce(e.embedded_distinct, 0) END AS BIGINT) AS missing,
       c.available > 20 AS needs_overflow
FROM claimed c LEFT JOIN e USING (event_id) LEFT JOIN o USING (event_id)
"""
)

DUPLICATE_ROSTER_MEMBERS_SQL = (
    "WITH"
    + EVENT_CTES
    + """
SELECT event_id, character_id, count(*) AS occurrences FROM bridge
WHERE character_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""
)

ORPHAN_ROSTER_MEMBERS_SQL = (
    "WITH"
    + GOLD_CTES
    + """
SELECT character_id, list_sort(list_distinct(list(character_name))) AS names,
       count(DISTINCT event_id) AS events
FROM bridge
WHERE character_id IS NOT NULL AND character_id NOT IN (SELECT id FROM chars WHERE id IS NOT NULL)
GROUP BY character_id
"""
)

CHARACTERS_WITHOUT_EVENTS_SQL = (
    "WITH"
    + GOLD_CTES
    + """
SELECT id, max(events_available) AS events_available FROM chars
WHERE id IS NOT NULL AND id NOT IN (SELECT character_id FROM bridge WHERE character_id IS NOT NULL)
GROUP BY id
"""
)

ID_NAME_VARIANTS_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
names AS (
  SELECT id AS character_id, name AS character_name FROM chars
  UNION ALL SELECT character_id, character_name FROM emb
  UNION ALL SELECT character_id, character_name FROM ovf
)
SELECT character_id, list_sort(list_distinct(list(character_name))) AS names,
       count(DISTINCT character_name) AS variant_count
FROM names WHERE character_id IS NOT NULL AND character_name IS NOT NULL
GROUP BY character_id HAVING count(DISTINCT character_name) >= 2
"""
)

EVENTS_AVAILABLE_RECONCILIATION_SQL = (
    "WITH"
    + GOLD_CTES
    + """,
claimed AS (SELECT id, max(events_available) AS claimed FROM chars WHERE id IS NOT NULL GROUP BY id),
found AS (SELECT character_id AS id, count(DISTINCT event_id) AS found FROM bridge
          WHERE character_id IS NOT NULL GROUP BY 1)
SELECT id, claimed, CAST(coalesce(found, 0) AS BIGINT) AS found, claimed - coalesce(found, 0) AS difference
FROM claimed LEFT JOIN found USING (id)
WHERE claimed IS NULL OR claimed <> coalesce(found, 0)
"""
)

UNPARSABLE_MEMBER_URIS_SQL = (
    "WITH"
    + EVENT_CTES
    + """
SELECT event_id, position, character_name, resource_uri,
       TRY_CAST(NULLIF(regexp_extract(resource_uri, '(?s)^.*?characters/(\\d*)', 1), '') AS BIGINT) AS extracted_id
FROM emb
WHERE resource_uri IS NULL OR NOT regexp_matches(resource_uri, 'characters/\\d+$')
"""
)

LISTING_REPEATS_SQL = (
    "WITH"
    + GOLD_CTES
    + """
SELECT TRY_CAST(rec->>'$.id' AS BIGINT) AS id, count(*) AS occurrences,
       list_sort(list_distinct(list(page))) AS pages
FROM char_recs GROUP BY 1 HAVING count(*) > 1
"""
)

EVENT_DATE_QUALITY_SQL = (
    "WITH"
    + EVENT_CTES
    + """
SELECT id, start_raw, end_raw, start_date, end_date,
       CASE WHEN start_raw IS NULL OR end_raw IS NULL THEN 'missing'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'unparsable'
            WHEN end_date < start_date THEN 'reversed'
            WHEN end_date > CAST(to_timestamp((SELECT ts FROM snap)) AT TIME ZONE 'UTC' AS DATE) THEN 'after_snapshot'
            ELSE 'ok' END AS issue
FROM ev
"""
)

EVENT_DATE_QUARANTINE_SQL = "SELECT * FROM (" + EVENT_DATE_QUALITY_SQL + ") WHERE issue <> 'ok'\n"

EMPTY_CHARACTER_PAGES_SQL = (
    "WITH"
    + SNAPSHOT_CTE
    + """,
cur AS (
  SELECT * FROM character_pages WHERE uploaded_at = (SELECT ts FROM snap)
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT file_name, page, http_status, fetch_id FROM cur
WHERE NOT coalesce(http_status = 200 AND json_valid(body)
                   AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) = 'ARRAY', false)
   OR json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data.results') = 0
"""
)
