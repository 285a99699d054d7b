"""DuckDB statements of the landing-log jobs, used to check them."""

ALL_PAGES_CTE = """
pages AS (
  SELECT DISTINCT 'character_pages' AS table_name, * FROM character_pages
  UNION ALL SELECT DISTINCT 'event_pages', * FROM event_pages
  UNION ALL SELECT DISTINCT 'roster_pages', * FROM roster_pages
),
classified AS (
  SELECT *,
         coalesce(http_status = 200 AND json_valid(body)
                  AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) = 'ARRAY', false) AS good,
         CASE WHEN body IS NULL OR http_status IS NULL THEN 'timeout'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) IS DISTINCT FROM 'ARRAY' THEN 'no_results'
              ELSE 'ok' END AS outcome,
         CASE WHEN coalesce(http_status = 200 AND json_valid(body)
                            AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) = 'ARRAY', false)
              THEN json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data.results') ELSE 0 END AS records
  FROM pages
),
latest AS (
  SELECT *, count(DISTINCT fetch_id) OVER (PARTITION BY table_name, uploaded_at, file_name) AS attempts
  FROM classified
  QUALIFY row_number() OVER (PARTITION BY table_name, uploaded_at, file_name
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

LATEST_PAGE_ATTEMPTS_SQL = (
    "WITH"
    + ALL_PAGES_CTE
    + """
SELECT table_name, uploaded_at, file_name, page, fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, http_status, body,
       CAST(attempts AS BIGINT) AS attempts, good
FROM latest
"""
)

QUARANTINE_BAD_PAGES_SQL = (
    "WITH"
    + ALL_PAGES_CTE
    + """
SELECT table_name, uploaded_at, file_name, page, fetch_id, http_status, outcome AS reason
FROM latest WHERE outcome <> 'ok'
"""
)

RUNS_CTE = """
runs AS (
  SELECT * FROM fetch_runs
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, endpoint ORDER BY started_at DESC, run_id DESC) = 1
),
probed AS (
  SELECT * FROM fetch_runs WHERE probe_total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, endpoint ORDER BY started_at DESC, run_id DESC) = 1
),
listing AS (
  SELECT 'characters' AS endpoint, * FROM character_pages
  UNION ALL SELECT 'events', * FROM event_pages
),
listing_latest AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body)
                     AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) = 'ARRAY', false) AS good
  FROM listing
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, endpoint, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

LANDING_INTEGRITY_REPORT_SQL = (
    "WITH"
    + RUNS_CTE
    + """,
pairs AS (
  SELECT uploaded_at, endpoint FROM fetch_runs UNION SELECT uploaded_at, endpoint FROM listing
),
expected AS (SELECT uploaded_at, endpoint, probe_total // page_size + 1 AS expected_pages FROM probed)
SELECT p.uploaded_at, p.endpoint, CAST(e.expected_pages AS BIGINT) AS expected_pages,
       (SELECT count(DISTINCT page) FROM listing l WHERE l.uploaded_at = p.uploaded_at AND l.endpoint = p.endpoint) AS landed_pages,
       (SELECT count(*) FROM listing_latest l WHERE l.uploaded_at = p.uploaded_at AND l.endpoint = p.endpoint AND l.good) AS good_pages,
       CAST(e.expected_pages - (SELECT count(DISTINCT page) FROM listing l WHERE l.uploaded_at = p.uploaded_at
             AND l.endpoint = p.endpoint AND l.page >= 0 AND l.page < e.expected_pages) AS BIGINT) AS missing_pages,
       (SELECT count(DISTINCT fetch_id) FROM listing l WHERE l.uploaded_at = p.uploaded_at AND l.endpoint = p.endpoint) AS attempts,
       CAST(coalesce((SELECT sum(json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data.results')) FROM listing_latest l
                      WHERE l.uploaded_at = p.uploaded_at AND l.endpoint = p.endpoint AND l.good), 0) AS BIGINT) AS records
FROM pairs p LEFT JOIN expected e USING (uploaded_at, endpoint)
"""
)

RESUME_STOPPED_FETCH_SQL = (
    "WITH"
    + RUNS_CTE
    + """,
plan AS (
  SELECT uploaded_at, endpoint, p AS page, page_size FROM runs, generate_series(0, probe_total // page_size) AS t(p)
  WHERE status = 'stopped' AND probe_total IS NOT NULL
),
done AS (
  SELECT uploaded_at, endpoint, file_name FROM listing
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, endpoint, file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
      AND coalesce(http_status = 200 AND json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) = 'ARRAY', false)
)
SELECT uploaded_at, endpoint, CAST(page AS INTEGER) AS page, CAST(page * page_size AS BIGINT) AS "offset",
       CAST(page_size AS INTEGER) AS "limit"
FROM plan
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.uploaded_at = plan.uploaded_at AND d.endpoint = plan.endpoint
                  AND d.file_name = plan.endpoint || '_' || CAST(plan.page AS VARCHAR) || '.json')
"""
)

LANDING_ALERTS_SQL = (
    "WITH report AS ("
    + LANDING_INTEGRITY_REPORT_SQL
    + ")\nSELECT * FROM report WHERE coalesce(missing_pages, 0) > 0 OR landed_pages > good_pages\n"
)

QUARANTINED_PAGE_BODIES_SQL = (
    "WITH"
    + ALL_PAGES_CTE
    + """
SELECT table_name, fetch_id, uploaded_at, file_name, page, http_status, outcome AS reason,
       CAST(fetched_at AS TIMESTAMP) AS fetched_at, body
FROM latest WHERE outcome <> 'ok'
"""
)

RESPONSE_SCHEMA_CHECK_SQL = (
    "WITH"
    + ALL_PAGES_CTE
    + """,
fields (table_name, field, kinds) AS (
  VALUES ('character_pages', 'id', ['BIGINT', 'UBIGINT']), ('character_pages', 'name', ['VARCHAR']),
         ('character_pages', 'description', ['VARCHAR']), ('character_pages', 'comics.available', ['BIGINT', 'UBIGINT']),
         ('character_pages', 'events.available', ['BIGINT', 'UBIGINT']),
         ('character_pages', 'stories.available', ['BIGINT', 'UBIGINT']),
         ('character_pages', 'series.available', ['BIGINT', 'UBIGINT']),
         ('event_pages', 'id', ['BIGINT', 'UBIGINT']), ('event_pages', 'title', ['VARCHAR']),
         ('event_pages', 'description', ['VARCHAR']), ('event_pages', 'start', ['VARCHAR']),
         ('event_pages', 'end', ['VARCHAR']), ('event_pages', 'characters.available', ['BIGINT', 'UBIGINT']),
         ('event_pages', 'characters.collectionURI', ['VARCHAR']), ('event_pages', 'characters.items', ['ARRAY']),
         ('roster_pages', 'id', ['BIGINT', 'UBIGINT']), ('roster_pages', 'name', ['VARCHAR'])
),
entries AS (
  SELECT table_name, uploaded_at, file_name, unnest(CAST(json_extract(body, '$.data.results') AS JSON[])) AS rec
  FROM latest WHERE good
),
checked AS (
  SELECT e.table_name, uploaded_at, file_name, field, kinds, json_type(rec, '$.' || field) AS found
  FROM entries e JOIN fields f ON e.table_name = f.table_name
)
SELECT table_name, uploaded_at, field,
       CASE WHEN found IS NULL THEN 'missing' WHEN found = 'NULL' THEN 'null' ELSE 'wrong_type' END AS problem,
       count(*) AS entries, count(DISTINCT file_name) AS files
FROM checked
WHERE found IS NULL OR NOT list_contains(kinds, found)
GROUP BY ALL
"""
)
