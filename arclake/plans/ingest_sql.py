"""DuckDB statements of the request-planning jobs, used to check them."""

from arclake.plans.silver_sql import EVENT_CTES

SIGNED_REQUESTS_SQL = """
SELECT run_id, uploaded_at, endpoint, CAST(uploaded_at AS VARCHAR) AS ts,
       md5(CAST(uploaded_at AS VARCHAR) || private_key || public_key) AS hash,
       base_url || '?ts=' || CAST(uploaded_at AS VARCHAR) || '&apikey=' || public_key
         || '&hash=' || md5(CAST(uploaded_at AS VARCHAR) || private_key || public_key) AS url
FROM fetch_runs
"""

PAGE_PLAN_SQL = """
SELECT run_id, uploaded_at, endpoint, CAST(p AS INTEGER) AS page,
       CAST(p * page_size AS BIGINT) AS "offset", CAST(page_size AS INTEGER) AS "limit"
FROM fetch_runs, generate_series(0, probe_total // page_size) AS t(p)
WHERE probe_total IS NOT NULL
"""

OVERFLOW_PLAN_SQL = (
    "WITH"
    + EVENT_CTES
    + """,
best AS (
  SELECT id AS event_id, available, collection_uri FROM ev
  WHERE available > 20
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY available DESC, collection_uri DESC NULLS LAST) = 1
)
SELECT event_id, CAST(p AS INTEGER) AS page, CAST(p * 100 AS BIGINT) AS "offset",
       CAST(100 AS INTEGER) AS "limit", collection_uri
FROM best, generate_series(0, available // 100) AS t(p)
"""
)
