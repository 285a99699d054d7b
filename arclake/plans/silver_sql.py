"""DuckDB statements of the silver jobs, used to check them.

Each constant computes the same rows as the job of the same name, for the
default snapshot, over views named after the landing tables.  They are a
second, independent statement of the rules (window-based latest attempt,
DuckDB's JSON functions), not the code path the jobs run.
"""

# The default snapshot: the newest uploaded_at holding character and event pages.
SNAPSHOT_CTE = """
snap AS (
  SELECT max(uploaded_at) AS ts
  FROM (SELECT DISTINCT uploaded_at FROM character_pages)
  JOIN (SELECT DISTINCT uploaded_at FROM event_pages) USING (uploaded_at)
)"""


def latest_cte(name: str, table: str, where: str = "uploaded_at = (SELECT ts FROM snap)") -> str:
    """Latest attempt per landed file (of the default snapshot by default)."""
    return f"""
{name} AS (
  SELECT * FROM {table}
  WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, file_name
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""


def results_cte(name: str, source: str, keep: str) -> str:
    """One row per entry of data.results of the chosen attempts, with its index."""
    return f"""
{name} AS (
  SELECT {keep}, unnest(r) AS rec, generate_subscripts(r, 1) - 1 AS position
  FROM (SELECT *, CAST(json_extract(body, '$.data.results') AS JSON[]) AS r FROM {source}
        WHERE json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data.results') END) = 'ARRAY')
)"""


def parse_date(expr: str) -> str:
    """yyyy-MM-dd, optionally with a HH:mm:ss time, else null."""
    return f"""(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
       AND substr({expr}, 1, 4) <> '0000'
       AND (length({expr}) = 10 OR try_strptime({expr}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  THEN CAST(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') AS DATE) END)"""


def id_after(expr: str) -> str:
    """Digits right after the first 'characters/' as a number, else null."""
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '(?s)^.*?characters/(\\d*)', 1), '') AS BIGINT)"


CHARACTER_PARTS = (
    latest_cte("char_latest", "character_pages")
    + ","
    + results_cte("char_recs", "char_latest", "uploaded_at, page")
)

CHARACTER_CTES = SNAPSHOT_CTE + "," + CHARACTER_PARTS
CHARACTER_COLUMNS = """TRY_CAST(rec->>'$.id' AS BIGINT) AS id, rec->>'$.name' AS name,
       rec->>'$.description' AS description,
       TRY_CAST(rec->>'$.comics.available' AS BIGINT) AS comics_available,
       TRY_CAST(rec->>'$.events.available' AS BIGINT) AS events_available,
       TRY_CAST(rec->>'$.stories.available' AS BIGINT) AS stories_available,
       TRY_CAST(rec->>'$.series.available' AS BIGINT) AS series_available"""

SILVER_CHARACTERS_SQL = (
    "WITH"
    + CHARACTER_CTES
    + """
SELECT """
    + CHARACTER_COLUMNS
    + """, current_date AS run_date
FROM char_recs
"""
)

def event_parts(where: str = "uploaded_at = (SELECT ts FROM snap)") -> str:
    """Event entries, embedded and overflow members, chosen rosters and the bridge."""
    return (
    latest_cte("ev_latest", "event_pages", where)
    + ","
    + results_cte("ev_recs", "ev_latest", "uploaded_at, page")
    + """,
ev AS (
  SELECT uploaded_at, page, position, TRY_CAST(rec->>'$.id' AS BIGINT) AS id, rec->>'$.title' AS title,
         rec->>'$.description' AS description, rec->>'$.start' AS start_raw, rec->>'$.end' AS end_raw,
         """
    + parse_date("rec->>'$.start'")
    + """ AS start_date,
         """
    + parse_date("rec->>'$.end'")
    + """ AS end_date,
         TRY_CAST(rec->>'$.characters.available' AS BIGINT) AS available,
         rec->>'$.characters.collectionURI' AS collection_uri,
         CAST(json_extract(rec, '$.characters.items') AS JSON[]) AS items
  FROM ev_recs
),
emb AS (
  SELECT uploaded_at, id AS event_id, it->>'$.name' AS character_name, """
    + id_after("it->>'$.resourceURI'")
    + """ AS character_id,
         CAST(pos - 1 AS INTEGER) AS position, it->>'$.resourceURI' AS resource_uri
  FROM (SELECT uploaded_at, id, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM ev)
),"""
    + latest_cte("ro_latest", "roster_pages", where)
    + ","
    + results_cte("ro_recs", "ro_latest", "uploaded_at, file_name")
    + """,
ovf AS (
  SELECT uploaded_at, TRY_CAST(NULLIF(regexp_extract(file_name, '^char_events_(\\d+)_(\\d+)\\.json$', 1), '') AS BIGINT) AS event_id,
         TRY_CAST(NULLIF(regexp_extract(file_name, '^char_events_(\\d+)_(\\d+)\\.json$', 2), '') AS INTEGER) AS page,
         CAST(position AS INTEGER) AS position,
         TRY_CAST(rec->>'$.id' AS BIGINT) AS character_id, rec->>'$.name' AS character_name
  FROM ro_recs
),
ovf_kept AS (SELECT * FROM ovf WHERE EXISTS (SELECT 1 FROM emb e WHERE e.event_id = ovf.event_id AND e.uploaded_at = ovf.uploaded_at)),
chosen AS (
  SELECT uploaded_at, event_id, character_name, character_id FROM emb
  WHERE NOT EXISTS (SELECT 1 FROM ovf_kept o WHERE o.event_id = emb.event_id AND o.uploaded_at = emb.uploaded_at)
  UNION ALL
  SELECT uploaded_at, event_id, character_name, character_id FROM ovf_kept
),
bridge_all AS (
  SELECT ev.uploaded_at, ev.id AS event_id, c.character_id, c.character_name, ev.start_date, ev.end_date,
         CAST(datediff('day', ev.start_date, ev.end_date) AS INTEGER) AS event_days
  FROM ev JOIN chosen c ON ev.id = c.event_id AND ev.uploaded_at = c.uploaded_at
),
bridge AS (SELECT event_id, character_id, character_name, start_date, end_date, event_days FROM bridge_all)"""
    )


EVENT_PARTS = event_parts()

EVENT_CTES = SNAPSHOT_CTE + "," + EVENT_PARTS
ALL_CTES = SNAPSHOT_CTE + "," + CHARACTER_PARTS + "," + EVENT_PARTS

EVENT_MEMBER_ENTRIES_SQL = (
    "WITH" + EVENT_CTES + "\nSELECT event_id, character_name, character_id, position FROM emb\n"
)

ROSTER_PAGE_MEMBERS_SQL = (
    "WITH" + EVENT_CTES + "\nSELECT event_id, page, position, character_id, character_name FROM ovf\n"
)

EVENT_CHARACTER_BRIDGE_SQL = "WITH" + EVENT_CTES + "\nSELECT * FROM bridge\n"
