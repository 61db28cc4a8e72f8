"""Building blocks of the DuckDB queries that state what the jobs return;
the tests compare the Spark jobs with them.  Each names what it computes; the queries
themselves sit beside the jobs in ``reports``, ``ingest`` and
``maintenance``.  Tables are views named as the input tables.
"""

from searchlake.functions.urls import USES_PARAMS

# Latest landing of every (site_id, data_date, start_row), with landings.
LATEST_LANDED_SQL = """
SELECT fetch_id, site_id, data_date, start_row, row_limit, body, fetched_at, landings FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, data_date, start_row
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY site_id, data_date, start_row) AS landings
  FROM landed_pages) WHERE rn = 1"""

VALID_BODY_SQL = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

# Latest pages with n = elements of the rows array, null for invalid bodies.
PAGE_SIZES_SQL = f"""
SELECT fetch_id, site_id, data_date, start_row, row_limit,
       CASE WHEN {VALID_BODY_SQL} THEN coalesce(json_array_length(body, '$.rows'), 0) END AS n
FROM ({LATEST_LANDED_SQL})"""


def count_sql(expr: str) -> str:
    """A reported count as an integer, truncating like a cast; absent or null as 0."""
    return f"coalesce(CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS BIGINT), 0)"


# One raw row per element of the rows array of every latest valid page.
DECODED_SQL = f"""
SELECT site_id, data_date, start_row + i AS row_index, start_row,
       json_extract_string(rec, '$.keys[0]') AS query,
       json_extract_string(rec, '$.keys[1]') AS page,
       {count_sql("json_extract_string(rec, '$.clicks')")} AS clicks,
       {count_sql("json_extract_string(rec, '$.impressions')")} AS impressions,
       coalesce(TRY_CAST(json_extract_string(rec, '$.position') AS DOUBLE), 0.0) AS position
FROM (
  SELECT site_id, data_date, start_row, unnest(range(len(arr))) AS i, unnest(arr) AS rec
  FROM (SELECT site_id, data_date, start_row,
               CAST(coalesce(json_extract(body, '$.rows'), '[]') AS JSON[]) AS arr
        FROM ({LATEST_LANDED_SQL}) WHERE {VALID_BODY_SQL}))"""

_PARAM_SCHEMES = ", ".join(f"'{s}'" for s in USES_PARAMS)


def normalized_url_sql(page: str) -> str:
    """The URL normalization as one DuckDB expression over column ``page``."""
    u = rf"regexp_replace({page}, '(?s)^[\x00-\x20]+|[\t\r\n]|[?#].*$', '', 'g')"
    s = rf"regexp_extract({u}, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)"
    lowered = f"(CASE WHEN length({s}) > 0 THEN lower({s}) || substr({u}, length({s}) + 1) ELSE {u} END)"
    path = rf"regexp_extract({u}, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/]*)?(.*)$', 1)"
    strip = f"(lower({s}) IN ({_PARAM_SCHEMES}) AND regexp_matches({path}, '(^|/)[^/;]*;$'))"
    return f"(CASE WHEN {strip} THEN regexp_replace({lowered}, ';$', '') ELSE {lowered} END)"


# Decoded rows with their normalized url.
NORMALIZED_SQL = f"SELECT *, {normalized_url_sql('page')} AS url FROM ({DECODED_SQL})"

# The sequential read of every landed date, as a recursive query.
SCAN_SQL = f"""
WITH RECURSIVE sized AS (SELECT * FROM ({PAGE_SIZES_SQL}) WHERE n IS NOT NULL),
chain AS (
  SELECT fetch_id, site_id, data_date, start_row, row_limit, n, 0 AS chain_index
  FROM sized WHERE start_row = 0
  UNION ALL
  SELECT v.fetch_id, v.site_id, v.data_date, v.start_row, v.row_limit, v.n, c.chain_index + 1
  FROM chain c JOIN sized v
    ON v.site_id = c.site_id AND v.data_date = c.data_date AND v.start_row = c.start_row + c.n
  WHERE c.n >= c.row_limit AND c.n > 0)
SELECT fetch_id, site_id, data_date, start_row, row_limit, n AS row_count, chain_index,
       bool_or(n < row_limit) OVER (PARTITION BY site_id, data_date) AS complete
FROM chain"""

# The progress ranking: completed first, newest update, largest position.
RANK_ORDER_SQL = ("is_date_completed DESC NULLS LAST, updated_at DESC NULLS LAST, "
                  "record_position DESC NULLS LAST")


def first_ranked_sql(source: str) -> str:
    """First-ranked row per (site_id, data_date) of ``source`` (a query or table)."""
    return f"""
SELECT site_id, data_date, record_position, is_date_completed, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, data_date ORDER BY {RANK_ORDER_SQL}) AS rn
  FROM ({source})) WHERE rn = 1"""

# The start-of-run progress cleanup at threshold ``t``: purge, then prune.
def cleaned_progress_sql(t: str) -> str:
    purged = f"""SELECT * FROM progress_log
                 WHERE NOT coalesce(updated_at < {t} AND record_position = 0, false)"""
    return f"""
SELECT * FROM ({purged}) p
WHERE NOT coalesce(p.updated_at < {t}, false)
   OR (p.data_date IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM ({purged}) q
         WHERE q.site_id = p.site_id AND q.data_date = p.data_date
           AND q.updated_at < {t} AND q.updated_at > p.updated_at))"""


def window_sql(as_of: str, days: str = "s.window_days") -> str:
    """Per active site, the dates from as_of - lag - days + 1 to as_of - lag."""
    return f"""
SELECT s.site_id, CAST(d.d AS DATE) AS data_date
FROM sites s, LATERAL (SELECT unnest(generate_series(
    CAST({as_of} - s.lag_days - {days} + 1 AS TIMESTAMP),
    CAST({as_of} - s.lag_days AS TIMESTAMP), INTERVAL 1 DAY)) AS d) d
WHERE s.is_active AND {days} >= 1"""


def kept_pages_sql(as_of: str, t: str, days: str = "s.window_days") -> str:
    """Pages an ingest run reads: pending dates of the window after the
    cleanup, scanned in read order and cut to each site's page budget."""
    return f"""
SELECT * FROM (
  SELECT p.*, s.page_budget,
         coalesce(count(*) FILTER (WHERE row_count > 0) OVER (
           PARTITION BY p.site_id ORDER BY data_date DESC, start_row ASC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used
  FROM ({SCAN_SQL}) p JOIN sites s ON s.site_id = p.site_id
  WHERE (p.site_id, p.data_date) IN (
    SELECT site_id, data_date FROM ({window_sql(as_of, days)}) w
    WHERE NOT EXISTS (SELECT 1 FROM ({cleaned_progress_sql(t)}) c
                      WHERE c.site_id = w.site_id AND c.data_date = w.data_date
                        AND c.is_date_completed)))
WHERE used < page_budget"""


def ingest_facts_sql(as_of: str, now: str, t: str, days: str = "s.window_days") -> str:
    """The fact rows an ingest run stores."""
    return f"""
SELECT n.site_id, n.data_date, n.url, n.query, sum(n.impressions) AS impressions,
       sum(n.clicks) AS clicks, avg(n.position) AS avg_position, {now} AS insert_time_japan
FROM ({NORMALIZED_SQL}) n
JOIN ({kept_pages_sql(as_of, t, days)}) k
  ON k.site_id = n.site_id AND k.data_date = n.data_date AND k.start_row = n.start_row
GROUP BY n.site_id, n.data_date, n.url, n.query"""
