"""Read-only jobs over the tables of one folder.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame; parameters default to a replay of the most
recent daily run (``searchlake.plans.params``).  Beside each job sits the
DuckDB query stating what it returns; the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.clock import cleanup_threshold
from searchlake.operators import aggregate, audit, dates, paging, progress
from searchlake.plans.params import AS_OF_SQL, AUDIT_DATES_SQL, NOW_SQL, audit_dates, resolve
from searchlake.plans.expected_sql import (DECODED_SQL, LATEST_LANDED_SQL, NORMALIZED_SQL,
                                           PAGE_SIZES_SQL, SCAN_SQL, VALID_BODY_SQL,
                                           first_ranked_sql, window_sql)
from searchlake.sources import landed as landed_src
from searchlake.sources.tables import Tables

FACT_COLS = "site_id, data_date, url, query, impressions, clicks, avg_position, insert_time_japan"
PROGRESS_COLS = "site_id, data_date, record_position, is_date_completed, updated_at"
THRESHOLD_SQL = f"({NOW_SQL} - INTERVAL 90 MINUTE)"

# Landed pages -----------------------------------------------------------------


def latest_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated landings of a page collapsed to the latest one."""
    return landed_src.latest_landed_pages(Tables(spark, tables_dir).landed_pages)


LATEST_LANDED_PAGES_SQL = LATEST_LANDED_SQL


def decode_landed_pages(spark: SparkSession, tables_dir: str, observation=None) -> DataFrame:
    """One raw row per reported (query, page) record of every landed page."""
    return landed_src.decode_landed_pages(Tables(spark, tables_dir).landed_pages, observation)


DECODE_LANDED_PAGES_SQL = f"""
SELECT site_id, data_date, row_index, query, page, clicks, impressions, position
FROM ({DECODED_SQL})"""


def quarantine_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies and records the decoder would reject or misread, with reasons.

    The faults are written to a ``quarantine`` table and the decoded rows
    without a fault to a separate ``raw_rows`` table, both in a fresh workspace;
    the quarantine table is returned.
    """
    from searchlake.sources.workspace import Workspace
    landed = Tables(spark, tables_dir).landed_pages
    ws = Workspace(spark, "quarantine")
    faults = ws.save(landed_src.quarantine_malformed_rows(landed), "quarantine")
    ws.save(landed_src.rows_without_faults(landed, spark.table(faults)), "raw_rows")
    return spark.table(faults)


QUARANTINE_MALFORMED_ROWS_SQL = f"""
WITH latest AS ({LATEST_LANDED_SQL}),
recs AS (
  SELECT fetch_id, site_id, data_date, start_row, unnest(range(len(arr))) AS element,
         unnest(arr) AS rec
  FROM (SELECT *, CAST(coalesce(json_extract(body, '$.rows'), '[]') AS JSON[]) AS arr
        FROM latest WHERE {VALID_BODY_SQL})),
flags AS (
  SELECT fetch_id, site_id, data_date, start_row, element,
    coalesce(json_array_length(rec, '$.keys'), 0) < 2 AS short_keys,
    (json_exists(rec, '$.clicks') AND json_type(rec, '$.clicks') = 'NULL')
      OR (json_exists(rec, '$.impressions') AND json_type(rec, '$.impressions') = 'NULL')
      OR (json_exists(rec, '$.position') AND json_type(rec, '$.position') = 'NULL') AS null_metric,
    coalesce(TRY_CAST(rec->>'$.clicks' AS DOUBLE) <> floor(TRY_CAST(rec->>'$.clicks' AS DOUBLE)), false)
      OR coalesce(TRY_CAST(rec->>'$.impressions' AS DOUBLE)
                  <> floor(TRY_CAST(rec->>'$.impressions' AS DOUBLE)), false) AS fractional_count,
    coalesce(TRY_CAST(rec->>'$.clicks' AS DOUBLE) < 0, false)
      OR coalesce(TRY_CAST(rec->>'$.impressions' AS DOUBLE) < 0, false)
      OR coalesce(TRY_CAST(rec->>'$.position' AS DOUBLE) < 0, false) AS negative
  FROM recs)
SELECT fetch_id, site_id, data_date, start_row, -1 AS element, 'bad_body' AS reason
FROM latest WHERE NOT coalesce({VALID_BODY_SQL}, false)
UNION ALL SELECT fetch_id, site_id, data_date, start_row, element, 'short_keys' FROM flags WHERE short_keys
UNION ALL SELECT fetch_id, site_id, data_date, start_row, element, 'null_metric' FROM flags WHERE null_metric
UNION ALL SELECT fetch_id, site_id, data_date, start_row, element, 'fractional_count'
          FROM flags WHERE fractional_count
UNION ALL SELECT fetch_id, site_id, data_date, start_row, element, 'negative' FROM flags WHERE negative"""


def normalize_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the page and its normalized url."""
    raw = decode_landed_pages(spark, tables_dir)
    return aggregate.normalize_page_urls(raw).select("site_id", "data_date", "row_index",
                                                     "page", "url")


NORMALIZE_PAGE_URLS_SQL = f"SELECT site_id, data_date, row_index, page, url FROM ({NORMALIZED_SQL})"


def landed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).landed_pages.select("site_id", "data_date").distinct()


def landed_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a sequential paged read of every landed date consumes."""
    scan = paging.landed_page_scan(Tables(spark, tables_dir).landed_pages)
    return scan.select("fetch_id", "site_id", "data_date", "start_row", "row_count", "complete")


LANDED_PAGE_SCAN_SQL = f"""
SELECT fetch_id, site_id, data_date, start_row, row_count, complete FROM ({SCAN_SQL})"""


def page_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One progress checkpoint per page the sequential read consumes."""
    return paging.page_checkpoints(paging.landed_page_scan(Tables(spark, tables_dir).landed_pages))


PAGE_CHECKPOINTS_SQL = f"""
SELECT site_id, data_date, start_row,
       CASE WHEN row_count = 0 THEN 0 ELSE start_row + row_count END AS record_position,
       row_count = 0 OR row_count < row_limit AS is_date_completed
FROM ({SCAN_SQL})"""


def page_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each incomplete landed date's page sequence breaks: the refetch list."""
    return paging.page_gap_report(Tables(spark, tables_dir).landed_pages)


PAGE_GAP_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT site_id, data_date FROM landed_pages),
s AS (SELECT site_id, data_date, count(*) AS read_pages, sum(row_count) AS read_rows,
             bool_or(complete) AS complete, max(start_row + row_count) AS e
      FROM ({SCAN_SQL}) GROUP BY site_id, data_date),
p AS ({PAGE_SIZES_SQL})
SELECT d.site_id, d.data_date, coalesce(s.read_pages, 0) AS read_pages,
       coalesce(s.read_rows, 0) AS read_rows, coalesce(s.e, 0) AS next_offset,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.site_id = d.site_id AND p.data_date = d.data_date
                         AND p.start_row = coalesce(s.e, 0)) THEN 'unparsable page'
            ELSE 'missing page' END AS reason
FROM d LEFT JOIN s ON s.site_id = d.site_id AND s.data_date = d.data_date
WHERE NOT coalesce(s.complete, false)"""


def budgeted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed page sequences cut to each site's page budget."""
    t = Tables(spark, tables_dir)
    kept = paging.budgeted_pages(paging.landed_page_scan(t.landed_pages), t.sites)
    return kept.select("fetch_id", "site_id", "data_date", "start_row", "row_count")


BUDGETED_PAGES_SQL = f"""
SELECT fetch_id, site_id, data_date, start_row, row_count FROM (
  SELECT p.*, s.page_budget,
         coalesce(count(*) FILTER (WHERE row_count > 0) OVER (
           PARTITION BY p.site_id ORDER BY data_date DESC, start_row ASC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used
  FROM ({SCAN_SQL}) p JOIN sites s ON s.site_id = p.site_id)
WHERE used < page_budget"""

# Aggregates -------------------------------------------------------------------


def daily_search_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per site, day, query and normalized url, summed clicks and
    impressions and the mean position over every landed page."""
    return aggregate.daily_search_aggregate(decode_landed_pages(spark, tables_dir))


DAILY_SEARCH_AGGREGATE_SQL = f"""
SELECT site_id, data_date, query, url, sum(clicks) AS clicks, sum(impressions) AS impressions,
       avg(position) AS avg_position
FROM ({NORMALIZED_SQL}) GROUP BY site_id, data_date, query, url"""


def per_page_search_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate within each landed page, as stored page by page."""
    raw = landed_src.decode_records(
        landed_src.current_landings(Tables(spark, tables_dir).landed_pages)
        .select("site_id", "data_date", "start_row", "body"))
    return aggregate.per_page_search_aggregate(raw)


PER_PAGE_SEARCH_AGGREGATE_SQL = f"""
SELECT site_id, data_date, start_row AS page_start, query, url, sum(clicks) AS clicks,
       sum(impressions) AS impressions, avg(position) AS avg_position
FROM ({NORMALIZED_SQL}) GROUP BY site_id, data_date, start_row, query, url"""


def shape_fact_rows(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The daily aggregate on the fact schema, stamped with the run time."""
    _, now = resolve(spark, tables_dir, None, now)
    return aggregate.shape_fact_rows(daily_search_aggregate(spark, tables_dir), now)


SHAPE_FACT_ROWS_SQL = f"""
SELECT site_id, data_date, url, query, impressions, clicks, avg_position,
       {NOW_SQL} AS insert_time_japan
FROM ({DAILY_SEARCH_AGGREGATE_SQL})"""


def normalization_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, day and url, how many raw page strings normalization merged."""
    return aggregate.normalization_merge_report(decode_landed_pages(spark, tables_dir))


NORMALIZATION_MERGE_REPORT_SQL = f"""
SELECT site_id, data_date, url, count(*) AS raw_rows, count(DISTINCT page) AS variants,
       count(*) - count(DISTINCT coalesce(query, chr(0) || 'null')) AS merged_rows
FROM ({NORMALIZED_SQL}) WHERE page IS NOT NULL GROUP BY site_id, data_date, url"""


def query_url_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-page facts collapsed to one row per site, day, query, url."""
    return aggregate.query_url_rollup(Tables(spark, tables_dir).search_facts)


QUERY_URL_ROLLUP_SQL = """
SELECT site_id, data_date, query, url, count(*) AS rows,
       coalesce(sum(clicks), 0) AS clicks, coalesce(sum(impressions), 0) AS impressions
FROM search_facts GROUP BY site_id, data_date, query, url"""


def site_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and day: stored rows, clicks, impressions, distinct queries and urls."""
    t = Tables(spark, tables_dir)
    return aggregate.site_daily_totals(t.search_facts, t.sites)


SITE_DAILY_TOTALS_SQL = """
SELECT f.site_id, f.data_date, s.site_url, f.rows, f.clicks, f.impressions, f.queries, f.urls
FROM (SELECT site_id, data_date, count(*) AS rows, coalesce(sum(clicks), 0) AS clicks,
             coalesce(sum(impressions), 0) AS impressions, count(DISTINCT query) AS queries,
             count(DISTINCT url) AS urls
      FROM search_facts GROUP BY site_id, data_date) f
LEFT JOIN sites s ON s.site_id = f.site_id"""

# Dates and the progress log --------------------------------------------------


def trailing_date_window(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per active site, the dates of its fetch window at ``as_of``."""
    as_of, _ = resolve(spark, tables_dir, as_of)
    return dates.trailing_date_window(Tables(spark, tables_dir).sites, as_of)


TRAILING_DATE_WINDOW_SQL = f"""
SELECT s.site_id, CAST(d.d AS DATE) AS data_date
FROM sites s, LATERAL (SELECT unnest(generate_series(
    CAST({AS_OF_SQL} - s.lag_days - s.window_days + 1 AS TIMESTAMP),
    CAST({AS_OF_SQL} - s.lag_days AS TIMESTAMP), INTERVAL 1 DAY)) AS d) d
WHERE s.is_active AND s.window_days >= 1"""


def explicit_date_range(spark: SparkSession, tables_dir: str, as_of=None,
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Fact rows of an explicit inclusive date range (default: as_of - 2 days)."""
    as_of, _ = resolve(spark, tables_dir, as_of)
    return dates.explicit_date_range(Tables(spark, tables_dir).search_facts, as_of, start, end)


EXPLICIT_DATE_RANGE_SQL = f"""
SELECT {FACT_COLS} FROM search_facts
WHERE data_date BETWEEN {AS_OF_SQL} - 2 AND {AS_OF_SQL} - 2"""


def pending_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Dates of each site's window that the progress log does not show completed."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    return progress.pending_dates(dates.trailing_date_window(t.sites, as_of), t.progress_log)


# Written as the ranking (rows with a position or a completed flag, first row
# completed), so the comparison also checks the shortcut taken by the job.
COMPLETED_BY_RANKING_SQL = f"""
SELECT site_id, data_date FROM ({first_ranked_sql(
    "SELECT * FROM progress_log WHERE record_position > 0 OR is_date_completed")})
WHERE is_date_completed AND data_date IS NOT NULL"""

PENDING_DATES_SQL = f"""
SELECT w.site_id, w.data_date FROM ({TRAILING_DATE_WINDOW_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM ({COMPLETED_BY_RANKING_SQL}) c
                  WHERE c.site_id = w.site_id AND c.data_date = w.data_date)"""


def completed_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The audited dates whose latest relevant progress row is completed."""
    as_of, _ = resolve(spark, tables_dir, as_of)
    return progress.completed_dates(Tables(spark, tables_dir).progress_log,
                                    audit_dates(spark, tables_dir, as_of))


COMPLETED_DATES_SQL = f"""
SELECT r.site_id, r.data_date FROM ({AUDIT_DATES_SQL}) r
WHERE EXISTS (SELECT 1 FROM ({COMPLETED_BY_RANKING_SQL}) c
              WHERE c.site_id = r.site_id AND c.data_date = r.data_date)"""


def completion_flags(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Whether each audited date is completed."""
    as_of, _ = resolve(spark, tables_dir, as_of)
    return progress.completion_flags(Tables(spark, tables_dir).progress_log,
                                     audit_dates(spark, tables_dir, as_of))


COMPLETION_FLAGS_SQL = f"""
SELECT r.site_id, r.data_date,
       EXISTS (SELECT 1 FROM progress_log p WHERE p.site_id = r.site_id
               AND p.data_date = r.data_date AND p.is_date_completed) AS completed
FROM ({AUDIT_DATES_SQL}) r"""


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-ranked progress row of every date."""
    return progress.latest_status(Tables(spark, tables_dir).progress_log)


LATEST_STATUS_SQL = first_ranked_sql("progress_log")


def compact_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One progress row per dated pair with a positive position."""
    return progress.compact_progress(Tables(spark, tables_dir).progress_log)


COMPACT_PROGRESS_SQL = first_ranked_sql(
    "SELECT * FROM progress_log WHERE data_date IS NOT NULL AND record_position > 0")


def progress_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date state of the progress log, newest date first."""
    return progress.progress_inspection(Tables(spark, tables_dir).progress_log)


PROGRESS_INSPECTION_SQL = f"""
SELECT c.site_id, c.data_date, c.rows, c.zero_rows, c.true_rows, c.false_rows,
       CAST(l.is_date_completed AS INTEGER) AS latest_completed,
       l.record_position AS latest_position, l.updated_at AS latest_updated_at
FROM (SELECT site_id, data_date, count(*) AS rows,
             count(*) FILTER (WHERE record_position = 0) AS zero_rows,
             count(*) FILTER (WHERE is_date_completed) AS true_rows,
             count(*) FILTER (WHERE NOT is_date_completed) AS false_rows
      FROM progress_log GROUP BY site_id, data_date) c
JOIN ({first_ranked_sql("progress_log")}) l
  ON l.site_id = c.site_id AND l.data_date IS NOT DISTINCT FROM c.data_date
ORDER BY c.site_id, c.data_date DESC NULLS LAST"""


def prune_progress_history(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Old progress rows cut to each date's latest old update."""
    _, now = resolve(spark, tables_dir, None, now)
    return progress.prune_progress_history(Tables(spark, tables_dir).progress_log,
                                           cleanup_threshold(now))


PRUNE_PROGRESS_HISTORY_SQL = f"""
SELECT {PROGRESS_COLS} FROM progress_log p
WHERE NOT coalesce(p.updated_at < {THRESHOLD_SQL}, false)
   OR (p.data_date IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM progress_log q
         WHERE q.site_id = p.site_id AND q.data_date = p.data_date
           AND q.updated_at < {THRESHOLD_SQL} AND q.updated_at > p.updated_at))"""


def last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the most recently updated row with a positive position."""
    return progress.last_position(Tables(spark, tables_dir).progress_log)


LAST_POSITION_SQL = """
SELECT site_id, data_date, record_position FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY updated_at DESC,
         record_position DESC, data_date DESC NULLS LAST) AS rn
  FROM progress_log WHERE record_position > 0 AND updated_at IS NOT NULL) WHERE rn = 1"""


def next_incomplete_date(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per site, the resume point: the latest date flagged incomplete."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    return progress.next_incomplete_date(t.sites, t.progress_log, as_of)


NEXT_INCOMPLETE_DATE_SQL = f"""
WITH inc AS (SELECT site_id, data_date, coalesce(record_position, 0) AS p FROM progress_log
             WHERE is_date_completed = false AND data_date IS NOT NULL),
top AS (SELECT site_id, max(data_date) AS d FROM inc GROUP BY site_id),
pos AS (SELECT i.site_id, i.data_date, max(i.p) AS p FROM inc i
        JOIN top t ON t.site_id = i.site_id AND t.d = i.data_date GROUP BY i.site_id, i.data_date)
SELECT s.site_id, coalesce(pos.data_date, {AS_OF_SQL}) AS data_date,
       coalesce(pos.p, 0) AS record_position
FROM sites s LEFT JOIN pos ON pos.site_id = s.site_id"""


def recent_progress(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most recently updated progress rows."""
    return progress.recent_progress(Tables(spark, tables_dir).progress_log, n)


RECENT_PROGRESS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, record_position DESC NULLS LAST,
       site_id, data_date, is_date_completed) AS INTEGER) AS rank, {PROGRESS_COLS}
FROM progress_log
ORDER BY updated_at DESC NULLS LAST, record_position DESC NULLS LAST, site_id, data_date,
         is_date_completed
LIMIT 50"""


def marker_refetch_dates(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Dates the next cleanup makes pending again (only old zero markers)."""
    _, now = resolve(spark, tables_dir, None, now)
    return progress.marker_refetch_dates(Tables(spark, tables_dir).progress_log,
                                         cleanup_threshold(now))


MARKER_REFETCH_DATES_SQL = f"""
SELECT site_id, data_date, count(*) FILTER (WHERE is_date_completed) AS marker_count
FROM progress_log WHERE data_date IS NOT NULL
GROUP BY site_id, data_date
HAVING count(*) FILTER (WHERE is_date_completed) > 0
   AND count(*) FILTER (WHERE is_date_completed) = count(*) FILTER (
       WHERE is_date_completed AND record_position = 0 AND updated_at < {THRESHOLD_SQL})"""

# Audits -------------------------------------------------------------------------


def row_counts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per site and date, and in total, of the three stored tables."""
    t = Tables(spark, tables_dir)
    parts = [audit.row_counts_by_date(getattr(t, name), name)
             for name in ("search_facts", "legacy_facts", "progress_log")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ROW_COUNTS_BY_DATE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, site_id, data_date, false AS is_total, count(*) AS rows
FROM {name} GROUP BY site_id, data_date
UNION ALL SELECT '{name}', NULL, NULL, true, count(*) FROM {name}"""
    for name in ("search_facts", "legacy_facts", "progress_log"))


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: rows, distinct query-url keys and the surplus."""
    return audit.duplicate_key_audit(Tables(spark, tables_dir).search_facts)


DUPLICATE_KEY_AUDIT_SQL = """
SELECT site_id, data_date, count(*) AS total_rows,
       count(DISTINCT query || '|' || url) AS distinct_keys,
       count(*) - count(DISTINCT query || '|' || url) AS duplicates
FROM search_facts GROUP BY site_id, data_date"""


def approx_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate audit with an approximate distinct count."""
    return audit.approx_duplicate_audit(Tables(spark, tables_dir).search_facts)


def exact_duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date, fact rows that are exact copies of another row."""
    return audit.exact_duplicate_facts(Tables(spark, tables_dir).search_facts)


EXACT_DUPLICATE_FACTS_SQL = f"""
SELECT site_id, data_date, count(*) AS rows, count(DISTINCT ({FACT_COLS})) AS distinct_rows,
       count(*) - count(DISTINCT ({FACT_COLS})) AS surplus
FROM search_facts GROUP BY site_id, data_date"""

_STORED_SQL = """(SELECT site_id, data_date, count(*) AS n FROM search_facts
                  GROUP BY site_id, data_date)"""

_RECONCILE_SQL = f"""
SELECT r.site_id, r.data_date, coalesce(l.record_position, 0) AS fetched,
       coalesce(st.n, 0) AS stored
FROM ({AUDIT_DATES_SQL}) r
LEFT JOIN ({first_ranked_sql("progress_log")}) l
  ON l.site_id = r.site_id AND l.data_date = r.data_date
LEFT JOIN {_STORED_SQL} st ON st.site_id = r.site_id AND st.data_date = r.data_date"""

RECONCILE_COUNTS_SQL = f"""
SELECT site_id, data_date, fetched, stored,
       CASE WHEN fetched > 0 AND stored > 0 THEN fetched - stored END AS difference,
       CASE WHEN fetched > 0 AND stored > 0 THEN 100.0 * (fetched - stored) / fetched END AS percent,
       CASE WHEN fetched > 0 AND stored > 0 AND fetched - stored > 0 THEN 'merged'
            WHEN fetched > 0 AND stored > 0 THEN 'ok'
            WHEN stored > 0 THEN 'stored without progress' ELSE 'no data' END AS verdict
FROM ({_RECONCILE_SQL})"""


def reconcile_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per audited date: rows fetched according to the log against rows stored."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    return audit.reconcile_counts(audit_dates(spark, tables_dir, as_of), t.search_facts,
                                  t.progress_log)


def date_detail_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Reconciliation and duplicate audit of every audited date."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    return audit.date_detail_audit(audit_dates(spark, tables_dir, as_of), t.search_facts,
                                   t.progress_log)


DATE_DETAIL_AUDIT_SQL = f"""
SELECT r.*, r.stored AS total_rows, coalesce(d.k, 0) AS distinct_keys,
       r.stored - coalesce(d.k, 0) AS duplicates
FROM ({RECONCILE_COUNTS_SQL}) r
LEFT JOIN (SELECT site_id, data_date, count(DISTINCT query || '|' || url) AS k
           FROM search_facts GROUP BY site_id, data_date) d
  ON d.site_id = r.site_id AND d.data_date = r.data_date"""


def date_coverage_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored rows, latest status and OK/NG of every audited date."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    return audit.date_coverage_report(audit_dates(spark, tables_dir, as_of), t.search_facts,
                                      t.progress_log)


DATE_COVERAGE_REPORT_SQL = f"""
SELECT r.site_id, r.data_date, coalesce(st.n, 0) AS row_count,
       l.record_position AS latest_position, l.is_date_completed AS latest_completed,
       l.updated_at AS latest_updated_at,
       CASE WHEN coalesce(st.n, 0) > 0 THEN 'OK' ELSE 'NG' END AS status
FROM ({AUDIT_DATES_SQL}) r
LEFT JOIN ({first_ranked_sql("progress_log")}) l
  ON l.site_id = r.site_id AND l.data_date = r.data_date
LEFT JOIN {_STORED_SQL} st ON st.site_id = r.site_id AND st.data_date = r.data_date"""


def compare_progress_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates eligible for compaction in the log against the compacted rows."""
    log = Tables(spark, tables_dir).progress_log
    return audit.compare_progress_counts(log, progress.compact_progress(log))


COMPARE_PROGRESS_COUNTS_SQL = f"""
SELECT e.n AS eligible_dates, c.n AS new_rows, e.n = c.n AS matches
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT site_id, data_date FROM progress_log
      WHERE data_date IS NOT NULL AND record_position > 0)) e,
     (SELECT count(*) AS n FROM ({COMPACT_PROGRESS_SQL})) c"""


def migration_parity_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per date in the old and the new fact table."""
    t = Tables(spark, tables_dir)
    return audit.migration_parity_by_date(t.legacy_facts, t.search_facts)


MIGRATION_PARITY_BY_DATE_SQL = """
SELECT site_id, data_date, old_rows, new_rows,
       CASE WHEN old_rows = new_rows THEN 'equal' WHEN new_rows = 0 THEN 'missing in new'
            WHEN old_rows = 0 THEN 'only in new' ELSE 'differs' END AS status
FROM (SELECT site_id, data_date, count(*) FILTER (WHERE o) AS old_rows,
             count(*) FILTER (WHERE NOT o) AS new_rows
      FROM (SELECT site_id, data_date, true AS o FROM legacy_facts WHERE data_date IS NOT NULL
            UNION ALL
            SELECT site_id, data_date, false FROM search_facts WHERE data_date IS NOT NULL)
      GROUP BY site_id, data_date)"""


def fact_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per site, the latest stored date and load time and its lag."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    return audit.fact_freshness(t.sites, t.search_facts, as_of)


FACT_FRESHNESS_SQL = f"""
SELECT s.site_id, f.last_date, f.last_insert,
       CAST({AS_OF_SQL} - f.last_date AS INTEGER) AS lag,
       coalesce({AS_OF_SQL} - f.last_date > s.lag_days, false) AS late
FROM sites s LEFT JOIN (SELECT site_id, max(data_date) AS last_date,
                               max(insert_time_japan) AS last_insert
                        FROM search_facts GROUP BY site_id) f ON f.site_id = s.site_id"""


def stale_dates_report(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Recent dates of each active site that are still not completed."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    window = dates.trailing_date_window(t.sites, as_of, days)
    return audit.stale_dates_report(window, t.progress_log, as_of)


STALE_DATES_REPORT_SQL = f"""
WITH w AS (
  SELECT s.site_id, CAST(d.d AS DATE) AS data_date
  FROM sites s, LATERAL (SELECT unnest(generate_series(
      CAST({AS_OF_SQL} - s.lag_days - 30 + 1 AS TIMESTAMP),
      CAST({AS_OF_SQL} - s.lag_days AS TIMESTAMP), INTERVAL 1 DAY)) AS d) d
  WHERE s.is_active)
SELECT w.site_id, w.data_date, CAST({AS_OF_SQL} - w.data_date AS INTEGER) AS age_days,
       l.record_position AS latest_position, l.updated_at AS latest_updated_at
FROM w LEFT JOIN ({first_ranked_sql("progress_log")}) l
  ON l.site_id = w.site_id AND l.data_date = w.data_date
WHERE NOT EXISTS (SELECT 1 FROM progress_log p WHERE p.site_id = w.site_id
                  AND p.data_date = w.data_date AND p.is_date_completed)"""


def site_window_coverage(spark: SparkSession, tables_dir: str, as_of=None,
                         days: int = 30) -> DataFrame:
    """Per active site, its last ``days`` window dates by state: completed,
    ready to ingest, partially landed, not landed."""
    t = Tables(spark, tables_dir)
    as_of, _ = resolve(spark, tables_dir, as_of)
    window = dates.trailing_date_window(t.sites, as_of, days)
    landed = t.landed_pages
    scan = paging.landed_page_scan(landed, window)
    return audit.site_window_coverage(window, t.progress_log, landed.select("site_id", "data_date"),
                                      scan)


SITE_WINDOW_COVERAGE_SQL = f"""
WITH w AS ({window_sql(AS_OF_SQL, "30")}),
done AS (SELECT DISTINCT site_id, data_date FROM progress_log WHERE is_date_completed),
landed AS (SELECT DISTINCT site_id, data_date FROM landed_pages),
rd AS (SELECT site_id, data_date, bool_or(complete) AS complete FROM ({SCAN_SQL})
       GROUP BY site_id, data_date),
t AS (SELECT w.site_id, done.site_id IS NOT NULL AS is_done,
             landed.site_id IS NOT NULL AS is_landed, coalesce(rd.complete, false) AS is_complete
      FROM w
      LEFT JOIN done ON done.site_id = w.site_id AND done.data_date = w.data_date
      LEFT JOIN landed ON landed.site_id = w.site_id AND landed.data_date = w.data_date
      LEFT JOIN rd ON rd.site_id = w.site_id AND rd.data_date = w.data_date)
SELECT site_id, count(*) AS dates, count(*) FILTER (WHERE is_done) AS completed,
       count(*) FILTER (WHERE NOT is_done AND is_landed AND is_complete) AS ready,
       count(*) FILTER (WHERE NOT is_done AND is_landed AND NOT is_complete) AS partial,
       count(*) FILTER (WHERE NOT is_done AND NOT is_landed) AS not_landed
FROM t GROUP BY site_id"""


def landed_progress_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed in each date's page sequence against the logged position."""
    t = Tables(spark, tables_dir)
    landed = t.landed_pages
    scan = paging.landed_page_scan(landed)
    return audit.landed_progress_reconcile(scan, landed, t.progress_log)


LANDED_PROGRESS_RECONCILE_SQL = f"""
WITH d AS (SELECT DISTINCT site_id, data_date FROM landed_pages),
sc AS (SELECT site_id, data_date, sum(row_count) AS rows, bool_or(complete) AS complete, arg_max(row_count, start_row) = 0 AS ended_empty
       FROM ({SCAN_SQL}) GROUP BY site_id, data_date),
b AS (SELECT d.site_id, d.data_date, sc.ended_empty, coalesce(sc.rows, 0) AS landed_rows,
             coalesce(sc.complete, false) AS scan_complete,
             l.record_position AS logged_position, l.is_date_completed AS logged_completed
      FROM d LEFT JOIN sc ON sc.site_id = d.site_id AND sc.data_date = d.data_date
      LEFT JOIN ({first_ranked_sql("progress_log")}) l
        ON l.site_id = d.site_id AND l.data_date = d.data_date)
SELECT site_id, data_date, landed_rows, scan_complete, logged_position, logged_completed,
       coalesce(logged_position = landed_rows AND logged_completed = scan_complete, false)
       OR coalesce(logged_position = 0 AND logged_completed AND scan_complete
                   AND ended_empty, false) AS agrees
FROM b"""


def late_arrivals_after_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that arrived after their date was marked completed."""
    t = Tables(spark, tables_dir)
    return audit.late_arrivals_after_completion(t.landed_pages, t.progress_log)


LATE_ARRIVALS_AFTER_COMPLETION_SQL = """
WITH done AS (SELECT site_id, data_date, min(updated_at) AS completed_at FROM progress_log
              WHERE is_date_completed AND updated_at IS NOT NULL GROUP BY site_id, data_date),
l AS (SELECT DISTINCT fetch_id, site_id, data_date, start_row, fetched_at,
             epoch_us(fetched_at) AS f_us FROM landed_pages)
SELECT l.fetch_id, l.site_id, l.data_date, l.start_row, l.fetched_at, done.completed_at,
       CAST(floor((l.f_us - epoch_us(timezone('Asia/Tokyo', done.completed_at))) / 1000000)
            AS BIGINT) AS lateness_seconds
FROM l JOIN done ON done.site_id = l.site_id AND done.data_date = l.data_date
WHERE l.f_us > epoch_us(timezone('Asia/Tokyo', done.completed_at))"""


def expected_sql() -> dict[str, str]:
    """DuckDB queries stating what the jobs in this module return, by job name."""
    return {
        "latest_landed_pages": LATEST_LANDED_PAGES_SQL,
        "decode_landed_pages": DECODE_LANDED_PAGES_SQL,
        "quarantine_malformed_rows": QUARANTINE_MALFORMED_ROWS_SQL,
        "normalize_page_urls": NORMALIZE_PAGE_URLS_SQL,
        "landed_page_scan": LANDED_PAGE_SCAN_SQL,
        "page_checkpoints": PAGE_CHECKPOINTS_SQL,
        "budgeted_pages": BUDGETED_PAGES_SQL,
        "page_gap_report": PAGE_GAP_REPORT_SQL,
        "daily_search_aggregate": DAILY_SEARCH_AGGREGATE_SQL,
        "per_page_search_aggregate": PER_PAGE_SEARCH_AGGREGATE_SQL,
        "shape_fact_rows": SHAPE_FACT_ROWS_SQL,
        "normalization_merge_report": NORMALIZATION_MERGE_REPORT_SQL,
        "query_url_rollup": QUERY_URL_ROLLUP_SQL,
        "site_daily_totals": SITE_DAILY_TOTALS_SQL,
        "trailing_date_window": TRAILING_DATE_WINDOW_SQL,
        "explicit_date_range": EXPLICIT_DATE_RANGE_SQL,
        "pending_dates": PENDING_DATES_SQL,
        "completed_dates": COMPLETED_DATES_SQL,
        "completion_flags": COMPLETION_FLAGS_SQL,
        "latest_status": LATEST_STATUS_SQL,
        "compact_progress": COMPACT_PROGRESS_SQL,
        "progress_inspection": PROGRESS_INSPECTION_SQL,
        "prune_progress_history": PRUNE_PROGRESS_HISTORY_SQL,
        "last_position": LAST_POSITION_SQL,
        "next_incomplete_date": NEXT_INCOMPLETE_DATE_SQL,
        "recent_progress": RECENT_PROGRESS_SQL,
        "marker_refetch_dates": MARKER_REFETCH_DATES_SQL,
        "row_counts_by_date": ROW_COUNTS_BY_DATE_SQL,
        "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
        "exact_duplicate_facts": EXACT_DUPLICATE_FACTS_SQL,
        "reconcile_counts": RECONCILE_COUNTS_SQL,
        "date_detail_audit": DATE_DETAIL_AUDIT_SQL,
        "date_coverage_report": DATE_COVERAGE_REPORT_SQL,
        "compare_progress_counts": COMPARE_PROGRESS_COUNTS_SQL,
        "migration_parity_by_date": MIGRATION_PARITY_BY_DATE_SQL,
        "fact_freshness": FACT_FRESHNESS_SQL,
        "stale_dates_report": STALE_DATES_REPORT_SQL,
        "landed_progress_reconcile": LANDED_PROGRESS_RECONCILE_SQL,
        "site_window_coverage": SITE_WINDOW_COVERAGE_SQL,
        "late_arrivals_after_completion": LATE_ARRIVALS_AFTER_COMPLETION_SQL,
    }
