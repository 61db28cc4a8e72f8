"""Table maintenance jobs: progress-log cleanups and rebuilds, fact-table
writes and migration, and the backup-and-swap of a live table.

Each job works on copies in a fresh ``Workspace`` and returns the table it
changed, read back.  Library calls take catalog table names, so the same
functions run against production tables.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from searchlake.functions.clock import cleanup_threshold
from searchlake.operators import aggregate, migration, paging, progress
from searchlake.operators.audit import compare_progress_counts as count_parity
from searchlake.plans.params import NOW_SQL, resolve
from searchlake.plans.expected_sql import SCAN_SQL, cleaned_progress_sql, first_ranked_sql
from searchlake.sources import sinks
from searchlake.sources.landed import decode_landed_pages
from searchlake.sources.tables import Tables, read_table
from searchlake.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Progress-log rewrites ----------------------------------------------------------


def rewrite_progress(spark: SparkSession, table: str, rows_of) -> DataFrame:
    """Rewrite progress table ``table`` with ``rows_of(current rows)``."""
    sinks.replace_table(spark, table, rows_of(sinks.read_progress(spark, table)))
    return sinks.read_progress(spark, table)


def _progress_job(spark, tables_dir, job, rows_of) -> DataFrame:
    ws = Workspace(spark, job)
    table = ws.copy_from(tables_dir, "progress_log")
    return rewrite_progress(spark, table, rows_of)


def progress_cleanup(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The start-of-run cleanup, rewriting the progress log."""
    _, now = resolve(spark, tables_dir, None, now)
    return _progress_job(spark, tables_dir, "progress_cleanup",
                         lambda p: progress.progress_cleanup(p, now))


def purge_position_markers(spark: SparkSession, tables_dir: str, threshold=None) -> DataFrame:
    """Delete old zero-position rows from the progress log."""
    if threshold is None:
        threshold = cleanup_threshold(resolve(spark, tables_dir)[1])
    return _progress_job(spark, tables_dir, "purge_markers",
                         lambda p: progress.purge_position_markers(p, threshold))


def progress_value_cleanup(spark: SparkSession, tables_dir: str, threshold=None) -> DataFrame:
    """Delete old dated progress rows at positions 0 or 25000."""
    if threshold is None:
        threshold = cleanup_threshold(resolve(spark, tables_dir)[1])
    return _progress_job(spark, tables_dir, "value_cleanup",
                         lambda p: progress.purge_position_values(p, threshold))


def upsert_progress(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Replace or insert one row per date of the compacted log from the final
    checkpoint of every landed date, rewriting through staging."""
    _, now = resolve(spark, tables_dir, None, now)
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "upsert_progress")
    table = ws.save(progress.compact_progress(t.progress_log), "progress")
    updates = progress.final_checkpoints(
        paging.page_checkpoints(paging.landed_page_scan(t.landed_pages)), now)
    return rewrite_progress(spark, table, lambda cur: progress.upsert_progress(cur, updates))


# Fact-table writes ------------------------------------------------------------


def write_fact_partitions(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Store the day's aggregated facts into a copy of the fact table,
    replacing exactly the dates written."""
    _, now = resolve(spark, tables_dir, None, now)
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "write_facts")
    table = ws.table("search_facts")
    sinks.create_fact_table(spark, table, t.search_facts)
    rows = ws.save(aggregate.shape_fact_rows(
        aggregate.daily_search_aggregate(decode_landed_pages(t.landed_pages)), now), "new_facts")
    sinks.write_fact_partitions(spark, spark.table(rows), table)
    return sinks.read_facts(spark, table)


def append_progress_checkpoints(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Append the checkpoints of every landed page sequence to a copy of the log."""
    _, now = resolve(spark, tables_dir, None, now)
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "append_checkpoints")
    table = ws.copy_from(tables_dir, "progress_log")
    checkpoints = paging.page_checkpoints(paging.landed_page_scan(t.landed_pages))
    sinks.append_progress(spark, checkpoints, table, now)
    return sinks.read_progress(spark, table)


# Fact-table migration ---------------------------------------------------------


def relayout(spark: SparkSession, legacy: DataFrame, target: str) -> bool:
    """Copy the dated rows of the old fact table into ``target``, partitioned
    by date (then site) and sorted by url, query; skipped when ``target``
    exists.  Returns whether rows were written."""
    if sinks.table_exists(spark, target):
        log.info("relayout skipped: %s exists", target)
        return False
    sinks.create_fact_table(spark, target, migration.relayout_rows(legacy))
    return True


def backfill(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Append source rows dated after the target's latest date; returns them."""
    mark = migration.high_water_mark(sinks.read_facts(spark, target))
    rows = migration.rows_after(source, mark)
    sinks.append_facts(rows, target)
    return rows


def relayout_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the old fact table into a new partitioned, clustered table."""
    ws = Workspace(spark, "relayout")
    target = ws.table("search_facts")
    relayout(spark, read_table(spark, tables_dir, "legacy_facts"), target)
    return sinks.read_facts(spark, target)


def backfill_new_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append old-table rows newer than a copy of the fact table holds;
    returns the rows appended."""
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "backfill")
    target = ws.table("search_facts")
    sinks.create_fact_table(spark, target, t.search_facts)
    return backfill(spark, t.legacy_facts, target)


def fact_table_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relayout (skipped, as the target exists) then backfill; returns the target."""
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "fact_migration")
    target = ws.table("search_facts")
    sinks.create_fact_table(spark, target, t.search_facts)
    relayout(spark, t.legacy_facts, target)
    backfill(spark, t.legacy_facts, target)
    return sinks.read_facts(spark, target)


# Progress-log rebuild and swap --------------------------------------------------


def rebuild_progress(spark: SparkSession, live: str, staging: str, when=None) -> str:
    """Compact ``live`` into ``staging``, check the count against the live
    log's eligible dates (stop on mismatch), then back up and promote.
    Returns the backup's name."""
    sinks.create_progress_table(spark, staging,
                                progress.compact_progress(sinks.read_progress(spark, live)))
    parity = count_parity(sinks.read_progress(spark, live), spark.table(staging)).first()
    log.info("eligible dates %d, compacted rows %d", parity["eligible_dates"], parity["new_rows"])
    if not parity["matches"]:
        raise RuntimeError(f"compacted rows {parity['new_rows']} differ from "
                           f"eligible dates {parity['eligible_dates']}; {live} left unchanged")
    return sinks.swap_tables(spark, live, staging, parity["new_rows"], when)


def progress_log_rebuild(spark: SparkSession, tables_dir: str, when=None) -> DataFrame:
    """Compact a copy of the progress log, verify, back up and swap."""
    ws = Workspace(spark, "progress_rebuild")
    live = ws.copy_from(tables_dir, "progress_log")
    rebuild_progress(spark, live, ws.table("progress_log_staged"), when or dt.datetime.now(dt.timezone.utc))
    return sinks.read_progress(spark, live)


def finalize_table_swap(spark: SparkSession, tables_dir: str, when=None) -> DataFrame:
    """Back up a copy of the live log and promote a staged compacted log."""
    ws = Workspace(spark, "table_swap")
    live = ws.copy_from(tables_dir, "progress_log")
    staged = ws.table("progress_log_staged")
    sinks.create_progress_table(spark, staged,
                                progress.compact_progress(read_table(spark, tables_dir, "progress_log")))
    dates = (sinks.read_progress(spark, live).where("data_date is not null and record_position > 0")
             .select("site_id", "data_date").distinct().count())
    sinks.swap_tables(spark, live, staged, dates, when)
    return sinks.read_progress(spark, live)


def migrate_progress(spark: SparkSession, old: str, new: str) -> tuple[int, int]:
    """Create ``new`` as the compacted ``old`` log the first time; a later
    run leaves it unchanged.  Returns (old rows, new rows)."""
    if not sinks.table_exists(spark, new):
        sinks.create_progress_table(spark, new,
                                    progress.compact_progress(sinks.read_progress(spark, old)))
    counts = (spark.table(old).count(), spark.table(new).count())
    log.info("progress log migration: %d old rows, %d new rows", *counts)
    return counts


def progress_log_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the progress-log migration twice on a copy; returns the new table."""
    ws = Workspace(spark, "progress_migration")
    old = ws.copy_from(tables_dir, "progress_log")
    new = ws.table("progress_log_v2")
    migrate_progress(spark, old, new)
    migrate_progress(spark, old, new)
    return sinks.read_progress(spark, new)


_THRESHOLD = f"({NOW_SQL} - INTERVAL 90 MINUTE)"
_FACT_COLS = "site_id, data_date, url, query, impressions, clicks, avg_position, insert_time_japan"
_PROGRESS_COLS = "site_id, data_date, record_position, is_date_completed, updated_at"

PROGRESS_CLEANUP_SQL = f"SELECT {_PROGRESS_COLS} FROM ({cleaned_progress_sql(_THRESHOLD)})"

PURGE_POSITION_MARKERS_SQL = f"""
SELECT {_PROGRESS_COLS} FROM progress_log
WHERE NOT coalesce(updated_at < {_THRESHOLD} AND record_position = 0, false)"""

PROGRESS_VALUE_CLEANUP_SQL = f"""
SELECT {_PROGRESS_COLS} FROM progress_log
WHERE NOT coalesce(updated_at < {_THRESHOLD} AND record_position IN (0, 25000)
                   AND data_date BETWEEN DATE '1900-01-01' AND DATE '9999-12-31', false)"""

_COMPACT_SQL = first_ranked_sql(
    "SELECT * FROM progress_log WHERE data_date IS NOT NULL AND record_position > 0")

_FINAL_CHECKPOINTS_SQL = f"""
SELECT site_id, data_date,
       CASE WHEN row_count = 0 THEN 0 ELSE start_row + row_count END AS record_position,
       row_count = 0 OR row_count < row_limit AS is_date_completed, {NOW_SQL} AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, data_date ORDER BY start_row DESC) AS rn
      FROM ({SCAN_SQL})) WHERE rn = 1"""

UPSERT_PROGRESS_SQL = f"""
SELECT {_PROGRESS_COLS} FROM ({_COMPACT_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_FINAL_CHECKPOINTS_SQL}) u
                  WHERE u.site_id = c.site_id AND u.data_date = c.data_date)
UNION ALL SELECT {_PROGRESS_COLS} FROM ({_FINAL_CHECKPOINTS_SQL})"""

APPEND_PROGRESS_CHECKPOINTS_SQL = f"""
SELECT {_PROGRESS_COLS} FROM progress_log
UNION ALL
SELECT site_id, data_date,
       CASE WHEN row_count = 0 THEN 0 ELSE start_row + row_count END,
       row_count = 0 OR row_count < row_limit, {NOW_SQL}
FROM ({SCAN_SQL})"""

RELAYOUT_FACTS_SQL = f"SELECT {_FACT_COLS} FROM legacy_facts WHERE data_date IS NOT NULL"

BACKFILL_NEW_DATES_SQL = f"""
SELECT {_FACT_COLS} FROM legacy_facts
WHERE data_date > (SELECT coalesce(max(data_date), DATE '1900-01-01') FROM search_facts)"""

FACT_TABLE_MIGRATION_SQL = f"""
SELECT {_FACT_COLS} FROM search_facts UNION ALL {BACKFILL_NEW_DATES_SQL}"""


def _write_facts_sql() -> str:
    from searchlake.plans.reports import SHAPE_FACT_ROWS_SQL
    return f"""
WITH new AS ({SHAPE_FACT_ROWS_SQL})
SELECT {_FACT_COLS} FROM search_facts f
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.site_id = f.site_id
                  AND new.data_date IS NOT DISTINCT FROM f.data_date)
UNION ALL SELECT {_FACT_COLS} FROM new"""


WRITE_FACT_PARTITIONS_SQL = _write_facts_sql()


def expected_sql() -> dict[str, str]:
    return {
        "progress_cleanup": PROGRESS_CLEANUP_SQL,
        "purge_position_markers": PURGE_POSITION_MARKERS_SQL,
        "progress_value_cleanup": PROGRESS_VALUE_CLEANUP_SQL,
        "upsert_progress": UPSERT_PROGRESS_SQL,
        "write_fact_partitions": WRITE_FACT_PARTITIONS_SQL,
        "append_progress_checkpoints": APPEND_PROGRESS_CHECKPOINTS_SQL,
        "relayout_facts": RELAYOUT_FACTS_SQL,
        "backfill_new_dates": BACKFILL_NEW_DATES_SQL,
        "fact_table_migration": FACT_TABLE_MIGRATION_SQL,
        "progress_log_rebuild": _COMPACT_SQL,
        "finalize_table_swap": _COMPACT_SQL,
        "progress_log_migration": _COMPACT_SQL,
    }
