"""The incremental ingest: daily runs, the first load, and one-page loads.

A run, for every active site:

1. cleans the progress log (old zero-position rows purged, old history
   pruned), by a mark that readers follow;
2. takes the site's fetch window, drops dates the log shows completed, and
   scans each remaining date's landed pages in read order;
3. applies the site's page budget, newest date first;
4. stages the kept pages and the run's aggregated facts in the run
   workspace, so every later step reads one fixed snapshot;
5. stores the facts: a date whose pages were all read replaces the
   site's stored rows of it, a date cut short is written only where
   nothing is stored yet, so a partial refetch never overwrites a fuller one;
6. only then appends one checkpoint per kept page to the progress log;
7. returns the facts, the checkpoints and the run summary.

Facts are committed before checkpoints.  A stop between the two leaves the
dates pending, and the rerun replaces their facts with identical rows,
so the end state equals one clean run.  Any failing task fails the run.
"""

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.clock import TOKYO, ntz_literal, to_date
from searchlake.functions.ranking import KEYS
from searchlake.operators import aggregate, audit, dates, paging, progress
from searchlake.plans.params import AS_OF_SQL, NOW_SQL, resolve
from searchlake.plans.expected_sql import (NORMALIZED_SQL, cleaned_progress_sql, ingest_facts_sql,
                                            kept_pages_sql,
                                            window_sql)
from searchlake.sources import sinks
from searchlake.sources.landed import PAGE_KEYS, current_landings, decode_records
from searchlake.sources.paged import Fetch, date_requests, land_pages
from searchlake.sources.progress_log import add_to_log, create_growing_log, is_growing_log, keep_log_small
from searchlake.sources.tables import Tables
from searchlake.sources.workspace import Workspace


@dataclass
class IngestResult:
    facts: DataFrame
    checkpoints: DataFrame
    summary: DataFrame
    pages: DataFrame
    skipped: DataFrame


@dataclass
class IngestPlan:
    pages: str        # staged table of the kept pages
    skipped: str      # staged table of the skipped (already completed) dates
    facts: str        # staged table of the run's fact rows


def clean_progress(spark: SparkSession, progress_table: str, now) -> None:
    """Start-of-run cleanup of the progress log: a mark in a growing log. Any other
    table is rewritten through staging."""
    if is_growing_log(spark, progress_table):
        keep_log_small(spark, progress_table)
        add_to_log(spark, progress_table, cleaned_at=now)
    else:
        cleaned = progress.progress_cleanup(sinks.read_progress(spark, progress_table), now)
        sinks.replace_table(spark, progress_table, cleaned)


def facts_of_pages(landed: DataFrame, pages: DataFrame, now) -> DataFrame:
    """The fact rows of the landed ``pages`` (``fetch_id`` and the page's keys),
    stamped with ``now``. Copies of one landing count once."""
    bodies = (current_landings(landed).join(pages.select(*PAGE_KEYS, "fetch_id"), [*PAGE_KEYS, "fetch_id"], "left_semi")
              .select(*PAGE_KEYS, "body"))
    return aggregate.shape_fact_rows(aggregate.daily_search_aggregate(decode_records(bodies)), now)


def plan_run(spark: SparkSession, ws: Workspace, sites: DataFrame, landed: DataFrame,
             progress_log: DataFrame, as_of, now, days: int | None = None,
             run: str = "run") -> IngestPlan:
    """Decide and stage what a run reads and stores (steps 2 to 4)."""
    candidates = dates.trailing_date_window(sites, as_of, days)
    pending = progress.pending_dates(candidates, progress_log)
    skipped = candidates.join(pending, KEYS, "left_anti")
    first, last = candidates.agg(F.min("data_date"), F.max("data_date")).first()
    # Literal bounds reach the scan, so a run reads the landings of its window only.
    landed = landed.where(F.col("data_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    scan = paging.landed_page_scan(landed, pending)
    kept = paging.budgeted_pages(scan, sites)
    pages = ws.save(kept, f"{run}_pages")
    skipped_t = ws.save(skipped, f"{run}_skipped")

    facts_t = ws.save(facts_of_pages(landed, spark.table(pages), now), f"{run}_facts")
    return IngestPlan(pages=pages, skipped=skipped_t, facts=facts_t)


def date_completion(pages: DataFrame) -> DataFrame:
    """Per (site_id, data_date) of the kept pages: whether its read ended on
    a short or empty page, i.e. all its pages were read in this run."""
    return pages.groupBy(*KEYS).agg(F.max(F.col("row_count") < F.col("row_limit")).alias("read_all"))


def store_facts(spark: SparkSession, ws: Workspace, plan: IngestPlan, fact_table: str,
                run: str = "run") -> None:
    """Step 5: write the staged facts into the fact table's partitions.

    Which of the run's dates already hold rows is staged first, because a
    table cannot be read while its partitions are being overwritten.
    """
    facts = spark.table(plan.facts)
    done = date_completion(spark.table(plan.pages))
    first, last = done.agg(F.min("data_date"), F.max("data_date")).first()
    stored = (sinks.read_facts(spark, fact_table).select(*KEYS)
              .where(F.col("data_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
              .join(done.select(*KEYS), KEYS, "left_semi").distinct())
    stored = spark.table(ws.save(stored, f"{run}_stored_dates"))
    writable = (done.join(stored.withColumn("_stored", F.lit(True)), KEYS, "left")
                .where(F.col("read_all") | F.col("_stored").isNull())
                .select(*KEYS))
    sinks.write_fact_partitions(spark, facts.join(writable, KEYS, "left_semi"), fact_table,
                                replaced=done.where("read_all"))


def store_checkpoints(spark: SparkSession, plan: IngestPlan, progress_table: str, now) -> None:
    """Step 6: one progress row per kept page, appended in one write."""
    checkpoints = paging.page_checkpoints(spark.table(plan.pages))
    sinks.append_progress(spark, checkpoints, progress_table, now)


def result_of(spark: SparkSession, plan: IngestPlan) -> IngestResult:
    pages = spark.table(plan.pages)
    checkpoints = paging.page_checkpoints(pages)
    summary = audit.run_summary(checkpoints, spark.table(plan.skipped))
    return IngestResult(facts=spark.table(plan.facts), checkpoints=checkpoints,
                        summary=summary, pages=pages, skipped=spark.table(plan.skipped))


def run_ingest(spark: SparkSession, ws: Workspace, sites: DataFrame, landed: DataFrame,
               fact_table: str, progress_table: str, as_of, now,
               days: int | None = None, run: str = "run") -> IngestResult:
    """One complete ingest run (``days`` overrides every site's window)."""
    clean_progress(spark, progress_table, now)
    plan = plan_run(spark, ws, sites, landed, sinks.read_progress(spark, progress_table),
                    as_of, now, days, run)
    store_facts(spark, ws, plan, fact_table, run)
    store_checkpoints(spark, plan, progress_table, now)
    return result_of(spark, plan)


def fetch_and_ingest(spark: SparkSession, ws: Workspace, sites: DataFrame, fetch: Fetch, landed_table: str,
                     fact_table: str, progress_table: str, as_of, now, days: int | None = None,
                     wait: float = 1.0) -> IngestResult:
    """A complete run that starts at the source: the pending dates of each site's window
    are read with ``fetch`` (see ``sources.paged``) and landed in ``landed_table``, then
    ingested from there. If the run stops later, the next one finds the pages landed, but
    reads dates that are still pending anew."""
    clean_progress(spark, progress_table, now)
    pending = progress.pending_dates(dates.trailing_date_window(sites, as_of, days), sinks.read_progress(spark, progress_table))
    land_pages(spark, date_requests(pending, sites), fetch, landed_table, wait)
    return run_ingest(spark, ws, sites, spark.table(landed_table), fact_table, progress_table, as_of, now, days)


def prepare_workspace(spark: SparkSession, tables_dir: str, job: str) -> tuple[Workspace, str, str]:
    """A workspace holding a copy of the progress log and an empty fact table."""
    ws = Workspace(spark, job)
    progress_table = ws.table("progress_log")
    create_growing_log(spark, progress_table, Tables(spark, tables_dir).progress_log)
    fact_table = ws.table("facts")
    sinks.create_fact_table(spark, fact_table)
    return ws, fact_table, progress_table


def _ingest(spark, tables_dir, job, as_of, now, days) -> IngestResult:
    as_of, now = resolve(spark, tables_dir, as_of, now)
    ws, fact_table, progress_table = prepare_workspace(spark, tables_dir, job)
    t = Tables(spark, tables_dir)
    return run_ingest(spark, ws, t.sites, t.landed_pages, fact_table, progress_table,
                      as_of, now, days)


def daily_ingest(spark: SparkSession, tables_dir: str, as_of=None, now=None) -> DataFrame:
    """The daily run over each active site's window; returns the run's facts."""
    return _ingest(spark, tables_dir, "daily_ingest", as_of, now, None).facts


def initial_backfill_ingest(spark: SparkSession, tables_dir: str, as_of=None, now=None) -> DataFrame:
    """The first load: a 365-day window for every active site."""
    return _ingest(spark, tables_dir, "initial_backfill", as_of, now, 365).facts


def run_summary(spark: SparkSession, tables_dir: str, as_of=None, now=None) -> DataFrame:
    """The summary of a daily run: records per fetched date, skipped dates, totals."""
    return _ingest(spark, tables_dir, "run_summary", as_of, now, None).summary


def continue_ingest(spark: SparkSession, tables_dir: str, fact_table: str, progress_table: str,
                    as_of=None, now=None, days: int | None = None) -> DataFrame:
    """The daily run on permanent tables, named in the catalog: each run goes on from
    what the last one stored. Tables that don't exist yet are created. Returns the summary."""
    as_of, now = resolve(spark, tables_dir, as_of, now)
    if not sinks.table_exists(spark, fact_table):
        sinks.create_fact_table(spark, fact_table)
    if not sinks.table_exists(spark, progress_table):
        create_growing_log(spark, progress_table)
    t = Tables(spark, tables_dir)
    return run_ingest(spark, Workspace(spark, "continue_ingest"), t.sites, t.landed_pages, fact_table,
                      progress_table, as_of, now, None if days is None else int(days)).summary


DAILY_RUN_TIME = dt.time(8, 45)


def run_days(spark: SparkSession, ws: Workspace, sites: DataFrame, landed: DataFrame, fact_table: str,
             progress_table: str, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """One daily run for each day from ``first_run`` to ``last_run``, at 08:45 Tokyo
    time and on what had landed by then. Facts and progress stay in the given tables,
    so a later call, also in a new process, goes on from there.

    Returns per run and date whether it was fetched or skipped as completed."""
    runs = []
    for n in range((last_run - first_run).days + 1):
        day = first_run + dt.timedelta(n)
        now = dt.datetime.combine(day, DAILY_RUN_TIME, TOKYO)
        seen = landed.where(F.col("fetched_at") < F.timestamp_seconds(F.lit(int(now.timestamp()))))
        result = run_ingest(spark, ws, sites, seen, fact_table, progress_table, day, now, run=f"run_{day:%Y%m%d}")
        fetched = result.pages.groupBy(*KEYS).agg(
            F.lit("fetched").alias("status"), F.sum("row_count").cast("long").alias("records"),
            F.max(F.col("row_count") < F.col("row_limit")).alias("completed"))
        skipped = result.skipped.select(*KEYS, F.lit("skipped").alias("status"), F.lit(0).cast("long").alias("records"),
                                        F.lit(True).alias("completed"))
        runs.append(fetched.unionByName(skipped).select(F.lit(day).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, runs)


def consecutive_daily_runs(spark: SparkSession, tables_dir: str, first_run=None, last_run=None) -> DataFrame:
    """A week of daily runs, each going on from what the last one left; by default
    they end two days after the newest landed date. The first finds no facts and the
    progress logged before it."""
    last_run = to_date(last_run) if last_run else resolve(spark, tables_dir)[0] + dt.timedelta(1)
    first_run = to_date(first_run) if first_run else last_run - dt.timedelta(6)
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "consecutive_runs")
    facts, log = ws.table("search_facts"), ws.table("progress_log")
    sinks.create_fact_table(spark, facts)
    start = ntz_literal(dt.datetime.combine(first_run, DAILY_RUN_TIME))
    create_growing_log(spark, log, t.progress_log.where(F.col("updated_at") < start))
    return run_days(spark, ws, t.sites, t.landed_pages, facts, log, first_run, last_run)


def load_page(spark: SparkSession, landed: DataFrame, fact_table: str, site_id: int,
              data_date, start_row: int, now, end_date=None) -> DataFrame:
    """Load one page of one date at ``start_row`` and append its aggregated
    rows to ``fact_table``.  ``end_date`` is accepted and ignored.  A
    missing or empty page gives no rows and writes nothing."""
    from searchlake.functions.clock import date_literal
    page = landed.where((F.col("site_id") == F.lit(site_id))
                        & (F.col("data_date") == date_literal(data_date))
                        & (F.col("start_row") == F.lit(start_row)))
    raw = decode_records(current_landings(page).select(*PAGE_KEYS, "body"))
    rows = aggregate.shape_fact_rows(aggregate.daily_search_aggregate(raw), now)
    sinks.append_facts(rows, fact_table)
    return rows


def load_single_page(spark: SparkSession, tables_dir: str, site_id: int | None = None,
                     data_date=None, start_row: int = 0, now=None) -> DataFrame:
    """Load one landed page into a new fact table and return the rows stored.

    Without arguments the first page of the newest landed date of the
    smallest site id is loaded.
    """
    t = Tables(spark, tables_dir)
    _, now = resolve(spark, tables_dir, None, now)
    if site_id is None or data_date is None:
        first = (t.landed_pages.groupBy("site_id").agg(F.max("data_date").alias("d"))
                 .orderBy("site_id").first())
        site_id = first["site_id"] if site_id is None else site_id
        data_date = first["d"] if data_date is None else data_date
    ws = Workspace(spark, "load_single_page")
    fact_table = ws.table("facts")
    sinks.create_fact_table(spark, fact_table)
    load_page(spark, t.landed_pages, fact_table, site_id, data_date, start_row, now)
    return sinks.read_facts(spark, fact_table)


_THRESHOLD = f"({NOW_SQL} - INTERVAL 90 MINUTE)"

DAILY_INGEST_SQL = ingest_facts_sql(AS_OF_SQL, NOW_SQL, _THRESHOLD)

INITIAL_BACKFILL_INGEST_SQL = ingest_facts_sql(AS_OF_SQL, NOW_SQL, _THRESHOLD, "365")

RUN_SUMMARY_SQL = f"""
WITH k AS ({kept_pages_sql(AS_OF_SQL, _THRESHOLD)}),
f AS (SELECT site_id, data_date,
             max(CASE WHEN row_count = 0 THEN 0 ELSE start_row + row_count END) AS records
      FROM k GROUP BY site_id, data_date),
w AS ({window_sql(AS_OF_SQL)}),
sk AS (SELECT w.site_id, w.data_date FROM w
       WHERE EXISTS (SELECT 1 FROM ({cleaned_progress_sql(_THRESHOLD)}) p
                     WHERE p.site_id = w.site_id AND p.data_date = w.data_date
                       AND p.is_date_completed)),
rows AS (SELECT site_id, data_date, records, 'fetched' AS status FROM f
         UNION ALL SELECT site_id, data_date, 0, 'skipped' FROM sk)
SELECT * FROM rows
UNION ALL
SELECT site_id, NULL, sum(CASE WHEN status = 'fetched' THEN records ELSE 0 END), 'total'
FROM rows GROUP BY site_id"""

LOAD_SINGLE_PAGE_SQL = f"""
WITH target AS (SELECT site_id, max(data_date) AS d FROM landed_pages GROUP BY site_id
                ORDER BY site_id LIMIT 1)
SELECT n.site_id, n.data_date, n.url, n.query, sum(n.impressions) AS impressions,
       sum(n.clicks) AS clicks, avg(n.position) AS avg_position, {NOW_SQL} AS insert_time_japan
FROM ({NORMALIZED_SQL}) n JOIN target ON target.site_id = n.site_id AND target.d = n.data_date
WHERE n.start_row = 0
GROUP BY n.site_id, n.data_date, n.url, n.query"""


def expected_sql() -> dict[str, str]:
    return {
        "daily_ingest": DAILY_INGEST_SQL,
        "initial_backfill_ingest": INITIAL_BACKFILL_INGEST_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "load_single_page": LOAD_SINGLE_PAGE_SQL,
    }
