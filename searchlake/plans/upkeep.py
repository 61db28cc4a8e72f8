"""Upkeep of the stored tables through months of daily loads: every load writes in
proportion to its own rows, and small files are joined from time to time."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.operators.progress import KEYS
from searchlake.plans.expected_sql import cleaned_progress_sql
from searchlake.plans.ingest import DAILY_RUN_TIME
from searchlake.sources import sinks
from searchlake.sources.progress_log import add_to_log, create_growing_log, keep_log_small
from searchlake.sources.tables import Tables
from searchlake.sources.workspace import Workspace

JOIN_EVERY = 30  # loads


def replay_loads(spark: SparkSession, facts: DataFrame, progress: DataFrame, fact_table: str, progress_table: str) -> None:
    """Build both tables the way they grew: first the rows without a load time, then day
    after day those of each day on which there are any. On every such day the progress
    log is cleaned first, at the time of the daily run. The two tables grow side by side."""
    ws = Workspace(spark, "replay")
    by_day = lambda rows, time: rows.withColumn("load_day", F.to_date(time)).hint("rebalance", "load_day")
    with sinks.spread_writes(spark):
        stored = [spark.table(ws.save(by_day(rows, time), name, ["load_day"]))
                  for rows, time, name in ((facts, "insert_time_japan", "facts_by_day"), (progress, "updated_at", "progress_by_day"))]
    fact_days, progress_days = ({d for (d,) in rows.select("load_day").distinct().collect()} for rows in stored)
    of = lambda rows, day: rows.where(F.col("load_day").eqNullSafe(F.lit(day).cast("date"))).drop("load_day")

    def grow_facts() -> None:
        sinks.create_fact_table(spark, fact_table, of(stored[0], None))
        for n, day in enumerate(sorted(fact_days - {None}), 1):
            sinks.append_facts(of(stored[0], day), fact_table)
            if n % JOIN_EVERY == 0:
                sinks.join_small_files(spark, fact_table)
        sinks.join_small_files(spark, fact_table)

    def grow_log() -> None:
        create_growing_log(spark, progress_table, of(stored[1], None))
        for n, day in enumerate(sorted((fact_days | progress_days) - {None}), 1):
            add_to_log(spark, progress_table, of(stored[1], day) if day in progress_days else None,
                       cleaned_at=dt.datetime.combine(day, DAILY_RUN_TIME))
            if n % JOIN_EVERY == 0:
                keep_log_small(spark, progress_table)

    with ThreadPoolExecutor(2) as both:
        for grown in [both.submit(grow_facts), both.submit(grow_log)]:
            grown.result()


def storage_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the loads of both tables with their upkeep; returns the rows and the latest
    load time of each table, site and date in the end."""
    t, ws = Tables(spark, tables_dir), Workspace(spark, "upkeep")
    facts, log = ws.table("search_facts"), ws.table("progress_log")
    replay_loads(spark, t.search_facts, t.progress_log, facts, log)

    def state(name: str, rows: DataFrame, time: str) -> DataFrame:
        return (rows.groupBy(*KEYS).agg(F.count("*").alias("row_count"), F.max(time).alias("latest_time"))
                .select(F.lit(name).alias("table_name"), "*"))

    return (state("search_facts", sinks.read_facts(spark, facts), "insert_time_japan")
            .unionByName(state("progress_log", sinks.read_progress(spark, log), "updated_at")))


# Thresholds only rise, so one cleanup on the last day leaves what all of them leave.
_LAST_DAY = """(SELECT greatest((SELECT max(CAST(insert_time_japan AS DATE)) FROM search_facts),
                               (SELECT max(CAST(updated_at AS DATE)) FROM progress_log)))"""

STORAGE_UPKEEP_SQL = f"""
WITH last AS (SELECT {_LAST_DAY} + INTERVAL 435 MINUTE AS threshold),  -- 08:45 less 90 minutes
before AS (SELECT * FROM progress_log WHERE coalesce(CAST(updated_at AS DATE) < {_LAST_DAY}, true)),
log AS (SELECT site_id, data_date, updated_at
        FROM ({cleaned_progress_sql("(SELECT threshold FROM last)").replace("progress_log", "before")})
        UNION ALL SELECT site_id, data_date, updated_at FROM progress_log WHERE CAST(updated_at AS DATE) = {_LAST_DAY})
SELECT 'search_facts' AS table_name, site_id, data_date, count(*) AS row_count, max(insert_time_japan) AS latest_time
FROM search_facts GROUP BY site_id, data_date
UNION ALL SELECT 'progress_log', site_id, data_date, count(*), max(updated_at) FROM log GROUP BY site_id, data_date"""
