"""Run parameters of the jobs when the caller gives none.

A job replays the most recent daily run of its tables: ``as_of`` is the day
after the newest landed date and ``now`` is 09:00 Tokyo time on that day,
the hour the daily run starts.  Audits cover every (site_id, data_date) the
tables know of, plus each active site's current fetch window.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.clock import to_date, tokyo_wall_clock
from searchlake.operators.dates import trailing_date_window
from searchlake.sources.tables import read_table

RUN_HOUR = 9

# The same defaults in SQL, for the DuckDB queries the tests compare with.
AS_OF_SQL = "(SELECT max(data_date) + 1 FROM landed_pages)"
NOW_SQL = f"(SELECT CAST(max(data_date) + 1 AS TIMESTAMP) + INTERVAL {RUN_HOUR} HOUR FROM landed_pages)"


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.date:
    """The day after the newest landed page date (a one-value aggregate)."""
    newest = read_table(spark, tables_dir, "landed_pages").agg(F.max("data_date")).first()[0]
    return (newest or dt.date.today()) + dt.timedelta(days=1)


def resolve(spark: SparkSession, tables_dir: str, as_of=None, now=None):
    """``(as_of, now)`` with the defaults above filled in."""
    as_of = to_date(as_of) if as_of is not None else default_as_of(spark, tables_dir)
    if now is None:
        now = dt.datetime.combine(as_of, dt.time(RUN_HOUR))
    return as_of, tokyo_wall_clock(now)


def audit_dates(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Every dated (site_id, data_date) in the facts or the progress log, and
    every date of each active site's fetch window at ``as_of``."""
    facts = read_table(spark, tables_dir, "search_facts").select("site_id", "data_date")
    progress = read_table(spark, tables_dir, "progress_log").select("site_id", "data_date")
    window = trailing_date_window(read_table(spark, tables_dir, "sites"), as_of)
    return (facts.unionByName(progress).where(F.col("data_date").isNotNull())
            .unionByName(window).distinct())


AUDIT_DATES_SQL = f"""
SELECT DISTINCT site_id, data_date FROM (
  SELECT site_id, data_date FROM search_facts WHERE data_date IS NOT NULL
  UNION ALL
  SELECT site_id, data_date FROM progress_log WHERE data_date IS NOT NULL
  UNION ALL
  SELECT s.site_id, CAST(d.d AS DATE) AS data_date
  FROM sites s,
       LATERAL (SELECT unnest(generate_series(
           CAST({AS_OF_SQL} - s.lag_days - s.window_days + 1 AS TIMESTAMP),
           CAST({AS_OF_SQL} - s.lag_days AS TIMESTAMP), INTERVAL 1 DAY)) AS d) d
  WHERE s.is_active AND s.window_days >= 1
)"""
