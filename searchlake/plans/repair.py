"""Repairs of the stored fact table: repeated loads removed, wrong dates loaded again.

The library functions change the table they are given; the jobs work on a copy
of ``search_facts`` and return it afterwards."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.ranking import KEYS
from searchlake.operators import quality
from searchlake.operators.aggregate import DAY_KEYS
from searchlake.operators.paging import landed_page_scan
from searchlake.operators.performance import latest_loads
from searchlake.plans.expected_sql import NORMALIZED_SQL, SCAN_SQL, normalized_url_sql
from searchlake.plans.ingest import facts_of_pages
from searchlake.plans.params import NOW_SQL, resolve
from searchlake.plans.performance import LATEST_LOADS_SQL
from searchlake.schemas import FACT_COLUMNS
from searchlake.sources import sinks
from searchlake.sources.tables import Tables
from searchlake.sources.workspace import Workspace

log = logging.getLogger(__name__)


def remove_repeated_loads(spark: SparkSession, table: str, staging: str, when=None) -> str:
    """Put ``table`` without its repeated loads in its place: staged, counted, the old
    table backed up, then promoted. Returns the backup's name."""
    clean = latest_loads(sinks.read_facts(spark, table))
    sinks.create_fact_table(spark, staging, clean)
    return sinks.swap_tables(spark, table, staging, clean.count(), when)


def deduplicate_facts(spark: SparkSession, tables_dir: str, when=None) -> DataFrame:
    """The fact table after repeated loads are removed."""
    ws = Workspace(spark, "deduplicate_facts")
    table = ws.table("search_facts")
    sinks.create_fact_table(spark, table, Tables(spark, tables_dir).search_facts)
    remove_repeated_loads(spark, table, ws.table("search_facts_staged"), when)
    return sinks.read_facts(spark, table)


def repair_dates(spark: SparkSession, ws: Workspace, landed: DataFrame, table: str, now) -> DataFrame:
    """Replace the facts of every completely landed date that doesn't hold exactly the
    queries, urls, clicks and impressions of its pages. Returns the replaced dates with
    ``rows_before`` and ``rows_after``; all other partitions stay untouched."""
    pages = spark.table(ws.save(landed_page_scan(landed).where("complete"), "complete_pages"))
    right = spark.table(ws.save(facts_of_pages(landed, pages, now), "right_facts"))
    first, last = pages.agg(F.min("data_date"), F.max("data_date")).first()
    stored = (sinks.read_facts(spark, table)
              .where(F.col("data_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
              .join(pages.select(*KEYS).distinct(), KEYS, "left_semi"))
    values = [*DAY_KEYS, "clicks", "impressions"]
    is_stored = F.col("is_stored")

    def same(name):
        return F.max(F.when(is_stored, F.col(name))).eqNullSafe(F.max(F.when(~is_stored, F.col(name))))

    items = (stored.select(*values, F.lit(True).alias("is_stored"))
             .unionByName(right.select(*values, F.lit(False).alias("is_stored")))
             .groupBy(*DAY_KEYS)
             .agg(F.count_if(is_stored).alias("before"), F.count_if(~is_stored).alias("after"),
                  (same("clicks") & same("impressions")).alias("same")))
    agrees = (F.col("before") == 1) & (F.col("after") == 1) & F.col("same")
    wrong = (items.groupBy(*KEYS)
             .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.every(agrees).alias("agrees"))
             .where("not agrees").drop("agrees"))
    replaced = spark.table(ws.save(wrong, "repaired_dates"))
    sinks.write_fact_partitions(spark, right.join(replaced, KEYS, "left_semi"), table, replaced=replaced)
    return replaced


def repair_stored_facts(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The fact table after dates that disagree with their landed pages are loaded again."""
    _, now = resolve(spark, tables_dir, None, now)
    t = Tables(spark, tables_dir)
    ws = Workspace(spark, "repair_facts")
    table = ws.table("search_facts")
    sinks.create_fact_table(spark, table, t.search_facts)
    replaced = repair_dates(spark, ws, t.landed_pages, table, now)
    log.info("%d dates loaded again, listed in %s", replaced.count(), ws.table("repaired_dates"))
    return sinks.read_facts(spark, table)


def fact_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored fact row. Good rows and failing rows, these with the rules they
    break, go to tables of their own; returns the count of failures by site, date and rule."""
    ws = Workspace(spark, "fact_quality")
    checked = spark.table(ws.save(quality.checked_facts(Tables(spark, tables_dir).search_facts), "checked"))
    sinks.create_fact_table(spark, ws.table("good_facts"), quality.good_facts(checked))
    ws.save(quality.failing_facts(checked), "failing_facts")
    return quality.broken_rules(checked)


FACT_QUALITY_CHECK_SQL = f"""
WITH removed AS (  -- how many of equal rows go when repeated loads are removed
  SELECT s.site_id, s.data_date, s.n - (k.site_id IS NOT NULL)::INT AS n
  FROM (SELECT *, count(*) AS n FROM search_facts GROUP BY ALL) s LEFT JOIN ({LATEST_LOADS_SQL}) k
    ON {" AND ".join(f"k.{c} IS NOT DISTINCT FROM s.{c}" for c in FACT_COLUMNS)}),
faults AS (
  SELECT site_id, data_date, unnest(list_filter([
      CASE WHEN {" OR ".join(f"{c} IS NULL" for c in FACT_COLUMNS)} THEN 'missing' END,
      CASE WHEN clicks < 0 OR impressions < 0 OR clicks > impressions THEN 'impossible_count' END,
      CASE WHEN avg_position < 1 OR NOT isfinite(avg_position) THEN 'impossible_position' END,
      CASE WHEN url <> {normalized_url_sql("url")} THEN 'raw_url' END,
      CASE WHEN CAST(insert_time_japan AS DATE) - data_date < 2 THEN 'too_early' END], lambda r: r IS NOT NULL)) AS rule, 1 AS n
  FROM search_facts
  UNION ALL SELECT site_id, data_date, 'stored_again', n FROM removed WHERE n > 0),
total AS (SELECT site_id, data_date, count(*) AS n FROM search_facts GROUP BY ALL)
SELECT f.site_id, f.data_date, f.rule, sum(f.n) AS failing_rows, any_value(t.n) AS total_rows
FROM faults f JOIN total t ON t.site_id = f.site_id AND t.data_date IS NOT DISTINCT FROM f.data_date
GROUP BY f.site_id, f.data_date, f.rule"""

REPAIR_STORED_FACTS_SQL = f"""
WITH scan AS (SELECT * FROM ({SCAN_SQL}) WHERE complete),
loaded AS (
  SELECT n.site_id, n.data_date, n.url, n.query, CAST(sum(n.impressions) AS BIGINT) AS impressions,
         CAST(sum(n.clicks) AS BIGINT) AS clicks, avg(n.position) AS avg_position, {NOW_SQL} AS insert_time_japan
  FROM ({NORMALIZED_SQL}) n JOIN scan USING (site_id, data_date, start_row)
  GROUP BY n.site_id, n.data_date, n.url, n.query),
a AS (SELECT site_id, data_date, url, query, impressions, clicks FROM search_facts
      WHERE (site_id, data_date) IN (SELECT site_id, data_date FROM scan)),
b AS (SELECT site_id, data_date, url, query, impressions, clicks FROM loaded),
wrong AS (SELECT DISTINCT site_id, data_date
          FROM ((SELECT * FROM a EXCEPT ALL SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT ALL SELECT * FROM a)))
SELECT site_id, data_date, url, query, impressions, clicks, avg_position, insert_time_japan FROM search_facts f
WHERE NOT EXISTS (SELECT 1 FROM wrong w WHERE w.site_id = f.site_id AND w.data_date = f.data_date)
UNION ALL SELECT l.* FROM loaded l JOIN wrong w ON w.site_id = l.site_id AND w.data_date = l.data_date"""


def expected_sql() -> dict[str, str]:
    """DuckDB queries stating what the jobs in this module return, by job name."""
    return {"deduplicate_facts": LATEST_LOADS_SQL, "repair_stored_facts": REPAIR_STORED_FACTS_SQL,
            "fact_quality_check": FACT_QUALITY_CHECK_SQL}
