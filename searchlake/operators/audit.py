"""Audits of stored facts and the progress log.

Every audit is one plan over any number of dates: requested dates are a
DataFrame of (site_id, data_date) pairs, counts are grouped aggregates, and
the latest progress state is the ranking of ``searchlake.functions.ranking``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.clock import date_literal, tokyo_instant_micros
from searchlake.functions.ranking import KEYS, first_ranked
from searchlake.operators.progress import completed_pairs, eligible_pairs


def _pairs(requested: DataFrame) -> DataFrame:
    return requested.select(*KEYS).distinct()


def row_counts_by_date(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per (site_id, data_date), null dates as their own group, plus one
    total row (site_id and data_date null, is_total true).  The total is
    summed from the per-date counts, so the table is scanned once."""
    per_date = df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"))
    total = per_date.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))
    return (per_date.select(F.lit(table_name).alias("table_name"), *KEYS,
                            F.lit(False).alias("is_total"), "rows")
            .unionByName(total.select(F.lit(table_name).alias("table_name"),
                                      F.lit(None).cast("long").alias("site_id"),
                                      F.lit(None).cast("date").alias("data_date"),
                                      F.lit(True).alias("is_total"), "rows")))


def _key_string():
    """query || '|' || url: null when either part is null; a '|' inside a
    part can merge two keys, as the stored audit always did."""
    return F.concat(F.col("query"), F.lit("|"), F.col("url"))


def duplicate_key_audit(facts: DataFrame) -> DataFrame:
    """Per (site_id, data_date): rows, distinct query-url keys, surplus."""
    return (facts.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(_key_string()).alias("distinct_keys"))
            .withColumn("duplicates", F.col("total_rows") - F.col("distinct_keys")))


def approx_duplicate_audit(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``duplicate_key_audit`` with a HyperLogLog++ estimate of the distinct
    keys: one pass, fixed memory per group.  At rsd=0.01 the sketch is exact
    for small groups and within a few percent for large ones.

    Rows are dealt out by site and date first, so a task holds the sketches of
    its own dates only, not one of every date there is."""
    return (facts.select(*KEYS, "query", "url").repartition(*KEYS).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.approx_count_distinct(_key_string(), rsd).cast("double")
                 .alias("approx_distinct_keys"))
            .withColumn("approx_duplicates",
                        F.col("total_rows").cast("double") - F.col("approx_distinct_keys")))


def exact_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Per (site_id, data_date): rows, distinct rows over all columns (nulls
    equal), and the surplus of exact copies."""
    whole_row = F.struct(*[F.col(c) for c in facts.columns])
    return (facts.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
            .withColumn("surplus", F.col("rows") - F.col("distinct_rows")))


def _stored(requested: DataFrame, facts: DataFrame, name: str) -> DataFrame:
    return (facts.join(_pairs(requested), KEYS, "left_semi")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name)))


def _latest(requested: DataFrame, progress: DataFrame) -> DataFrame:
    return first_ranked(progress.join(_pairs(requested), KEYS, "left_semi"))


def reconcile_counts(requested: DataFrame, facts: DataFrame, progress: DataFrame) -> DataFrame:
    """Per requested pair: rows fetched (the first-ranked progress row's
    position, 0 when absent or null) against rows stored, with difference,
    percent and verdict.

    Difference and percent exist only when both counts are positive.
    Verdicts: 'merged' (difference > 0), 'ok' (difference <= 0), 'stored
    without progress' (fetched 0, stored > 0), 'no data'.
    """
    return _reconciled(requested, _stored(requested, facts, "_stored"), progress)


def _reconciled(requested: DataFrame, stored: DataFrame, progress: DataFrame, *others: str) -> DataFrame:
    """``reconcile_counts`` with the stored rows counted already; ``others`` are columns
    of ``stored`` to keep."""
    latest = _latest(requested, progress).select(*KEYS, F.col("record_position").alias("_pos"))
    out = (_pairs(requested)
           .join(latest, KEYS, "left")
           .join(stored, KEYS, "left")
           .select(*KEYS, *others,
                   F.coalesce("_pos", F.lit(0)).cast("long").alias("fetched"),
                   F.coalesce("_stored", F.lit(0)).cast("long").alias("stored")))
    both = (F.col("fetched") > 0) & (F.col("stored") > 0)
    diff = F.col("fetched") - F.col("stored")
    return out.select(
        *KEYS, *others, "fetched", "stored",
        F.when(both, diff).alias("difference"),
        F.when(both, F.try_divide(diff * 100.0, F.col("fetched"))).alias("percent"),
        F.when(both & (diff > 0), "merged").when(both, "ok")
        .when(F.col("stored") > 0, "stored without progress").otherwise("no data")
        .alias("verdict"))


def date_detail_audit(requested: DataFrame, facts: DataFrame, progress: DataFrame) -> DataFrame:
    """``reconcile_counts`` plus the duplicate audit of each requested pair. Both come
    from one pass over the facts."""
    stored = (duplicate_key_audit(facts.join(_pairs(requested), KEYS, "left_semi"))
              .withColumnRenamed("total_rows", "_stored"))
    return (_reconciled(requested, stored, progress, "distinct_keys")
            .select(*KEYS, "fetched", "stored", "difference", "percent", "verdict",
                    F.col("stored").alias("total_rows"),
                    F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
                    (F.col("stored") - F.coalesce("distinct_keys", F.lit(0))).cast("long")
                    .alias("duplicates")))


def date_coverage_report(requested: DataFrame, facts: DataFrame, progress: DataFrame) -> DataFrame:
    """Per distinct requested pair: stored rows (0 if none), the
    first-ranked progress row's position, flag and time (null without
    rows), and 'OK' when rows are stored, else 'NG'."""
    latest = _latest(requested, progress).select(
        *KEYS, F.col("record_position").alias("latest_position"),
        F.col("is_date_completed").alias("latest_completed"),
        F.col("updated_at").alias("latest_updated_at"))
    return (_pairs(requested)
            .join(_stored(requested, facts, "_rows"), KEYS, "left")
            .join(latest, KEYS, "left")
            .select(*KEYS, F.coalesce("_rows", F.lit(0)).cast("long").alias("row_count"),
                    "latest_position", "latest_completed", "latest_updated_at",
                    F.when(F.coalesce("_rows", F.lit(0)) > 0, "OK").otherwise("NG")
                    .alias("status")))


def compare_progress_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: dated pairs with a positive position in the old log, rows of
    the new table, and whether they match.  Both counts come from one
    aggregate over a tagged union, so no join is needed."""
    tagged = (eligible_pairs(old).select(F.lit(True).alias("_old"))
              .unionByName(new.select(F.lit(False).alias("_old"))))
    return (tagged.agg(F.count_if("_old").alias("eligible_dates"),
                       F.count_if(~F.col("_old")).alias("new_rows"))
            .withColumn("matches", F.col("eligible_dates") == F.col("new_rows")))


def migration_parity_by_date(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per dated (site_id, data_date) in either table: row counts in the old
    and new tables and a status; one aggregate over a tagged union."""
    tagged = (old.where(F.col("data_date").isNotNull()).select(*KEYS, F.lit(True).alias("_old"))
              .unionByName(new.where(F.col("data_date").isNotNull())
                           .select(*KEYS, F.lit(False).alias("_old"))))
    counts = tagged.groupBy(*KEYS).agg(F.count_if("_old").alias("old_rows"),
                                       F.count_if(~F.col("_old")).alias("new_rows"))
    status = (F.when(F.col("old_rows") == F.col("new_rows"), "equal")
              .when(F.col("new_rows") == 0, "missing in new")
              .when(F.col("old_rows") == 0, "only in new").otherwise("differs"))
    return counts.withColumn("status", status)


def fact_freshness(sites: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Per site: latest stored date and load time, lag behind ``as_of`` in
    days, and whether the lag exceeds the site's ``lag_days``."""
    latest = facts.groupBy("site_id").agg(F.max("data_date").alias("last_date"),
                                          F.max("insert_time_japan").alias("last_insert"))
    lag = F.datediff(date_literal(as_of), F.col("last_date"))
    return (sites.select("site_id", "lag_days").join(latest, "site_id", "left")
            .select("site_id", "last_date", "last_insert", lag.cast("int").alias("lag"),
                    F.coalesce(lag > F.col("lag_days"), F.lit(False)).alias("late")))


def stale_dates_report(window: DataFrame, progress: DataFrame, as_of) -> DataFrame:
    """Dates of ``window`` without a completed progress row, with their age
    in days and the first-ranked row's position and time (null without rows)."""
    stale = _pairs(window).join(completed_pairs(progress), KEYS, "left_anti")
    latest = _latest(stale, progress).select(
        *KEYS, F.col("record_position").alias("latest_position"),
        F.col("updated_at").alias("latest_updated_at"))
    return (stale.join(latest, KEYS, "left")
            .select(*KEYS, F.datediff(date_literal(as_of), F.col("data_date")).cast("int")
                    .alias("age_days"), "latest_position", "latest_updated_at"))


def landed_progress_reconcile(scan: DataFrame, landed_dates: DataFrame,
                              progress: DataFrame) -> DataFrame:
    """Per landed (site_id, data_date): rows in its scanned page sequence and
    whether the scan completed, against the first-ranked progress row.

    ``agrees`` is true when position and flag equal the scan's, and also for
    a logged (0, true) marker when the scan completed on an empty page; false
    when either side is null.
    """
    landed = _pairs(landed_dates)
    last = F.max(F.struct("start_row", "row_count"))
    scanned = scan.groupBy(*KEYS).agg(F.sum("row_count").alias("_rows"), (last["row_count"] == 0).alias("_ended_empty"),
                                      F.max("complete").alias("_complete"))
    latest = _latest(landed, progress).select(
        *KEYS, F.col("record_position").alias("logged_position"),
        F.col("is_date_completed").alias("logged_completed"))
    base = (landed.join(scanned, KEYS, "left").join(latest, KEYS, "left")
            .select(*KEYS, "_ended_empty",
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("landed_rows"),
                    F.coalesce("_complete", F.lit(False)).alias("scan_complete"),
                    "logged_position", "logged_completed"))
    same = ((F.col("logged_position") == F.col("landed_rows"))
            & (F.col("logged_completed") == F.col("scan_complete")))
    marker = ((F.col("logged_position") == 0) & F.col("logged_completed")
              & F.col("scan_complete") & F.col("_ended_empty"))
    return base.select(*KEYS, "landed_rows", "scan_complete", "logged_position",
                       "logged_completed",
                       (F.coalesce(same, F.lit(False)) | F.coalesce(marker, F.lit(False)))
                       .alias("agrees"))


def late_arrivals_after_completion(landed: DataFrame, progress: DataFrame) -> DataFrame:
    """Landed rows (once per fetch_id) whose fetched_at instant is strictly
    after their date's first completion, read as Tokyo wall-clock time."""
    done = (progress.where(F.col("is_date_completed") & F.col("updated_at").isNotNull())
            .groupBy(*KEYS).agg(F.min("updated_at").alias("completed_at")))
    fetched_us = F.unix_micros(F.col("fetched_at"))
    done_us = tokyo_instant_micros(F.col("completed_at"))
    late = (landed.select("fetch_id", *KEYS, "start_row", "fetched_at")
            .join(done, KEYS)
            .where(fetched_us > done_us)
            .dropDuplicates(["fetch_id"]))
    return late.select("fetch_id", *KEYS, "start_row", "fetched_at", "completed_at",
                       F.floor((fetched_us - done_us) / 1000000).cast("long")
                       .alias("lateness_seconds"))


def run_summary(checkpoints: DataFrame, skipped: DataFrame) -> DataFrame:
    """Per run: each fetched (site_id, data_date) with the greatest position
    of its checkpoints, each skipped pair with 0, and one total row per site
    (data_date null) summing the fetched records."""
    fetched = (checkpoints.groupBy(*KEYS).agg(F.max("record_position").alias("records"))
               .withColumn("status", F.lit("fetched")))
    skip = _pairs(skipped).select(*KEYS, F.lit(0).cast("long").alias("records"),
                                  F.lit("skipped").alias("status"))
    rows = fetched.unionByName(skip)
    totals = (rows.groupBy("site_id")
              .agg(F.sum(F.when(F.col("status") == "fetched", F.col("records")).otherwise(0))
                   .cast("long").alias("records"))
              .select("site_id", F.lit(None).cast("date").alias("data_date"), "records",
                      F.lit("total").alias("status")))
    return rows.select(*KEYS, "records", "status").unionByName(totals)


def site_window_coverage(window: DataFrame, progress: DataFrame, landed_dates: DataFrame,
                         scan: DataFrame) -> DataFrame:
    """Per site, how the dates of ``window`` stand: completed in the progress
    log; pending with a complete landed page sequence (ready to ingest);
    pending with landed pages that do not complete; pending with nothing
    landed.  One aggregate over the window dates tagged by three left joins
    on one row per date."""
    done = completed_pairs(progress).withColumn("_done", F.lit(True))
    landed = landed_dates.select(*KEYS).distinct().withColumn("_landed", F.lit(True))
    read = scan.groupBy(*KEYS).agg(F.max("complete").alias("_complete"))
    tagged = (_pairs(window).join(done, KEYS, "left").join(landed, KEYS, "left")
              .join(read, KEYS, "left"))
    is_done = F.coalesce("_done", F.lit(False))
    is_landed = F.coalesce("_landed", F.lit(False))
    is_complete = F.coalesce("_complete", F.lit(False))
    return (tagged.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("dates"),
                 F.count_if(is_done).alias("completed"),
                 F.count_if(~is_done & is_landed & is_complete).alias("ready"),
                 F.count_if(~is_done & is_landed & ~is_complete).alias("partial"),
                 F.count_if(~is_done & ~is_landed).alias("not_landed")))
