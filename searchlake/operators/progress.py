"""Operators over the append-only progress log.

The log holds one row per fetched page: ``record_position`` is the next
offset after the page (0 marks an empty final page) and
``is_date_completed`` says the page was short or empty.  A date's state is
derived by ranking its rows (see ``searchlake.functions.ranking``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.clock import (cleanup_threshold, date_literal, ntz_literal,
                                        tokyo_wall_clock)
from searchlake.functions.ranking import KEYS, first_ranked, rank_struct
from searchlake.schemas import PROGRESS_COLUMNS


def latest_status(progress: DataFrame) -> DataFrame:
    """The first-ranked row of every (site_id, data_date), over all rows;
    null dates form one group per site."""
    return first_ranked(progress).select(*PROGRESS_COLUMNS)


def completed_pairs(progress: DataFrame) -> DataFrame:
    """Distinct (site_id, data_date) with at least one completed row.

    Ranking the rows with a positive position or a completed flag, completed
    first, and testing the first row is the same as this test: a completed
    row always ranks first.
    """
    return (progress.where(F.col("is_date_completed") & F.col("data_date").isNotNull())
            .select(*KEYS).distinct())


def completed_dates(progress: DataFrame, requested: DataFrame) -> DataFrame:
    """Requested (site_id, data_date) pairs, listed once, that are completed."""
    return requested.select(*KEYS).distinct().join(completed_pairs(progress), KEYS, "left_semi")


def completion_flags(progress: DataFrame, requested: DataFrame) -> DataFrame:
    """Every distinct requested pair with ``completed`` true or false, never null."""
    done = completed_pairs(progress).withColumn("completed", F.lit(True))
    return (requested.select(*KEYS).distinct().join(done, KEYS, "left")
            .select(*KEYS, F.coalesce("completed", F.lit(False)).alias("completed")))


def pending_dates(candidates: DataFrame, progress: DataFrame) -> DataFrame:
    """Candidate pairs minus the completed ones; pairs without rows stay."""
    return candidates.select(*KEYS).distinct().join(completed_pairs(progress), KEYS, "left_anti")


def compact_progress(progress: DataFrame) -> DataFrame:
    """One row per dated (site_id, data_date) among rows with a positive
    position: the first-ranked one.  Zero-position markers are dropped, so
    dates holding only markers disappear.  Idempotent."""
    eligible = progress.where(F.col("data_date").isNotNull() & (F.col("record_position") > 0))
    return first_ranked(eligible).select(*PROGRESS_COLUMNS)


def eligible_pairs(progress: DataFrame) -> DataFrame:
    """The (site_id, data_date) pairs ``compact_progress`` keeps."""
    return (progress.where(F.col("data_date").isNotNull() & (F.col("record_position") > 0))
            .select(*KEYS).distinct())


def _old(threshold) -> F.Column:
    return F.col("updated_at") < ntz_literal(threshold)


def purge_position_markers(progress: DataFrame, threshold) -> DataFrame:
    """Drop rows older than ``threshold`` at position 0 (completion markers
    and empty pages).  Rows with null time or position stay."""
    gone = _old(threshold) & (F.col("record_position") == 0)
    return progress.where(~F.coalesce(gone, F.lit(False)))


def purge_position_values(progress: DataFrame, threshold, positions=(0, 25000)) -> DataFrame:
    """Maintenance delete: rows older than ``threshold`` at one of
    ``positions`` and dated between 1900-01-01 and 9999-12-31.  Rows with a
    null date, time or position stay."""
    gone = (_old(threshold) & F.col("record_position").isin(list(positions))
            & F.col("data_date").between(date_literal("1900-01-01"), date_literal("9999-12-31")))
    return progress.where(~F.coalesce(gone, F.lit(False)))


def prune_progress_history(progress: DataFrame, threshold) -> DataFrame:
    """Among rows older than ``threshold``, keep those of a dated pair at the
    pair's greatest old ``updated_at`` (ties all stay, the flag plays no
    part).  Rows that are not old, including null times, all stay.

    The greatest old time per pair is a partial aggregate joined back on the
    pair, so a date with a very long history is combined map-side and a
    skewed join is split by adaptive execution rather than held in one task.
    """
    old = _old(threshold)
    latest_old = (progress.where(old & F.col("data_date").isNotNull())
                  .groupBy(*KEYS).agg(F.max("updated_at").alias("_latest_old")))
    keep = (~F.coalesce(old, F.lit(False))
            | (F.col("updated_at") == F.col("_latest_old")))
    return (progress.join(latest_old, KEYS, "left")
            .where(F.coalesce(keep, F.lit(False))).select(*progress.columns))


def progress_cleanup(progress: DataFrame, now) -> DataFrame:
    """Start-of-run cleanup: purge old zero-position rows, then prune old
    history, both against ``now`` minus the retention period."""
    threshold = cleanup_threshold(now)
    return prune_progress_history(purge_position_markers(progress, threshold), threshold)


def last_position(progress: DataFrame) -> DataFrame:
    """Per site, the newest-updated row with a positive position (ties to
    the larger position, then the later date, nulls last)."""
    best = F.max(F.struct("updated_at", "record_position", "data_date")).alias("_b")
    return (progress.where((F.col("record_position") > 0) & F.col("updated_at").isNotNull())
            .groupBy("site_id").agg(best)
            .select("site_id", F.col("_b.data_date").alias("data_date"),
                    F.col("_b.record_position").alias("record_position")))


def next_incomplete_date(sites: DataFrame, progress: DataFrame, as_of) -> DataFrame:
    """Per site, the greatest date with a row flagged incomplete and the
    largest position (null as 0) among that date's incomplete rows; sites
    without one resume at (as_of, 0).  Raw history counts."""
    best = F.max(F.struct("data_date", F.coalesce("record_position", F.lit(0)).alias("p")))
    resume = (progress.where((F.col("is_date_completed") == F.lit(False))
                             & F.col("data_date").isNotNull())
              .groupBy("site_id").agg(best.alias("_b")))
    return (sites.select("site_id").join(resume, "site_id", "left")
            .select("site_id",
                    F.coalesce(F.col("_b.data_date"), date_literal(as_of)).alias("data_date"),
                    F.coalesce(F.col("_b.p"), F.lit(0)).cast("long").alias("record_position")))


def recent_progress(progress: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently updated rows with their rank 1..n."""
    order = [F.col("updated_at").desc_nulls_last(), F.col("record_position").desc_nulls_last(),
             F.col("site_id").asc_nulls_last(), F.col("data_date").asc_nulls_last(),
             F.col("is_date_completed").asc_nulls_last()]
    top = progress.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *PROGRESS_COLUMNS)


def marker_refetch_dates(progress: DataFrame, threshold) -> DataFrame:
    """Dated pairs whose completed rows are all zero-position rows older
    than ``threshold``: the next cleanup deletes them and the date is
    fetched again."""
    done = F.col("is_date_completed")
    marker = done & (F.col("record_position") == 0) & _old(threshold)
    return (progress.where(F.col("data_date").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count_if(done).alias("marker_count"),
                 F.count_if(F.coalesce(marker, F.lit(False))).alias("_markers"))
            .where((F.col("marker_count") > 0) & (F.col("marker_count") == F.col("_markers")))
            .select(*KEYS, "marker_count"))


def upsert_progress(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or insert one row per (site_id, data_date): an update always
    wins, even over a completed row."""
    cols = PROGRESS_COLUMNS
    return (current.join(updates.select(*KEYS), KEYS, "left_anti").select(*cols)
            .unionByName(updates.select(*cols)))


def final_checkpoints(checkpoints: DataFrame, now) -> DataFrame:
    """Each (site_id, data_date)'s checkpoint with the largest start_row,
    stamped with ``now`` as its update time."""
    best = F.max(F.struct("start_row", "record_position", "is_date_completed")).alias("_b")
    return (checkpoints.groupBy(*KEYS).agg(best)
            .select(*KEYS, F.col("_b.record_position").alias("record_position"),
                    F.col("_b.is_date_completed").alias("is_date_completed"),
                    ntz_literal(tokyo_wall_clock(now)).alias("updated_at")))


def progress_inspection(progress: DataFrame) -> DataFrame:
    """Per (site_id, data_date): row counts by kind and the first-ranked
    row's flag (1/0), position and time; newest date first, null dates last.
    One aggregate computes the counts and the ranking together."""
    payload = ["is_date_completed", "record_position", "updated_at"]
    agg = (progress.groupBy(*KEYS)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("record_position") == 0).alias("zero_rows"),
                F.count_if(F.col("is_date_completed")).alias("true_rows"),
                F.count_if(~F.col("is_date_completed")).alias("false_rows"),
                F.max(rank_struct(progress, payload)).alias("_b")))
    return (agg.select(*KEYS, "rows", "zero_rows", "true_rows", "false_rows",
                       F.col("_b._v_is_date_completed").cast("int").alias("latest_completed"),
                       F.col("_b._v_record_position").alias("latest_position"),
                       F.col("_b._v_updated_at").alias("latest_updated_at"))
            .orderBy(F.col("site_id").asc_nulls_last(), F.col("data_date").desc_nulls_last()))

