import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchlake.operators import audit, progress
from searchlake.schemas import PROGRESS

NOW = dt.datetime(2024, 1, 10, 12, 0)
THRESHOLD = dt.datetime(2024, 1, 10, 10, 30)
SITE = 7

# (id, day of January or None, record_position, is_date_completed, HH:MM)
LOG = [
    (1, 1, 25000, False, "08:00"), (2, 1, 31000, True, "08:05"),
    (3, 2, 25000, False, "08:10"), (4, 2, 0, True, "08:15"),
    (5, 3, 0, True, "08:20"),
    (6, 4, 900, True, "08:25"), (7, 4, 25000, False, "09:00"),
    (8, 5, 25000, False, "09:10"), (9, 5, 50000, False, "09:10"), (10, 5, 75000, False, "11:00"),
    (11, None, 10, False, "08:30"),
    (12, 6, 0, False, "10:30"),
]


def _row(day, pos, done, hhmm):
    h, m = map(int, hhmm.split(":"))
    return (SITE, dt.date(2024, 1, day) if day else None, pos, done, dt.datetime(2024, 1, 10, h, m))


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([_row(*r[1:]) for r in LOG], PROGRESS)


@pytest.fixture(scope="module")
def week(spark):
    return spark.createDataFrame([(SITE, dt.date(2024, 1, d)) for d in range(1, 8)],
                                 "site_id long, data_date date")


def ids(df):
    """Map result rows back to the fixture ids by their values."""
    by_value = {_row(*r[1:]): r[0] for r in LOG}
    return sorted(by_value[tuple(r)] for r in df.select(*PROGRESS.fieldNames()).collect())


def days(df):
    return sorted(r.data_date.day for r in df.collect())


def test_latest_status(log):
    assert ids(progress.latest_status(log)) == [2, 4, 5, 6, 10, 11, 12]


def test_completed_and_pending(log, week):
    assert days(progress.completed_dates(log, week)) == [1, 2, 3, 4]
    assert days(progress.pending_dates(week, log)) == [5, 6, 7]
    flags = {r.data_date.day: r.completed for r in progress.completion_flags(log, week).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False}


def test_compact_and_parity(log):
    compacted = progress.compact_progress(log)
    assert ids(compacted) == [2, 3, 6, 10]
    parity = audit.compare_progress_counts(log, compacted).first()
    assert (parity.eligible_dates, parity.new_rows, parity.matches) == (4, 4, True)
    assert ids(progress.compact_progress(compacted)) == [2, 3, 6, 10]


def test_purges(log):
    assert ids(progress.purge_position_markers(log, THRESHOLD)) == [1, 2, 3, 6, 7, 8, 9, 10, 11, 12]
    assert ids(progress.purge_position_values(log, THRESHOLD)) == [2, 6, 9, 10, 11, 12]


def test_cleanup_purges_then_prunes(log, week):
    cleaned = progress.progress_cleanup(log, NOW)
    assert ids(cleaned) == [2, 3, 7, 8, 9, 10, 12]
    assert days(progress.completed_dates(cleaned, week)) == [1]


def test_prune_keeps_ties_and_new_rows(log):
    assert ids(progress.prune_progress_history(log, THRESHOLD)) == [2, 4, 5, 7, 8, 9, 10, 12]


def test_last_position_and_resume(spark, log):
    last = progress.last_position(log).first()
    assert (last.data_date, last.record_position) == (dt.date(2024, 1, 5), 75000)
    sites = spark.createDataFrame([(SITE,), (8,)], "site_id long")
    resume = {r.site_id: (r.data_date, r.record_position)
              for r in progress.next_incomplete_date(sites, log, dt.date(2024, 2, 1)).collect()}
    assert resume == {SITE: (dt.date(2024, 1, 6), 0), 8: (dt.date(2024, 2, 1), 0)}


def test_recent_progress(log):
    top = progress.recent_progress(log, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert [r.record_position for r in top] == [75000, 0, 50000]


def test_marker_refetch(log):
    got = progress.marker_refetch_dates(log, THRESHOLD).collect()
    assert sorted((r.data_date.day, r.marker_count) for r in got) == [(2, 1), (3, 1)]


def test_upsert_always_wins(spark, log):
    current = progress.compact_progress(log)
    updates = spark.createDataFrame([_row(1, 5, False, "12:00"), _row(9, 3, True, "12:00")], PROGRESS)
    merged = {r.data_date.day: (r.record_position, r.is_date_completed)
              for r in progress.upsert_progress(current, updates).collect()}
    assert merged == {1: (5, False), 2: (25000, False), 4: (900, True), 5: (75000, False),
                      9: (3, True)}


def test_inspection_order_and_counts(log):
    rows = progress.progress_inspection(log).collect()
    assert [r.data_date for r in rows][-1] is None
    jan5 = [r for r in rows if r.data_date == dt.date(2024, 1, 5)][0]
    assert (jan5.rows, jan5.zero_rows, jan5.true_rows, jan5.false_rows, jan5.latest_completed,
            jan5.latest_position) == (3, 0, 0, 3, 0, 75000)


def test_reconcile_verdicts(spark):
    req = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in range(1, 6)],
                                "site_id long, data_date date")
    rows = [(1, dt.date(2024, 1, 1), 4, True, NOW), (1, dt.date(2024, 1, 2), 4, True, NOW),
            (1, dt.date(2024, 1, 3), 4, True, NOW), (1, dt.date(2024, 1, 5), 4, True, NOW)]
    log = spark.createDataFrame(rows, PROGRESS)
    stored = {1: 3, 2: 4, 3: 6, 4: 3}
    facts = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), f"u{i}", "q") for d, n in stored.items() for i in range(n)],
        "site_id long, data_date date, url string, query string")
    got = {r.data_date.day: (r.fetched, r.stored, r.difference, r.percent, r.verdict)
           for r in audit.reconcile_counts(req, facts, log).collect()}
    assert got == {1: (4, 3, 1, 25.0, "merged"), 2: (4, 4, 0, 0.0, "ok"),
                   3: (4, 6, -2, -50.0, "ok"), 4: (0, 3, None, None, "stored without progress"),
                   5: (4, 0, None, None, "no data")}
    detail = audit.date_detail_audit(req, facts.withColumn("url", F.lit("same")), log)
    dup = {r.data_date.day: (r.total_rows, r.distinct_keys, r.duplicates) for r in detail.collect()}
    assert dup[3] == (6, 1, 5) and dup[5] == (0, 0, 0)
