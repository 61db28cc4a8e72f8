"""Audits and migrations on rows made up for these tests, with their results written out."""

import datetime as dt

import pytest

from searchlake.operators.audit import date_coverage_report, date_detail_audit, row_counts_by_date
from searchlake.schemas import FACTS, PROGRESS

D = [dt.date(2025, 2, n) for n in range(1, 6)]
T = dt.datetime(2025, 3, 1, 9)


def fact(site, day, url, query="q", clicks=1):
    return site, day, url, query, 10, clicks, 1.0, T


@pytest.fixture
def facts(spark):
    return spark.createDataFrame([fact(1, D[0], "a"), fact(1, D[0], "a"), fact(1, D[0], "b"), fact(1, None, "a"),
                                  fact(2, D[0], "a"), fact(1, D[2], "a"), fact(1, D[2], None)], FACTS)


@pytest.fixture
def progress(spark):
    return spark.createDataFrame([(1, D[0], 5, False, T), (1, D[0], 4, True, T - dt.timedelta(1)), (1, D[1], 0, True, T),
                                  (1, D[2], 2, False, T), (1, D[2], 1, False, T)], PROGRESS)


def requested(spark):
    return spark.createDataFrame([(1, d) for d in D[:4]] + [(1, D[0])], "site_id long, data_date date")


def test_row_counts(facts):
    got = {(r.site_id, r.data_date, r.is_total): r.rows for r in row_counts_by_date(facts, "f").collect()}
    assert got == {(1, D[0], False): 3, (1, None, False): 1, (2, D[0], False): 1, (1, D[2], False): 2, (None, None, True): 7}
    assert [r.rows for r in row_counts_by_date(facts.limit(0), "f").collect()] == [0]


def test_date_coverage(spark, facts, progress):
    got = sorted(tuple(r)[1:5] + (r.status,) for r in date_coverage_report(requested(spark), facts, progress).collect())
    assert got == [(D[0], 3, 4, True, "OK"), (D[1], 0, 0, True, "NG"), (D[2], 2, 2, False, "OK"), (D[3], 0, None, None, "NG")]


def test_date_detail(spark, facts, progress):
    got = {r.data_date: tuple(r)[2:] for r in date_detail_audit(requested(spark), facts, progress).collect()}
    assert got == {D[0]: (4, 3, 1, 25.0, "merged", 3, 2, 1), D[1]: (0, 0, None, None, "no data", 0, 0, 0),
                   D[2]: (2, 2, 0, 0.0, "ok", 2, 1, 1), D[3]: (0, 0, None, None, "no data", 0, 0, 0)}
