"""Paged reads from sources made up for these tests."""

import datetime as dt
import json
import os

import pytest

from searchlake.operators.paging import answers_received
from searchlake.schemas import SITES
from searchlake.sources import paged
from searchlake.sources.landed import decode_landed_pages
from searchlake.sources.paged import date_requests, land_pages, source_pages
from searchlake.sources.workspace import Workspace

DAY = dt.date(2025, 3, 1)
RECORDS = {(1, DAY): 7, (1, DAY + dt.timedelta(1)): 6, (2, DAY): 0, (3, DAY): 2}  # records of each site and date


def fetch(site_id, data_date, start_row, row_limit):
    n = RECORDS.get((site_id, data_date), 0)
    rows = [{"keys": [f"q{i}", f"https://s{site_id}.test/{i}?pid={os.getpid()}"], "clicks": i, "impressions": 10}
            for i in range(start_row, min(n, start_row + row_limit))]
    return json.dumps({"rows": rows} if rows else {})


def requests(spark):
    sites = spark.createDataFrame([(1, None, 3, 9, 2, 2, True), (2, None, 0, 9, 2, 2, True)], SITES)
    dates = spark.createDataFrame([*RECORDS, *RECORDS], "site_id long, data_date date")
    return date_requests(dates, sites)


def test_every_record_arrives_once(spark):
    assert sorted(r.row_limit for r in requests(spark).collect()) == [3, 3, 25_000, 25_000]
    ws = Workspace(spark, "paged")
    land_pages(spark, requests(spark), fetch, ws.table("landed"))
    landed = spark.table(ws.table("landed"))
    assert landed.select("fetch_id").distinct().count() == landed.count()
    answers = sorted(tuple(r) for r in answers_received(landed).collect())
    assert answers == [(1, DAY, 0, 3, 3, 3, False), (1, DAY, 3, 3, 3, 12, False), (1, DAY, 6, 3, 1, 6, True),
                       (1, DAY + dt.timedelta(1), 0, 3, 3, 3, False), (1, DAY + dt.timedelta(1), 3, 3, 3, 12, False),
                       (1, DAY + dt.timedelta(1), 6, 3, 0, 0, True),
                       (2, DAY, 0, 25_000, 0, 0, True), (3, DAY, 0, 25_000, 2, 1, True)]
    raw = decode_landed_pages(landed).collect()
    assert sorted((r.site_id, r.data_date, r.row_index, r.query) for r in raw) == sorted(
        (*key, i, f"q{i}") for key, n in RECORDS.items() for i in range(n))
    assert not any(r.page.endswith(f"={os.getpid()}") for r in raw)  # executors fetched them all


def test_failed_requests_are_repeated(spark, tmp_path):
    def flaky(site_id, data_date, start_row, row_limit, failures):
        tries = tmp_path / f"{failures}-{site_id}-{data_date}-{start_row}"
        with tries.open("a") as f:
            f.write("x")
        if tries.stat().st_size <= failures:
            if failures % 2:
                return '["no object"]'
            raise OSError("no answer")
        return fetch(site_id, data_date, start_row, row_limit)

    pages = source_pages(spark, requests(spark), lambda *a: flaky(*a, 3), wait=0)
    assert pages.count() == 8
    with pytest.raises(Exception, match="failed 4 times"):
        source_pages(spark, requests(spark), lambda *a: flaky(*a, 1000), wait=0).count()


def test_few_tasks_write_to_a_date(spark, monkeypatch):
    monkeypatch.setattr(paged, "MOST_TASKS", 4)
    dates = spark.createDataFrame([(site, DAY + dt.timedelta(n), 3) for site in range(8) for n in range(5)],
                                  "site_id long, data_date date, row_limit int")
    ws = Workspace(spark, "few_files")
    land_pages(spark, dates, fetch, ws.table("landed"))
    landed = spark.table(ws.table("landed"))
    assert landed.select("site_id", "data_date").distinct().count() == 40
    assert len(landed.inputFiles()) <= 4 + 5


def test_no_dates(spark):
    assert source_pages(spark, requests(spark).limit(0), fetch).count() == 0
