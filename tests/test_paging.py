import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from searchlake.operators import audit, paging
from searchlake.schemas import LANDED_PAGES

SITE = 3
FETCHED = dt.datetime(2024, 1, 8, 0, 0)


def body(n, empty="{}"):
    if n == 0:
        return empty
    return json.dumps({"rows": [{"keys": [f"q{i}", f"https://a.test/{i}"], "clicks": 1,
                                 "impressions": 2, "position": 1.0} for i in range(n)]})


def landed(spark, pages, row_limit=2):
    """pages: (fetch_id, day, start_row, n or raw body text)."""
    rows = [(f, SITE, dt.date(2024, 1, d), s, row_limit, b if isinstance(b, str) else body(b),
             FETCHED + dt.timedelta(minutes=f)) for f, d, s, b in pages]
    return spark.createDataFrame(rows, LANDED_PAGES)


PAGES = [(1, 4, 0, 2), (2, 4, 2, 1), (3, 3, 0, 2), (4, 3, 2, '{"rows": []}'), (5, 2, 0, 0),
         (6, 1, 0, 1)]


def test_checkpoints(spark):
    scan = paging.landed_page_scan(landed(spark, PAGES))
    got = sorted((r.data_date.day, r.start_row, r.record_position, r.is_date_completed)
                 for r in paging.page_checkpoints(scan).collect())
    assert got == [(1, 0, 1, True), (2, 0, 0, True), (3, 0, 2, False), (3, 2, 0, True),
                   (4, 0, 2, False), (4, 2, 3, True)]


@pytest.mark.parametrize("block_rows", [paging.BLOCK_ROWS, 1])
def test_budget(spark, block_rows):
    sites = spark.createDataFrame([(SITE, 3)], "site_id long, page_budget int")
    scan = paging.landed_page_scan(landed(spark, PAGES), block_rows=block_rows)
    kept = paging.budgeted_pages(scan, sites)
    assert sorted((r.data_date.day, r.start_row) for r in kept.collect()) == [(3, 0), (4, 0), (4, 2)]


def test_summary_counts_true_rows(spark):
    scan = paging.landed_page_scan(landed(spark, PAGES))
    skipped = spark.createDataFrame([(SITE, dt.date(2024, 1, 9))], "site_id long, data_date date")
    got = {(r.data_date.day if r.data_date else None, r.status): r.records
           for r in audit.run_summary(paging.page_checkpoints(scan), skipped).collect()}
    assert got == {(4, "fetched"): 3, (3, "fetched"): 2, (2, "fetched"): 0, (1, "fetched"): 1,
                   (9, "skipped"): 0, (None, "total"): 6}


def test_gaps_refetches_and_broken_bodies(spark):
    pages = [(1, 5, 0, 2), (2, 5, 4, 2),            # gap at 2: only the first page is read
             (3, 6, 0, '{"rows":[{"keys"'),          # broken first page: nothing read
             (4, 7, 0, '{"rows":[{"keys"'), (5, 7, 0, 2), (6, 7, 2, 0)]  # refetched later
    scan = {(r.data_date.day, r.start_row): (r.fetch_id, r.row_count, r.complete)
            for r in paging.landed_page_scan(landed(spark, pages)).collect()}
    assert scan == {(5, 0): (1, 2, False), (7, 0): (5, 2, True), (7, 2): (6, 0, True)}


def sequential_read(pages):
    """Brute-force reader over {start_row: (fetch_id, n, row_limit)} of one date:
    [(start_row, n, pages read before, non-empty pages read before)], completed."""
    out, offset, nonempty = [], 0, 0
    while offset in pages:
        fetch_id, n, limit = pages[offset]
        out.append((offset, n, len(out), nonempty))
        nonempty += n > 0
        if n < limit:
            return out, True
        offset += n
    return out, False


def random_dates(rnd, overlapping):
    rows, expected, fid = [], {}, 0
    for day in range(1, 13):
        meta, offset = {}, 0
        if overlapping:
            starts = set(rnd.sample(range(0, 16), rnd.randint(1, 8)) + [0])
        else:
            starts = []
            while offset < 24 and rnd.random() < 0.9:
                starts.append(offset)
                offset += rnd.choice([4, 4, 4, 3, 0, 6])
        for s in sorted(set(starts)):
            fid += 1
            nxt = [t for t in starts if t > s]
            room = (min(nxt) - s) if (nxt and not overlapping) else 4
            n = rnd.choice([0, 1, 2, 3, 4, 4, 4]) if overlapping else min(4, room)
            meta[s] = (fid, n, 4)
            rows.append((fid, day, s, n if rnd.random() > 0.05 else '{"rows":['))
            if isinstance(rows[-1][3], str):
                del meta[s]
        read, done = sequential_read(meta)
        for s, n, idx, ne in read:
            expected[(day, s)] = (n, idx, ne, done)
    return rows, expected


@pytest.mark.parametrize("overlapping", [False, True])
@pytest.mark.parametrize("block_rows", [paging.BLOCK_ROWS, 3])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scan_matches_sequential_read(spark, seed, block_rows, overlapping):
    rows, expected = random_dates(random.Random(seed), overlapping)
    scan = paging.landed_page_scan(landed(spark, rows, row_limit=4), block_rows=block_rows)
    got = {(r.data_date.day, r.start_row): (r.row_count, r.chain_index, r.nonempty_before,
                                            r.complete) for r in scan.collect()}
    assert got == expected


def test_long_read_over_overlapping_pages(spark):
    """500 full pages, and as many that start between them and are never asked for."""
    pages = [(i, 1, 2 * i, 2) for i in range(500)] + [(500 + i, 1, 2 * i + 1, 2) for i in range(500)]
    meta = paging.page_metadata(landed(spark, [*pages, (1000, 1, 1000, 1)]))
    read = sorted(paging.follow_pages(meta).select("start_row", "chain_index", "complete").collect())
    assert [tuple(r) for r in read] == [(2 * i, i, True) for i in range(501)]


def test_scan_plan_keeps_bodies_out_of_windows(spark):
    scan = paging.landed_page_scan(landed(spark, PAGES))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window " in line or "Window [" in line]
    assert windows and not any("body" in line for line in windows)
    assert scan.where(F.col("row_count") > 0).count() == 4


def test_gap_report(spark):
    pages = [(1, 5, 0, 2), (2, 5, 4, 2),            # page at 2 never landed
             (3, 6, 0, '{"rows":[{"keys"'),          # first page cut off mid-text
             (4, 7, 0, 2), (5, 7, 2, 1)]             # complete: not reported
    got = sorted((r.data_date.day, r.read_pages, r.read_rows, r.next_offset, r.reason)
                 for r in paging.page_gap_report(landed(spark, pages)).collect())
    assert got == [(5, 1, 2, 2, "missing page"), (6, 0, 0, 0, "unparsable page")]
