"""Landed pages made up for these tests, some of them landed again."""

import datetime as dt
import json
import os

import pytest

from searchlake.schemas import LANDED_PAGES
from searchlake.sources import landed
from searchlake.sources.landed import current_landings, decode_landed_pages, quarantine_malformed_rows, rows_without_faults

DAY = dt.date(2025, 3, 1)


def record(i, **fields):
    return {"keys": [f"q{i}", f"https://a.test/{i}"], "clicks": i, "impressions": 9, "position": 1.0} | fields


def landing(fetch_id, start, records, day=1, body=None):
    return fetch_id, 1, DAY, start, 2, body or json.dumps({"rows": records}), dt.datetime(2025, 3, 2, day)


LANDINGS = [
    landing(1, 0, [record(0), record(1)]), landing(2, 0, [record(10), record(1)], day=3),  # landed again later
    landing(3, 2, [record(2)], day=5), landing(3, 2, [record(2)], day=5),  # the same row twice
    landing(4, 4, [record(4, clicks=-1), record(5)]), landing(5, 4, [record(4), record(5)]),  # one time, larger id wins
]


def written(spark, folder, rows):
    spark.createDataFrame(rows, LANDED_PAGES).repartition(3).write.parquet(os.path.join(folder, "landed"))
    return spark.read.parquet(os.path.join(folder, "landed"))


@pytest.mark.parametrize("most", [1 << 18, 1])
def test_latest_landings_of_files_and_of_other_rows(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(landed, "MOST_REPLACED", most)
    for pages in (written(spark, str(tmp_path), LANDINGS), spark.createDataFrame(LANDINGS, LANDED_PAGES)):
        assert sorted(r.fetch_id for r in current_landings(pages).collect()) == [2, 3, 5]
        assert current_landings(pages).columns == pages.columns
        assert sorted(r.row_index for r in decode_landed_pages(pages).collect()) == [0, 1, 2, 4, 5]


def test_bodies_are_parsed_once_and_do_not_move(spark, tmp_path):
    plan = decode_landed_pages(written(spark, str(tmp_path), LANDINGS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and " Exchange " not in plan and "SortAggregate" not in plan


def test_unreadable_page_takes_no_records_from_the_page_before(spark):
    pages = spark.createDataFrame([landing(1, 0, [record(0), record(1)]), landing(2, 2, None, body='{"rows":[{'),
                                   landing(3, 4, [record(4, clicks=None), record(5)])], LANDED_PAGES)
    faults = quarantine_malformed_rows(pages)
    assert sorted((r.fetch_id, r.element, r.reason) for r in faults.collect()) == [(2, -1, "bad_body"), (3, 0, "null_metric")]
    clean = rows_without_faults(pages, faults)
    assert sorted((r.row_index, r.query) for r in clean.collect()) == [(0, "q0"), (1, "q1"), (5, "q5")]
    assert clean.columns == decode_landed_pages(pages).columns
