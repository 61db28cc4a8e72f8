import datetime as dt

import pytest

from searchlake.operators.aggregate import (daily_search_aggregate, per_page_search_aggregate,
                                            shape_fact_rows)
from searchlake.sources.landed import decode_records

U = "https://shop.test/catalogue"
D = dt.date(2024, 1, 1)


def page(spark, bodies):
    return spark.createDataFrame([(1, D, s, b) for s, b in bodies],
                                 "site_id long, data_date date, start_row long, body string")


THREE_RECORDS = (
    '{"rows":[{"keys":["red kettle","%s/kettles?colour=red"],"clicks":4,"impressions":60,"position":4.0},'
    '{"keys":["teapot","%s/teapots"],"clicks":9,"impressions":90,"position":2.5},'
    '{"keys":["red kettle","%s/kettles?sort=price"],"clicks":1,"impressions":15,"position":1.0}]}' % (U, U, U))
EXTRA_ROW = '{"rows":[{"keys":["red kettle","%s/kettles#reviews"],"impressions":7}]}' % U


def result(df):
    return sorted((r.query, r.url, r.clicks, r.impressions, round(r.avg_position, 9))
                  for r in df.collect())


def test_three_records_become_two(spark):
    raw = decode_records(page(spark, [(0, THREE_RECORDS)]))
    assert result(daily_search_aggregate(raw)) == [
        ("red kettle", f"{U}/kettles", 5, 75, 2.5), ("teapot", f"{U}/teapots", 9, 90, 2.5)]


def test_missing_metrics_count_as_zero(spark):
    raw = decode_records(page(spark, [(0, THREE_RECORDS), (3, EXTRA_ROW)]))
    assert result(daily_search_aggregate(raw)) == [
        ("red kettle", f"{U}/kettles", 5, 82, round(5 / 3, 9)), ("teapot", f"{U}/teapots", 9, 90, 2.5)]


def test_per_page_keeps_page_boundaries(spark):
    raw = decode_records(page(spark, [(0, THREE_RECORDS), (3, EXTRA_ROW)]))
    per_page = per_page_search_aggregate(raw)
    got = sorted((r.page_start, r.query, r.url, r.clicks, r.impressions, r.avg_position)
                 for r in per_page.collect())
    assert got == [(0, "red kettle", f"{U}/kettles", 5, 75, 2.5), (0, "teapot", f"{U}/teapots", 9, 90, 2.5),
                   (3, "red kettle", f"{U}/kettles", 0, 7, 0.0)]
    day = daily_search_aggregate(raw).groupBy().sum("clicks", "impressions").first()
    pages = per_page.groupBy().sum("clicks", "impressions").first()
    assert tuple(day) == tuple(pages)


@pytest.mark.parametrize("body", ['{}', '{"rows":[]}', '{"rows":[{"keys":', 'not json'])
def test_empty_and_broken_bodies_give_no_rows(spark, body):
    assert decode_records(page(spark, [(0, body)])).count() == 0


def test_dirty_records(spark):
    body = ('{"extra":1,"rows":[{"keys":["a","p"],"clicks":10.0,"impressions":"4"},'
            '{"keys":["b"],"clicks":null,"position":null},{"clicks":2}]}')
    raw = decode_records(page(spark, [(50, body)])).orderBy("row_index").collect()
    assert [(r.row_index, r.query, r.page, r.clicks, r.impressions, r.position) for r in raw] == [
        (50, "a", "p", 10, 4, 0.0), (51, "b", None, 0, 0, 0.0), (52, None, None, 2, 0, 0.0)]


def test_null_keys_group_together(spark):
    body = '{"rows":[{"keys":["a"],"clicks":1},{"keys":["a"],"clicks":2},{"clicks":4}]}'
    got = daily_search_aggregate(decode_records(page(spark, [(0, body)])))
    assert sorted(((r.query or ""), r.url, r.clicks) for r in got.collect()) == [
        ("", None, 4), ("a", None, 3)]


def test_shape_stamps_tokyo_seconds(spark):
    raw = decode_records(page(spark, [(0, THREE_RECORDS)]))
    now = dt.datetime(2024, 1, 2, 23, 30, 15, 987000, tzinfo=dt.timezone.utc)
    facts = shape_fact_rows(daily_search_aggregate(raw), now).collect()
    assert {r.insert_time_japan for r in facts} == {dt.datetime(2024, 1, 3, 8, 30, 15)}
    assert list(facts[0].asDict()) == ["site_id", "data_date", "url", "query", "impressions",
                                       "clicks", "avg_position", "insert_time_japan"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aggregate_conserves_totals(spark, folder):
    import os

    from searchlake.sources.landed import decode_landed_pages
    from searchlake.sources.tables import Tables
    raw = decode_landed_pages(Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
                              .landed_pages)
    keys = ["site_id", "data_date"]
    before = raw.groupBy(*keys).sum("clicks", "impressions")
    after = daily_search_aggregate(raw).groupBy(*keys).sum("clicks", "impressions")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert before.count() > 0
