"""Repairs of the fact table and runs day after day on the same tables."""

import datetime as dt
import json
import os

import pytest

from searchlake.plans import repair
from tests.compare import assert_same

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 2, 1, 9)
LANDED = ("fetch_id long, site_id long, data_date date, start_row long, row_limit int, body string, "
          "fetched_at timestamp")


def day(n):
    return dt.date(2024, 1, n)


def page(fetch_id, date, start_row, queries, landed_on):
    """A made-up response with one record for each query; it lands at noon UTC."""
    body = {"rows": [{"keys": [q, "https://a.example/"], "clicks": 1, "impressions": 2, "position": 1.0} for q in queries]}
    return (fetch_id, 1, day(date), start_row, 2, json.dumps(body), dt.datetime(2024, 1, landed_on, 12, tzinfo=UTC))


def fact(date, query, clicks=1, url="https://a.example/"):
    return (1, date and day(date), url, query, 2, clicks, 1.0, dt.datetime(2024, 1, 20))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(repair.expected_sql()))
def test_matches_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(repair, name)(spark, tables), tables, repair.expected_sql()[name])
