import datetime as dt

import pytest

from searchlake.operators.dates import explicit_date_range, in_window, trailing_date_window
from searchlake.schemas import SITES


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([(1, "https://a.test/", 25, 200, 3, 2, True),
                                  (2, "sc-domain:b.test", 25, 200, 0, 2, True),
                                  (3, "https://c.test/", 25, 200, 3, 3, False),
                                  (4, "https://d.test/", 25, 200, 1, 3, True)], SITES)


def test_trailing_window(sites):
    got = sorted((r.site_id, r.data_date.day)
                 for r in trailing_date_window(sites, "2024-01-06").collect())
    assert got == [(1, 2), (1, 3), (1, 4), (4, 3)]
    first_load = trailing_date_window(sites, dt.date(2024, 1, 6), days=365)
    assert first_load.where("site_id = 1").count() == 365


def test_window_as_filter(spark, sites):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in range(1, 7)] + [(1, None)],
                                 "site_id long, data_date date")
    kept = in_window(rows, trailing_date_window(sites, "2024-01-06"))
    assert sorted(r.data_date.day for r in kept.collect()) == [2, 3, 4]


def test_explicit_range_defaults_and_errors(spark):
    rows = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 10)] + [(None,)],
                                 "data_date date")
    days = lambda df: sorted(r.data_date.day for r in df.collect())
    assert days(explicit_date_range(rows, "2024-01-06")) == [4]
    assert days(explicit_date_range(rows, "2024-01-06", "2024-01-02", "2024-01-03")) == [2, 3]
    assert days(explicit_date_range(rows, "2024-01-06", "2024-01-05", "2024-01-03")) == []
    with pytest.raises(ValueError):
        explicit_date_range(rows, "2024-01-06", "2024-13-01")
