"""Response bodies made up for these tests, with faults in single records."""

import datetime as dt

from searchlake.schemas import LANDED_PAGES
from searchlake.sources.landed import decode_landed_pages, page_sizes, quarantine_malformed_rows

GOOD = '{"keys":["q","p"],"clicks":2,"impressions":3,"position":1.5}'
BODIES = {
    f'{{"rows":[{GOOD},{{"keys":"text","clicks":1}},7]}}': 3,
    '{"rows":"oops"}': 0,
    '{"rows":{"a":1}}': 0,
    '{"other":1}': 0,
    f'{{"rows":[{GOOD}]}} more': None,
    f'{{"rows":[{GOOD}]}}]': None,
    f'{{"rows":[{GOOD}]}},{{"rows":[]}}': None,
    "{'rows':[]}": None,
    "[1]": None,
    "null": None,
    "": None,
    f'{{"rows":[{GOOD}': None,
}


def landed(spark):
    rows = [(i, 1, dt.date(2025, 1, 1), 100 * i, 100, body, dt.datetime(2025, 1, 2)) for i, body in enumerate(BODIES)]
    return spark.createDataFrame([*rows, (99, 1, dt.date(2025, 1, 1), 9900, 100, None, None)], LANDED_PAGES)


def test_one_rule_for_sizes_records_and_quarantine(spark):
    pages = landed(spark)
    sizes = {r.fetch_id: (r.valid, r.n) for r in page_sizes(pages).collect()}
    assert sizes == {i: (n is not None, n) for i, n in enumerate(BODIES.values())} | {99: (False, None)}
    records = sorted(decode_landed_pages(pages).drop("site_id", "data_date").collect())
    assert [tuple(r) for r in records] == [(0, "q", "p", 2, 3, 1.5), (1, None, None, 1, 0, 0.0), (2, None, None, 0, 0, 0.0)]
    faults = {(r.fetch_id, r.element, r.reason) for r in quarantine_malformed_rows(pages).collect()}
    assert faults == {(0, 1, "short_keys"), (0, 2, "short_keys")} | {
        (i, -1, "bad_body") for i, (valid, _) in sizes.items() if not valid}
