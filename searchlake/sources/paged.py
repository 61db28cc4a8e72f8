"""Read whole dates from a source that answers one page per request.

The caller supplies the request as a function; executors call it. A date is read from
offset 0 on: the next offset is the last one plus the records received, and an answer
with fewer records than asked for ends the date. Every answer, also an empty one, becomes
a row in the form of ``landed_pages``.
"""

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.schemas import LANDED_PAGES

DEFAULT_ROW_LIMIT = 25_000
MOST_TASKS = 1_000
REPEATS = 3

Fetch = Callable[[int, dt.date, int, int], str]


class DateRequest(NamedTuple):
    site_id: int
    data_date: dt.date
    row_limit: int


def count_records(body: str) -> int:
    """The records of an answer; one that is no JSON object is an error."""
    answer = json.loads(body)
    if not isinstance(answer, dict):
        raise ValueError("the answer is not a JSON object")
    rows = answer.get("rows")
    return len(rows) if isinstance(rows, list) else 0


def ask(fetch: Fetch, request: DateRequest, start_row: int, wait: float) -> tuple[str, int]:
    """One answer and its number of records. A failed request is repeated up to
    ``REPEATS`` times, after a pause that doubles each time; then it fails the run."""
    for repeat in range(REPEATS + 1):
        try:
            body = fetch(request.site_id, request.data_date, start_row, request.row_limit)
            return body, count_records(body)
        except Exception as error:
            if repeat == REPEATS:
                raise RuntimeError(f"site {request.site_id}, {request.data_date}, offset {start_row}: "
                                   f"the request failed {REPEATS + 1} times") from error
            time.sleep(wait * 2 ** repeat)
    raise AssertionError


def read_date(fetch: Fetch, request: DateRequest, wait: float) -> Iterator[pa.RecordBatch]:
    start_row, n = 0, request.row_limit
    while n >= request.row_limit:
        body, n = ask(fetch, request, start_row, wait)
        yield pa.RecordBatch.from_pylist([{
            "fetch_id": uuid.uuid4().int >> 65, "site_id": request.site_id, "data_date": request.data_date,
            "start_row": start_row, "row_limit": request.row_limit, "body": body,
            "fetched_at": dt.datetime.now(dt.timezone.utc)}], ANSWER)
        start_row += n


ANSWER = pa.schema([("fetch_id", pa.int64()), ("site_id", pa.int64()), ("data_date", pa.date32()),
                    ("start_row", pa.int64()), ("row_limit", pa.int32()), ("body", pa.string()),
                    ("fetched_at", pa.timestamp("us", "UTC"))])


def date_requests(dates: DataFrame, sites: DataFrame) -> DataFrame:
    """``dates`` (site_id, data_date) with the page size to ask for: the site's, or
    ``DEFAULT_ROW_LIMIT`` if the site is unknown or has none of at least 1."""
    limit = F.when(F.col("row_limit") >= 1, F.col("row_limit")).otherwise(F.lit(DEFAULT_ROW_LIMIT))
    return (dates.select("site_id", "data_date").distinct().join(sites.select("site_id", "row_limit"), "site_id", "left")
            .select("site_id", "data_date", limit.cast("int").alias("row_limit")))


def source_pages(spark: SparkSession, requests: DataFrame, fetch: Fetch, wait: float = 1.0) -> DataFrame:
    """All answers for ``requests`` (site_id, data_date, row_limit) as rows of
    ``landed_pages``. Up to ``MOST_TASKS`` tasks read them, or one for each core if there are
    more; each has a run of neighbouring dates, so that few tasks write to one date's partition.

    Every use of the result asks the source again: store it first, as ``land_pages`` does."""
    wanted = requests.select(*DateRequest._fields)
    tasks = max(1, min(wanted.count(), max(MOST_TASKS, spark.sparkContext.defaultParallelism)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield from read_date(fetch, DateRequest(**request), wait)

    return wanted.repartitionByRange(tasks, "data_date", "site_id").mapInArrow(read, LANDED_PAGES)


def land_pages(spark: SparkSession, requests: DataFrame, fetch: Fetch, table: str, wait: float = 1.0) -> None:
    """Read the requested dates and add all answers to ``table``, which is created if
    missing. One write lands them: a run that fails adds nothing."""
    pages = source_pages(spark, requests, fetch, wait)
    if spark.catalog.tableExists(table):
        pages.select(*spark.table(table).columns).write.insertInto(table)
    else:
        pages.write.format("parquet").partitionBy("data_date").saveAsTable(table)
