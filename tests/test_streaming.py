import datetime as dt
import json

import pytest

from searchlake.operators import paging, progress
from searchlake.schemas import LANDED_PAGES, PROGRESS
from searchlake.sources.workspace import Workspace
from searchlake.streaming.progress_streams import (start_page_checkpoint_stream,
                                                   start_progress_status_stream)

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def body(rows):
    return json.dumps({"rows": [{"keys": [q, p], "clicks": c, "impressions": 10, "position": 2.0}
                                for q, p, c in rows]})


def land(spark, ws, name, batches, schema):
    """Write each batch as its own file, in arrival order."""
    folder = ws.folder(name)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def t(minute):
    return dt.datetime(2024, 1, 3, 0, minute)


PAGES = [
    [(1, 1, D1, 0, 2, body([("a", "https://s.test/x?1", 1), ("b", "https://s.test/y", 2)]), t(1))],
    [(2, 1, D1, 2, 2, body([("a", "https://s.test/x#f", 3)]), t(2)),
     (3, 1, D2, 0, 2, "{}", t(3))],
    [(4, 1, D1, 2, 2, body([("a", "https://s.test/x", 5)]), t(4))],   # refetch of a page
]


def test_progress_status_stream_matches_batch(spark):
    ws = Workspace(spark, "status_test")
    rows = [[(1, D1, 5, False, dt.datetime(2024, 1, 3, 9, 0))],
            [(1, D1, 7, True, dt.datetime(2024, 1, 3, 9, 1)), (1, None, 3, False, None)],
            [(1, D1, 9, False, dt.datetime(2024, 1, 4, 9, 0)),      # late, loses to completed
             (1, D2, 0, True, dt.datetime(2024, 1, 4, 9, 0))]]
    source = land(spark, ws, "progress", rows, PROGRESS)
    table = ws.table("status")
    start_progress_status_stream(spark, source, table, ws.folder("ckpt"), ws,
                                 max_files_per_trigger=1).awaitTermination()
    batch = progress.latest_status(spark.read.schema(PROGRESS).parquet(source))
    key = lambda r: (r.data_date is None, r.data_date or D1)
    spark.catalog.refreshTable(table)
    got = spark.table(table).select(*batch.columns)
    assert sorted(got.collect(), key=key) == sorted(batch.collect(), key=key)


def test_page_checkpoint_stream_matches_batch(spark):
    ws = Workspace(spark, "pages_test")
    source = land(spark, ws, "landed", PAGES, LANDED_PAGES)
    table = ws.table("checkpoints")
    start_page_checkpoint_stream(spark, source, table, ws.folder("ckpt"), ws,
                                 max_files_per_trigger=1).awaitTermination()
    batch = paging.page_checkpoints(paging.landed_page_scan(
        spark.read.schema(LANDED_PAGES).parquet(source)))
    spark.catalog.refreshTable(table)
    got = spark.table(table).select(*batch.columns)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_a_stream_without_its_state_refuses_to_start(spark):
    ws = Workspace(spark, "lost_state_test")
    source = land(spark, ws, "landed", PAGES[:1], LANDED_PAGES)
    start_page_checkpoint_stream(spark, source, ws.table("marks"), ws.folder("ckpt")).awaitTermination()
    with pytest.raises(ValueError, match="other_marks"):
        start_page_checkpoint_stream(spark, source, ws.table("other_marks"), ws.folder("ckpt"))
