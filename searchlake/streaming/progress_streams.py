"""Streaming views of the progress state.

``start_progress_status_stream`` keeps each date's first-ranked progress row
current as progress rows arrive: a streaming aggregate whose state holds one
ranking struct per (site_id, data_date), so a late row for an old date still
updates that date and no watermark is needed.

``start_page_checkpoint_stream`` keeps the checkpoints implied by landed
pages current: a table holds the latest landing's metadata per page (no
bodies), and every batch rescans only the dates it touches.

Both replace only the partitions of the dates a batch touches, restart from
their checkpoint and rewrite the same rows when a batch is replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlake import schemas
from searchlake.functions.ranking import KEYS, rank_struct
from searchlake.operators import paging
from searchlake.operators.dates import in_dates
from searchlake.sources.landed import PAGE_KEYS, page_sizes
from searchlake.sources.sinks import drop_emptied
from searchlake.sources.workspace import Workspace
from searchlake.streaming.ingest_stream import batch_dates
from searchlake.streaming.state import require_state


def latest_status_stream(progress_rows: DataFrame) -> DataFrame:
    """The streaming aggregate: first-ranked row per (site_id, data_date)."""
    payload = ["record_position", "is_date_completed", "updated_at"]
    return (progress_rows.groupBy(*KEYS).agg(F.max(rank_struct(progress_rows, payload)).alias("_b"))
            .select(*KEYS, *[F.col(f"_b._v_{c}").alias(c) for c in payload]))


class ProgressStatusStream:
    """Merges each micro-batch's updated statuses into a status table
    partitioned by data_date: the touched dates' partitions are rewritten
    with their other sites' rows plus the updates, so a batch costs in
    proportion to the dates it touches, and a replay rewrites the same rows.
    """

    def __init__(self, spark: SparkSession, ws, status_table: str):
        self.ws = ws
        self.status_table = status_table
        if not spark.catalog.tableExists(status_table):
            (spark.createDataFrame([], schemas.PROGRESS).write.format("parquet")
             .partitionBy("data_date").option("partitionOverwriteMode", "dynamic")
             .saveAsTable(status_table))

    def process(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        spark.catalog.refreshTable(self.status_table)
        current = (spark.table(self.status_table).where(in_dates(batch_dates(updates)))
                   .select(*schemas.PROGRESS.fieldNames()))
        dates = updates.select(F.col("data_date").alias("_d")).distinct()
        same_date = current["data_date"].eqNullSafe(dates["_d"])
        touched = current.join(dates, same_date, "left_semi")
        keys = updates.select("site_id", F.col("data_date").alias("_d"))
        same_key = ((touched["site_id"] == keys["site_id"])
                    & touched["data_date"].eqNullSafe(keys["_d"]))
        kept = touched.join(keys, same_key, "left_anti")
        merged = kept.unionByName(updates.select(*schemas.PROGRESS.fieldNames()))
        staged = self.ws.table(f"stream_status_batch_{batch_id}")
        merged.write.format("parquet").mode("overwrite").saveAsTable(staged)
        cols = spark.table(self.status_table).columns
        spark.table(staged).select(*cols).write.insertInto(self.status_table, overwrite=True)
        spark.sql(f"DROP TABLE {staged}")


def start_progress_status_stream(spark: SparkSession, source_dir: str, status_table: str,
                                 checkpoint_dir: str, ws=None,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep ``status_table`` equal to ``latest_status`` of the progress rows
    arriving in ``source_dir``; ``ws`` (a Workspace) holds per-batch staging."""
    require_state(spark, checkpoint_dir, status_table)
    job = ProgressStatusStream(spark, ws or Workspace(spark, "progress_status"), status_table)
    reader = spark.readStream.schema(schemas.PROGRESS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = latest_status_stream(reader.parquet(source_dir))
    writer = (status.writeStream.outputMode("update").foreachBatch(job.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class PageCheckpointStream:
    """Incremental checkpoints of landed pages arriving as a stream.

    Two tables partitioned by data_date hold the state: the latest landing's
    metadata of every page, and the checkpoints.  Each micro-batch merges its
    pages into the metadata of the dates it touches, rescans only those dates,
    for all sites, and replaces their partitions in both tables, so a batch
    costs in proportion to the dates it touches and a replayed batch rewrites
    the same rows.
    """

    def __init__(self, spark: SparkSession, ws, out_table: str):
        self.ws = ws
        self.out_table = out_table
        self.meta_table = self.metadata_table(out_table)
        if not spark.catalog.tableExists(self.meta_table):
            self._create(spark, self.meta_table, _META_SCHEMA)
        if not spark.catalog.tableExists(out_table):
            self._create(spark, out_table, _CHECKPOINT_SCHEMA)

    @staticmethod
    def metadata_table(out_table: str) -> str:
        return f"{out_table}_page_metadata"

    def _create(self, spark, table, schema):
        (spark.createDataFrame([], schema).write.format("parquet")
         .partitionBy("data_date").option("partitionOverwriteMode", "dynamic")
         .saveAsTable(table))

    def _replace(self, spark, rows: DataFrame, table: str) -> None:
        cols = spark.table(table).columns
        rows.select(*cols).hint("rebalance", "data_date").write.insertInto(table, overwrite=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.catalog.refreshTable(self.meta_table)
        arrived = page_sizes(batch, ("fetched_at",))
        known = spark.table(self.meta_table).where(in_dates(batch_dates(batch)))
        merged = (known.select(*_META_COLUMNS).unionByName(arrived.select(*_META_COLUMNS))
                  .groupBy(*PAGE_KEYS)
                  .agg(F.max(F.struct("fetched_at", "fetch_id", "row_limit", "valid", "n"))
                       .alias("_b"))
                  .select(*PAGE_KEYS, *[F.col(f"_b.{c}").alias(c)
                                        for c in ("fetched_at", "fetch_id", "row_limit",
                                                  "valid", "n")]))
        staged = self.ws.table(f"stream_pages_batch_{batch_id}")
        merged.write.format("parquet").mode("overwrite").saveAsTable(staged)
        pages = spark.table(staged)
        self._replace(spark, pages, self.meta_table)
        checkpoints = paging.page_checkpoints(paging.scan_pages(pages))
        self._replace(spark, checkpoints, self.out_table)
        drop_emptied(spark, self.out_table, pages, checkpoints)
        spark.sql(f"DROP TABLE {staged}")


_META_COLUMNS = ["site_id", "data_date", "start_row", "fetched_at", "fetch_id", "row_limit",
                 "valid", "n"]
_META_SCHEMA = ("site_id long, data_date date, start_row long, fetched_at timestamp, "
                "fetch_id long, row_limit int, valid boolean, n long")
_CHECKPOINT_SCHEMA = ("site_id long, data_date date, start_row long, record_position long, "
                      "is_date_completed boolean")


def start_page_checkpoint_stream(spark: SparkSession, source_dir: str, out_table: str,
                                 checkpoint_dir: str, ws=None,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep ``out_table`` equal to the checkpoints of all landed pages in
    ``source_dir``; ``ws`` (a Workspace) holds per-batch staging."""
    require_state(spark, checkpoint_dir, out_table, PageCheckpointStream.metadata_table(out_table))
    job = PageCheckpointStream(spark, ws or Workspace(spark, "page_checkpoints"), out_table)
    reader = spark.readStream.schema(schemas.LANDED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.foreachBatch(job.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
