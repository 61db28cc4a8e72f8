"""Streaming ingest: landed pages arrive as files; every touched date that
was pending when the stream started is recomputed from all of its pages.

Each micro-batch, in ``foreachBatch``:

1. appends its landed rows to the stream's landed table, partitioned by
   date (a replayed batch only repeats rows, which the latest-landing choice
   absorbs);
2. recomputes the daily aggregate of every touched pending date from all of
   that date's landed pages, so a date split over batches ends with the
   same rows as one batch;
3. replaces those dates' facts (idempotent);
4. appends one progress checkpoint per page read for those dates, exactly
   once per batch id (see ``IngestStream``).

No page budget applies and no state store is needed: the landed table is
the state, and each batch reads only the partitions of its own dates.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlake import schemas
from searchlake.functions.clock import ntz_literal, tokyo_wall_clock
from searchlake.functions.ranking import KEYS
from searchlake.operators import aggregate, paging, progress
from searchlake.operators.dates import in_dates
from searchlake.sources import sinks
from searchlake.sources.landed import decode_landed_pages
from searchlake.sources.workspace import stored
from searchlake.streaming.state import require_state


def batch_dates(batch: DataFrame) -> list:
    """The distinct data_date values of one micro-batch (a short list)."""
    return [r[0] for r in batch.select("data_date").distinct().collect()]


class IngestStream:
    """Tables and the batch function of one streaming ingest.

    Every batch id gets one clock value, recorded before anything is
    written, so a replayed batch stamps the same rows.  The batch's progress
    rows are appended only when the log does not already hold exactly them;
    a partial earlier append is rewritten away first.  Together with the
    idempotent fact write this makes a restart at any point end in the same
    tables as an uninterrupted run.

    The state lies in tables named after the fact table, so a new process
    goes on where the last one stopped. Run one such stream per fact table.
    """

    def __init__(self, spark: SparkSession, fact_table: str, progress_table: str):
        self.spark = spark
        self.fact_table = fact_table
        self.progress_table = progress_table
        self.landed_table, self.completed_table, self.batches_table = self.state_tables(fact_table)
        if not sinks.table_exists(spark, self.completed_table):
            done = progress.completed_pairs(sinks.read_progress(spark, progress_table))
            done.write.format("parquet").saveAsTable(self.completed_table)
        if not sinks.table_exists(spark, self.landed_table):
            (spark.createDataFrame([], schemas.LANDED_PAGES)
             .write.format("parquet").partitionBy("data_date")
             .saveAsTable(self.landed_table))
        if not sinks.table_exists(spark, self.batches_table):
            (spark.createDataFrame([], "batch_id long, now timestamp_ntz, done boolean")
             .write.format("parquet").saveAsTable(self.batches_table))

    @staticmethod
    def state_tables(fact_table: str) -> list[str]:
        """The landed pages, the dates completed before the first start, and the batches."""
        return [f"{fact_table}_stream_{name}" for name in ("landed", "completed_at_start", "batches")]

    def batch_clock(self, spark: SparkSession, batch_id: int) -> tuple[dt.datetime, bool]:
        """The batch's recorded clock and whether its progress rows are in,
        recording a new clock (later than every earlier one) on first sight."""
        spark.catalog.refreshTable(self.batches_table)
        seen = spark.table(self.batches_table)
        mine = seen.where(F.col("batch_id") == batch_id).agg(
            F.max("now").alias("now"), F.max(F.col("done").cast("int")).alias("done")).first()
        if mine["now"] is not None:
            return mine["now"], bool(mine["done"])
        latest = seen.agg(F.max("now")).first()[0]
        now = tokyo_wall_clock(dt.datetime.now(dt.timezone.utc))
        if latest is not None and now <= latest:
            now = latest + dt.timedelta(seconds=1)
        self._record(spark, batch_id, now, False)
        return now, False

    def _record(self, spark: SparkSession, batch_id: int, now: dt.datetime, done: bool) -> None:
        (spark.createDataFrame([(batch_id, now, done)], "batch_id long, now timestamp_ntz, done boolean")
         .write.insertInto(self.batches_table))

    def store(self, spark: SparkSession, batch: DataFrame, batch_id: int):
        """Land the batch and replace the facts of its pending dates; returns
        the pages of those dates and the batch clock."""
        now, done = self.batch_clock(spark, batch_id)
        landed_cols = spark.table(self.landed_table).columns
        batch.select(*landed_cols).write.insertInto(self.landed_table)
        spark.catalog.refreshTable(self.landed_table)
        touched = (batch.select(*KEYS).distinct()
                   .join(spark.table(self.completed_table), KEYS, "left_anti"))
        pages = (spark.table(self.landed_table)
                 .where(in_dates(batch_dates(batch)))
                 .select(*schemas.LANDED_PAGES.fieldNames())
                 .join(touched, KEYS, "left_semi"))
        facts = stored(aggregate.shape_fact_rows(
            aggregate.daily_search_aggregate(decode_landed_pages(pages)), now), "batch-facts")
        sinks.write_fact_partitions(spark, facts, self.fact_table, replaced=touched)
        return pages, touched, now, done

    def append_checkpoints(self, spark: SparkSession, pages: DataFrame, touched: DataFrame,
                           now: dt.datetime) -> None:
        """Append the batch's checkpoints unless the log already holds them."""
        checkpoints = paging.page_checkpoints(paging.landed_page_scan(pages))
        expected = checkpoints.count()
        mine = F.col("updated_at") == ntz_literal(now)
        log = sinks.read_progress(spark, self.progress_table)
        present = log.join(touched, KEYS, "left_semi").where(mine).count()
        if present == expected:
            return
        if present:
            sinks.replace_table(spark, self.progress_table,
                                log.join(touched.withColumn("_t", F.lit(True)), KEYS, "left")
                                .where(~(F.coalesce("_t", F.lit(False)) & mine))
                                .select(*log.columns))
        sinks.append_progress(spark, checkpoints, self.progress_table, now)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The stream runs in its own session; reading through it sees the
        # tables as this batch's own writes left them.
        spark = batch.sparkSession
        pages, touched, now, done = self.store(spark, batch, batch_id)
        if not done:
            self.append_checkpoints(spark, pages, touched, now)
            self._record(spark, batch_id, now, True)


def start_ingest_stream(spark: SparkSession, source_dir: str, fact_table: str,
                        progress_table: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest over Parquet files of landed pages in ``source_dir``."""
    require_state(spark, checkpoint_dir, *IngestStream.state_tables(fact_table))
    job = IngestStream(spark, fact_table, progress_table)
    reader = spark.readStream.schema(schemas.LANDED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(job.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
