"""A progress log that grows by small files only.

Cleaning the log deletes nothing at once. It adds a mark: rows present by then are read
as the cleanup with the mark's threshold leaves them. As thresholds only rise, the latest
mark stands for all before it. Every load has a number, so rows added after a mark are
not touched by it.

When the small files have become many, the rows that are still visible are written
together as the next generation, and a mark makes it the current one in one step. The
generation before stays for readers that still use it; the one before that is emptied.
One writer at a time."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.clock import cleanup_threshold, ntz_literal
from searchlake.operators.progress import prune_progress_history, purge_position_markers
from searchlake.schemas import PROGRESS, PROGRESS_COLUMNS
from searchlake.sources.versions import stored_table

MOST_FILES = 32


class Mark(NamedTuple):
    """Rows of ``generation`` up to ``load`` are cleaned with ``threshold``."""

    generation: int
    load: int
    threshold: dt.datetime


def is_growing_log(spark: SparkSession, table: str) -> bool:
    return "generation" in spark.table(table).columns


def _with_load(rows: DataFrame, load: int) -> DataFrame:
    return rows.select(*PROGRESS_COLUMNS, F.lit(load).cast("long").alias("load"), F.lit(None).cast("timestamp_ntz").alias("threshold"))


def _mark_row(spark: SparkSession, load: int, threshold: dt.datetime) -> DataFrame:
    empty = [F.lit(None).cast(PROGRESS[c].dataType).alias(c) for c in PROGRESS_COLUMNS]
    return spark.range(0, 1, 1, 1).select(*empty, F.lit(load).cast("long").alias("load"), ntz_literal(threshold).alias("threshold"))


def _insert(rows: DataFrame, table: str, generation: int) -> None:
    rows.withColumn("generation", F.lit(generation)).write.insertInto(table)


def _empty(spark: SparkSession, table: str, generation: int) -> None:
    none = ", ".join(["NULL"] * (len(spark.table(table).columns) - 1))
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (generation = {generation}) SELECT {none} LIMIT 0")


def create_growing_log(spark: SparkSession, table: str, rows: DataFrame | None = None) -> None:
    rows = spark.createDataFrame([], PROGRESS) if rows is None else rows
    (_with_load(rows, 1).unionByName(_mark_row(spark, 0, dt.datetime(1900, 1, 1))).withColumn("generation", F.lit(0))
     .coalesce(1).write.format("parquet").partitionBy("generation").saveAsTable(table))


def current_mark(spark: SparkSession, table: str) -> Mark:
    spark.catalog.refreshTable(table)
    latest = F.max(F.struct("generation", "load", "threshold"))
    return Mark(*spark.table(table).where("threshold IS NOT NULL").agg(latest).first()[0])


def _visible(spark: SparkSession, table: str, mark: Mark) -> DataFrame:
    rows = spark.table(table).where((F.col("generation") == mark.generation) & F.col("threshold").isNull()).drop("generation")
    marked = rows.where(F.col("load") <= mark.load)
    cleaned = prune_progress_history(purge_position_markers(marked, mark.threshold), mark.threshold)
    return cleaned.unionByName(rows.where(F.col("load") > mark.load))


def read_growing_log(spark: SparkSession, table: str) -> DataFrame:
    return _visible(spark, table, current_mark(spark, table)).select(*PROGRESS_COLUMNS)


def add_to_log(spark: SparkSession, table: str, rows: DataFrame | None = None, cleaned_at=None) -> None:
    """Clean the log as of ``cleaned_at``, if given, then add ``rows``, both in one write
    whose size depends on ``rows`` alone."""
    table = stored_table(spark, table)
    mark = current_mark(spark, table)
    new = []
    if cleaned_at is not None:
        threshold = cleanup_threshold(cleaned_at)
        if threshold < mark.threshold:  # the clock went back: settle what the earlier mark hides
            mark = join_log_files(spark, table)
        mark = mark._replace(load=mark.load + 1, threshold=threshold)
        new.append(_mark_row(spark, mark.load, threshold))
    if rows is not None:
        new.append(_with_load(rows, mark.load + 1))
    if new:
        _insert(new[0].unionByName(new[-1]) if len(new) == 2 else new[0], table, mark.generation)


def join_log_files(spark: SparkSession, table: str) -> Mark:
    """Write the visible rows together as the next generation."""
    table = stored_table(spark, table)
    mark = current_mark(spark, table)
    following = mark._replace(generation=mark.generation + 1)
    _empty(spark, table, following.generation)  # it has rows if an earlier attempt stopped
    _insert(_visible(spark, table, mark), table, following.generation)
    _insert(_mark_row(spark, mark.load, mark.threshold), table, following.generation)
    if mark.generation:
        _empty(spark, table, mark.generation - 1)
    return following


def keep_log_small(spark: SparkSession, table: str, most_files: int = MOST_FILES) -> bool:
    """Join the log's files if its current generation has more than ``most_files``."""
    table = stored_table(spark, table)
    generation = current_mark(spark, table).generation
    many = len(spark.table(table).where(F.col("generation") == generation).inputFiles()) > most_files
    if many:
        join_log_files(spark, table)
    return many
