"""The run workspace: a catalog database under the cluster's shared folder.

Jobs that write (ingest, cleanup, migration, swap) keep their tables in a
database whose location lies in the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor loses nothing.
Tables are Parquet datasource tables; renames go through the catalog.
"""

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from searchlake.sources.tables import read_table


def shared_root(spark: SparkSession) -> str:
    """The folder for run data that the whole cluster shares:
    ``spark.checkpoint.dir``, else the SparkContext's checkpoint directory.
    Only a session without executors of its own (``local[n]``) may go without
    one; it gets a temporary folder, set for the rest of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[[^,]*\])?$", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="searchlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def utc_stamp(when: dt.datetime | None = None) -> str:
    """UTC time as yyyyMMddHHmmss, the suffix of backup tables."""
    when = when or dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc)
    return when.strftime("%Y%m%d%H%M%S")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared root and read it back:
    later steps start from the files, so neither a repeated use nor a lost
    executor computes it again. The folder stays for as long as its readers
    may need it; clear the shared root when no job runs."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/searchlake/stored/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A fresh catalog database for one run of a job.

    ``Workspace(spark, "daily_ingest")`` creates database
    ``searchlake_daily_ingest_<id>`` located at
    ``<shared root>/searchlake/daily_ingest-<id>``.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        run = f"{utc_stamp()}_{uuid.uuid4().hex[:8]}"
        self.database = f"searchlake_{job}_{run}".lower()
        self.location = f"{(root or shared_root(spark))}/searchlake/{job}-{run}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """A path inside the workspace for files that are not tables."""
        return f"{self.location}/_files/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new table ``name`` and return its full name."""
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(name))
        return self.table(name)

    def copy_from(self, tables_dir: str, name: str, partition_by: list[str] | None = None) -> str:
        """Copy table ``name`` from a folder of Parquet tables into the workspace."""
        return self.save(read_table(self.spark, tables_dir, name), name, partition_by)
