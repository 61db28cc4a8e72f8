"""Prepare a training corpus from a table of documents.

``run(spark, tables_dir)`` sends ``documents`` through ``STAGES``. Every stage
takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored as
Parquet in the cluster's shared folder and read again by the next, so a lost
executor costs one stage's work at most."""

from pyspark.sql import DataFrame, SparkSession

from searchlake.llm.decontaminate import without_items
from searchlake.llm.language_id import in_known_languages
from searchlake.llm.mixing import repeat_to_targets
from searchlake.llm.sharding import with_shard
from searchlake.llm.simhash import without_near_duplicates
from searchlake.sources.workspace import stored

N_SHARDS = 8


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language: null texts and those without a letter."""
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their targets."""
    return repeat_to_targets(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard."""
    return with_shard(docs, N_SHARDS)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its shards."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
