"""The corpus operators applied to the tables of a folder; every function takes
``(spark, tables_dir)`` and covers all rows and whole texts."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.decontaminate import contained_items
from searchlake.llm.exact_substrings import remove_repeats
from searchlake.llm.host_quality import judge_by_host
from searchlake.llm.language_id import held_out, identify_languages, learn
from searchlake.llm.mixing import mix_documents
from searchlake.llm.sharding import shard_documents
from searchlake.llm.simhash import near_duplicate_groups
from searchlake.llm.token_counts import count_with_edits, read_ranks
from searchlake.llm.token_files import read_token_ids, write_token_ids
from searchlake.llm.url_rules import judge_urls
from searchlake.sources.workspace import shared_root

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    return (near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the documents that contain benchmark items."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its own text and by its source's failure rate."""
    return judge_by_host(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules on its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents into eight shards of equal bytes."""
    return (shard_documents(_table(spark, tables_dir, "documents"), n_shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of the documents to their target weights."""
    return mix_documents(_table(spark, tables_dir, "documents")).drop("source")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on the others."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut from every document the bytes that occur twice over 200 bytes."""
    return remove_repeats(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Count every document's tokens, before and after masking personal data.
    ``vocabulary`` is a ``.tiktoken`` file; the default lies in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_with_edits(_table(spark, tables_dir, "documents"), read_ranks(path))


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files in the shared folder, and
    read every document's place, length and checksum back from them. ``tokenizer`` is a
    JSON file; the default lies in ``TOKENIZER_DIR``."""
    path = f"{shared_root(spark)}/searchlake/token-ids-{uuid.uuid4().hex}"
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as definition:
        write_token_ids(_table(spark, tables_dir, "documents"), definition.read(), path)
    return read_token_ids(spark, path).select("doc_id", "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
