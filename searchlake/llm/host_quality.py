"""Quality rules judged by document and by host: a host whose documents fail
too often loses its remaining documents too."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.text_arrays import NOT_SPACE, SpanHash, blocks, find_words, mixed, sequences
from searchlake.sources.workspace import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
IN_WORD_CHAR = NOT_SPACE.copy()
IN_WORD_CHAR[0x80:0xC0] = False  # UTF-8 continuation bytes add no code point


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries hold a value that occurs more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def count_block(block) -> list[np.ndarray]:
    """The five counts of ``COUNTS`` for each text of a block."""
    texts = len(block.offsets) - 1
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
    words, spans = find_words(block, NOT_SPACE), SpanHash(block.data)

    newlines = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1][np.diff(block.offsets) > 0], newlines + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends -= (block.data[ends - 1] == 10) if len(ends) else 0
    held = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[held], ends[held]
    text_of = np.searchsorted(block.offsets, starts, "right") - 1
    lines = mixed(spans(starts, ends) + text_of.astype(np.uint64))
    _, firsts = np.unique(lines, return_index=True)
    dup_lines = np.bincount(text_of, minlength=texts) - np.bincount(text_of[firsts], minlength=texts)

    text_of = words.text_of
    windows, at = sequences(words, spans(words.start, words.end), 3)
    at = at[_repeated(mixed(windows + text_of[at].astype(np.uint64)))]
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[at + k] = True
    return [np.diff(words.first), total(IN_WORD_CHAR[block.data]), total(IS_SYMBOL[block.data]),
            dup_lines, np.bincount(text_of[covered], minlength=texts)]


def rule_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the counts of ``COUNTS`` of each whole text."""
    def run(batches):
        for block in blocks(batches):
            counts = [pa.array(c.astype(np.int64)) for c in count_block(block)]
            yield pa.RecordBatch.from_arrays([block.rows.column(0), block.rows.column(1), *counts],
                                             ["doc_id", "host", *COUNTS])
    docs = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed`` and ``failure_rate``: each host's share
    of failed documents, shrunk toward the share usual among hosts.

    The beta prior is fitted to the hosts' own rates by their mean and variance;
    hosts that all fail alike leave no spread to fit, and the prior then weighs
    as much as the average host. A host with few documents stays near the mean."""
    hosts = (judged.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("spread"),
                      F.avg("n_docs").alias("usual")).first()
    mean, spread = prior["mean"] or 0.0, prior["spread"] or 0.0
    weight = mean * (1 - mean) / spread - 1 if spread else prior["usual"] or 1.0
    weight = max(weight, 1.0)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge_by_host(docs: DataFrame, host: str = "source", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the counts of ``COUNTS``,
    ``base_failed``, ``kept``, ``host`` and ``host_failure_rate``.

    A document fails by itself with under 50 words, or when over half of its
    words lie in three-word sequences that its text repeats. The others are kept
    unless their host's shrunk failure rate is above ``max_host_failures``. A
    null text has no words and fails. A null host has no rate: its documents are
    judged by themselves. Repeated rows count as often as they come."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words")
                                               > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = stored(rule_counts(docs, host).withColumn("base_failed", failed), "rule-counts")
    rates = host_failure_rates(judged).select("host", F.col("failure_rate").alias("host_failure_rate"))
    bad_host = F.coalesce(F.col("host_failure_rate") > max_host_failures, F.lit(False))
    return (judged.join(rates, "host", "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~bad_host).alias("kept"),
                    "host", "host_failure_rate"))
