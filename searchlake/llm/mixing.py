"""Mix sources to target weights with a low-discrepancy schedule.

A mix is a row of slots of equally many words. Slot ``i`` belongs to the source
in whose share of [0, 1) the golden-ratio point ``i * phi`` falls, so every
stretch of the mix is close to the weights. The slots of a source, in order, take
the next words of its shuffled documents, from the start again when they are used
up."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.sources.workspace import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
SLOTS_A_TASK = 1 << 16
ROWS_A_BUCKET = 50_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
WORD = r"[^\x20\x09-\x0D]+"


class Source(NamedTuple):
    name: str | None
    size: int
    target: float


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[Source]:
    """Share the sum of all sizes by weight. Sources in code point order, null
    last, weigh ``weights`` in turn. A target stops at ``max_repeats`` times the
    source's size; the others share the excess by weight until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_names, left = {}, set(names), float(sum(sizes.values()))
    while open_names:
        share = left / sum(weight[s] for s in open_names)
        full = {s for s in open_names if share * weight[s] > max_repeats * sizes[s]}
        if not full:
            targets |= {s: share * weight[s] for s in open_names}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names -= full
    return [Source(s, sizes[s], targets[s]) for s in names]


def slot_schedule(spark, targets: list[float], block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, source_no, rank, words)``: which source fills each slot, the
    slot's rank among that source's, and its words.

    Every source gets its target to the word: slots beyond it are left out, and
    one closing slot for each source at the end takes what is still missing."""
    total = sum(targets)
    n_slots = int(total // block_words)
    edges = np.cumsum(np.array(targets) / total)[:-1] if total else np.zeros(0)
    edges = np.array([min(int(e * 2**64), 2**64 - 1) for e in edges], np.uint64)

    def fill(batches):
        for batch in batches:
            for task in batch.column(0).to_pylist():
                slots = np.arange(task * SLOTS_A_TASK, min((task + 1) * SLOTS_A_TASK, n_slots), dtype=np.uint64)
                source = np.searchsorted(edges, slots * GOLDEN, "right")
                order = np.argsort(source, kind="stable")
                first = np.searchsorted(source[order], source[order])
                within = np.empty(len(slots), np.int64)
                within[order] = np.arange(len(slots)) - first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slots), task)), pa.array(slots.astype(np.int64)),
                     pa.array(source.astype(np.int32)), pa.array(within)], ["task", "slot", "source_no", "within"])

    tasks = -(-n_slots // SLOTS_A_TASK)
    filled = stored(spark.range(tasks).mapInArrow(fill, "task long, slot long, source_no int, within long"), "slots")
    counts = filled.groupBy("source_no", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("task")) - F.col("n")
    quotas = spark.createDataFrame([(i, int(round(t))) for i, t in enumerate(targets)], "source_no int, wanted long")
    slots = (filled.join(counts.select("source_no", "task", before.alias("before")), ["source_no", "task"])
             .join(F.broadcast(quotas), "source_no")
             .select("slot", "source_no", (F.col("before") + F.col("within")).alias("rank"), "wanted")
             .where((F.col("rank") + 1) * block_words <= F.col("wanted")))
    held = slots.groupBy("source_no").agg(F.count("*").alias("rank"))
    closing = (quotas.join(held, "source_no", "left").fillna(0, "rank")
               .select((F.col("source_no") + n_slots).alias("slot"), "source_no", "rank",
                       (F.col("wanted") - F.col("rank") * block_words).alias("words")))
    return slots.select("slot", "source_no", "rank", F.lit(block_words).cast("long").alias("words")) \
                .unionByName(closing.where("words > 0"))


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_key() -> Column:
    """A document's place in its source's shuffled order."""
    return F.xxhash64(F.lit("mix"), "doc_id", "size")


def mix_documents(docs: DataFrame, source: str = "source", weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, ``source``):
    ``doc_id``, ``source``, ``size`` in words, ``source_size`` and ``target`` of its
    source, ``taken``, the words of it that the mix takes, repeats counted, and
    ``first_slot``, where it first comes in the mix (null: never).

    A null or empty text has no words and is never taken; a null source is a
    source of its own; other columns are ignored. Rows alike in doc_id, source and
    size are laid out one after another. The order depends on the documents alone,
    so reruns agree. The driver sees one row for each source."""
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", F.col(source).cast("string").alias("source"),
                               word_count().alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies")), "word-counts")
    found = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("size"),
                                        F.count("*").alias("n")).collect()
    sources = source_targets({r["source"]: r["size"] for r in found}, weights, max_repeats)
    slots = stored(slot_schedule(spark, [s.target for s in sources], block_words), "schedule")
    filled = slots.groupBy("source_no").agg(F.sum("words").alias("filled"), F.max("rank").alias("last_rank"))
    plan = (spark.createDataFrame([(i, *s) for i, s in enumerate(sources)],
                                  "source_no int, name string, source_size long, target double")
            .join(F.broadcast(filled), "source_no", "left").fillna(0, ["filled"]))

    bits = max(1, (sum(r["n"] for r in found) // ROWS_A_BUCKET).bit_length())
    key = shuffle_key()
    laid = (sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["name"])).drop("name")
            .withColumns({"key": key, "bucket": F.shiftright(key, 64 - bits), "run": F.col("size") * F.col("copies")}))
    sums = laid.groupBy("source_no", "bucket").agg(F.sum("run").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("n")
    within = F.sum("run").over(Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size")
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col("run")
    placed = (laid.withColumn("within", within)
              .join(sums.select("source_no", "bucket", before.alias("before")), ["source_no", "bucket"])
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
              .withColumn("start", F.col("before") + F.col("within") + F.col("copy") * F.col("size")))
    size, rounds = F.col("size"), F.expr("CASE WHEN source_size > 0 THEN filled DIV source_size ELSE 0 END")
    rest = F.col("filled") - rounds * F.col("source_size") - F.col("start")
    taken = rounds * size + F.greatest(F.lit(0), F.least(size, rest))
    rank = F.when(F.col("taken") > 0, F.least(F.expr(f"start DIV {block_words}"), F.col("last_rank")))
    return (placed.withColumn("taken", taken).withColumn("rank", rank)
            .join(slots.select("source_no", "rank", "slot"), ["source_no", "rank"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "taken", F.col("slot").alias("first_slot")))


def repeat_to_targets(docs: DataFrame, source: str = "source", weights=WEIGHTS,
                      max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, in whole documents: a
    document that the mix takes in part counts if it is taken by half or more.

    A source's documents are taken in the order of their shuffle key, so one last
    key for each source tells them apart, and no text is shuffled."""
    times = F.round(F.col("taken") / F.col("size")).cast("long")
    limits = (mix_documents(docs, source, weights, max_repeats).where("size > 0")
              .select(F.col("source").alias("name"), times.alias("times"), shuffle_key().alias("key"))
              .groupBy("name").agg(F.max(F.struct("times", "key")).alias("most"), F.min("times").alias("least")))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.col(source).cast("string").alias("source"),
                        word_count().alias("size"))
    times = F.when(shuffle_key() <= F.col("most.key"), F.col("most.times")).otherwise(F.col("least"))
    return (keyed.where("size > 0").join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("times", times).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("doc.*"))
