"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in
few bits, found in one table of halfway fingerprints and joined to groups."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from searchlake.llm.components import components
from searchlake.sources.workspace import stored

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    n = min(shingle_words, len(words))
    starts = (ends - lengths)[:len(words) - n + 1].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts, (ends[n - 1:] - 1).tolist())], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    # Eight counters to a machine word: 255 rows can't overflow a counter.
    counts = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255))
    ones = counts.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fp)`` for every row; ``fp`` holds the 64 bits as a long."""
    def run(batches):
        for batch in batches:
            found = [fingerprint((t or "").encode(), shingle_words) for t in batch.column(1).to_pylist()]
            fp = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(fp)],
                                             ["doc_id", "text_hash", "fp"])
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, fp long")


def _flips(max_distance: int) -> list[int]:
    """Bit masks that lead from a fingerprint to all table entries it is filed
    under: the ball of half the distance. Masks are signed longs, the empty one
    included."""
    balls = {0}
    for _ in range(max_distance // 2):
        balls |= {m ^ (1 << k) for m in balls for k in range(BITS)}
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in sorted(balls)]


def near_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` of ``distinct`` (no
    repeats) that differ in at most ``max_distance`` bits (even).

    Two such fingerprints always meet in a table entry halfway between them.
    An entry holds at most as many fingerprints as its ball has masks, however
    many documents are alike, so no bucket grows with the data. Linking each to
    the entry's least connects the same groups as all pairs would."""
    if max_distance % 2 or not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0, 2 or 4")
    flips = F.array(*[F.lit(m).cast("long") for m in _flips(max_distance)])
    filed = distinct.select("fp", F.explode(F.transform(flips, lambda m: m.bitwiseXOR(F.col("fp")))).alias("entry"))
    least = F.min("fp").over(Window.partitionBy("entry"))
    return (filed.select(F.col("fp").alias("a"), least.alias("b"))
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_hash``, ``fp``, ``root``, the least fingerprint of its group, and
    ``component_id``, the least doc_id reachable over fingerprints that differ in
    at most ``max_distance`` bits.

    A null or empty text has fingerprint 0, which links like any other. Rows
    with a null doc_id take part; a group of only such rows has a null
    component_id. Repeated rows are returned as often as they come; other
    columns are ignored."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    owners = marked.groupBy("fp").agg(F.min("doc_id").alias("owner"))
    roots = components(near_links(owners.select("fp"), max_distance))
    owned = stored(owners.join(roots, owners.fp == roots.node, "left")
                   .select("fp", "owner", F.coalesce("root", "fp").alias("root")), "owners")
    least = owned.groupBy("root").agg(F.min("owner").alias("component_id"))
    return (marked.join(owned.join(least, "root").select("fp", "root", "component_id"), "fp")
            .select("doc_id", "text_hash", "fp", "root", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one of the least doc_id, and of
    several with that doc_id the one of the least text hash. All columns stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    kept = groups.groupBy("root").agg(first.alias("kept")).select("kept.doc_id", "kept.text_hash").distinct()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["text_hash"] == kept["text_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
