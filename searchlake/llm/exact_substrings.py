"""Remove every passage that occurs twice, to the byte: suffix-array style
bucket refinement over the whole table.

Two passages are equal over ``LENGTH`` bytes only if they are equal over the
first ``GRAM`` bytes at any offset. So each stretch of possible starts is put
into a bucket by one q-gram inside it, the one with the least hash, which equal
passages share. Buckets with one member are settled. The others are refined by
what stands at further offsets: first by the whole stretch, then, where stretches
differ, by pieces around the q-gram, and last by single passages. A copied
document is settled in the first step, so the later ones see only the edges of
what is copied."""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.text_arrays import SpanHash, blocks, mixed
from searchlake.sources.workspace import stored

LENGTH = 200
GRAM = 32
PIECE = 16
SENT_ROWS = 2_000_000
KEY = ["doc_id", "text_hash"]
COLUMNS = [*KEY, "start", "n", "anchor", "bucket", "whole"]


def _window_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[:len(keys) - (width - reach)], keys[width - reach:])


def stretches(block, length: int = LENGTH, gram: int = GRAM):
    """Cut all starts of ``length`` bytes into stretches that share their bucket
    q-gram: text number, first start, number of starts, the q-gram's distance
    from the first start, and the hashes of the q-gram and of the whole stretch."""
    data, offsets = block.data, block.offsets
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
    spans = SpanHash(data)
    at = np.arange(len(data) - gram + 1)
    grams = spans.fixed(gram)
    # The upper half orders q-grams by hash, the lower half makes the first of equals win.
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    best = (_window_least(keys, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(best)] - at[:len(best)] >= length
    new = room.copy()
    new[1:] &= (best[1:] != best[:-1]) | ~room[:-1]
    last = room.copy()
    last[:-1] &= (best[1:] != best[:-1]) | ~room[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    # The first start of a text begins a stretch even where the q-gram is that of the text before.
    anchor = best[first]
    text_of = np.searchsorted(offsets, first, "right") - 1
    shape = ((last - first) << 16 | (anchor - first)).astype(np.uint64)
    return [text_of, first - offsets[text_of], last - first + 1, anchor - first, grams[anchor],
            mixed(spans(first, last + length) + mixed(shape))]


def pieces(texts: list[bytes], counts: np.ndarray, anchors: np.ndarray, length: int, width: int):
    """Cut stretches, given as bytes, where the distance between a start and the
    q-gram passes a multiple of ``width``. Returns for each piece its stretch, first
    start, number of starts, distance from the q-gram, the hash of what all passages
    at these distances have in common, and that of the whole piece."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum([0, *map(len, texts)])[:-1]
    row = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    part = (anchors[row] - start) // width
    new = np.ones(len(row), bool)
    new[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(row)))
    row, start, low = row[first], start[first], part[first] * width
    anchor, at, spans = anchors[row] - start, begin[row] + start, SpanHash(data)
    common = at + anchor - low
    shape = (n << 16 | anchor).astype(np.uint64)
    return [row, start, n, anchor,
            mixed(spans(common, common - width + 1 + length) + mixed(low.astype(np.uint64))),
            mixed(spans(at, at + n - 1 + length) + mixed(shape))]


def _batch(keys: list, numbers: list[np.ndarray]) -> pa.RecordBatch:
    start, n, anchor, bucket, whole = numbers
    return pa.RecordBatch.from_arrays(
        [*keys, *(pa.array(x.astype(np.int32)) for x in (start, n, anchor)),
         *(pa.array(x.view(np.int64)) for x in (bucket, whole))], COLUMNS)


def _schema(rows: DataFrame) -> str:
    return (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, "
            "start int, n int, anchor int, bucket long, whole long")


def _first_buckets(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for block in blocks(batches):
            text_of, *numbers = stretches(block, length)
            yield _batch(block.rows.select(KEY).take(pa.array(text_of)).columns, numbers)
    return docs.mapInArrow(run, _schema(docs))


def _several(rows: DataFrame) -> DataFrame:
    """The rows whose bucket has several. Counts are combined before they are
    shuffled, and stored, so that a bucket of any size can be split in the join."""
    buckets = stored(rows.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket-ids")
    return rows.join(buckets, "bucket", "left_semi")


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of the stretches in buckets with several members: all that equal another as
    a whole, and, where a bucket holds different ones, one of each kind."""
    rows = stored(_several(rows), "buckets")
    kinds = stored(rows.groupBy("bucket", "whole").agg(
        F.count("*").alias("equal"), *[F.first(c).alias(c) for c in (*KEY, "start", "n", "anchor")]), "kinds")
    repeated = rows.join(kinds.where("equal > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi")
    return repeated, _several(kinds)


def _gathered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each text with its distinct stretches, which its length bounds."""
    return (rows.groupBy(*KEY).agg(F.collect_set(F.struct(*columns)).alias("found"))
            .withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"}))


def _of_text(docs: DataFrame, found: DataFrame):
    return docs["doc_id"].eqNullSafe(found["of_id"]) & docs["text_hash"].eqNullSafe(found["of_hash"])


def _next_buckets(docs: DataFrame, kinds: DataFrame, length: int, width: int, sent_rows: int) -> DataFrame:
    """Refine different stretches of one bucket by what stands around the q-gram.
    Up to ``sent_rows`` of them are sent to the texts; more are joined by shuffle."""
    kinds = stored(kinds, "kinds")
    found = _gathered(kinds, ["start", "n", "anchor"])
    found = F.broadcast(found) if kinds.count() <= sent_rows else found
    cut = F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["n"].alias("n"), s["anchor"].alias("anchor"),
        F.substring(F.col("text").cast("binary"), s["start"] + 1, s["n"] - 1 + length).alias("bytes")))
    cut = docs.join(found, _of_text(docs, found)).select(*KEY, F.explode(cut).alias("s")).select(*KEY, "s.*")

    def run(batches):
        for batch in batches:
            start, n, anchor = (np.array(batch.column(i)).astype(np.int64) for i in (2, 3, 4))
            row, offset, *numbers = pieces(batch.column(5).to_pylist(), n, anchor, length, width)
            yield _batch(batch.select(KEY).take(pa.array(row)).columns, [start[row] + offset, *numbers])
    return cut.mapInArrow(run, _schema(docs))


def _removed(text: bytes, spans: list) -> tuple[int, int, str]:
    kept, end, removed, runs = hashlib.sha256(), 0, 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            kept.update(text[end:start])
            runs += 1
            end = start
        removed += max(0, stop - end)
        end = max(end, stop)
    kept.update(text[end:])
    return removed, runs, kept.hexdigest()


def repeated_spans(docs: DataFrame, length: int = LENGTH, sent_rows: int = SENT_ROWS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``found``, a list of ``(start, n)``: from each of
    ``n`` bytes on, the next ``length`` bytes also start elsewhere in the table."""
    rows, repeated = stored(_first_buckets(docs, length), "stretches"), []
    for width in (PIECE, 1):
        equal, kinds = _settle(rows)
        repeated.append(equal)
        rows = stored(_next_buckets(docs, kinds, length, width, sent_rows), "stretches")
    repeated.append(_several(rows))  # a bucket now holds equal passages only
    found = [x.select(*KEY, "start", "n") for x in repeated]
    return _gathered(reduce(DataFrame.unionByName, found), ["start", "n"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, sent_rows: int = SENT_ROWS) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of removed bytes) and
    ``kept_sha256``, the hash of what is left.

    A byte is removed if it lies in ``length`` bytes that also start anywhere else,
    in the same text or another. Texts are UTF-8; null is empty; texts shorter than
    ``length`` lose nothing; of a repeated row both copies are removed. Other columns
    are ignored."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.crc32("text").alias("text_hash"))
    docs = docs.fillna(0, "text_hash")
    found = repeated_spans(docs, length, sent_rows)

    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text.encode()
                spans = sorted((s["start"], s["start"] + s["n"] - 1 + length) for s in spans or [])
                out.append((len(text), *_removed(text, spans)))
            numbers = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in numbers[:3]), pa.array(numbers[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    joined = docs.join(found, _of_text(docs, found), "left").select("doc_id", "text", "found")
    return joined.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
