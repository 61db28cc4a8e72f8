"""Benchmark decontamination: find short test items inside long documents by
size-partitioned MinHash containment, verified on the shingles themselves."""

from collections import defaultdict
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from searchlake.llm.text_arrays import (BLOCK_BYTES, FOLDED_VALUES, Block, SpanHash, blocks, find_letter_words,
                                        sequences)

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


class Items(NamedTuple):
    """Some test items that share a shingle length: their ids and shingles, and
    by hash the items that a shingle belongs to or is a MinHash of."""

    words: int
    ids: list
    shingles: list[set[bytes]]
    sketch: np.ndarray
    all_hashes: np.ndarray
    sketched_in: dict[int, list[int]]


def sketch_length(shingles: int, min_containment: float) -> int:
    """MinHashes kept for an item. Items are sized in classes that double; each
    class keeps more MinHashes than its largest item may lack of its shingles,
    so a document that holds enough of an item shares at least one."""
    largest = 1 << (shingles - 1).bit_length()
    return min(shingles, int(largest * (1 - min_containment) + 1e-9) + 1)


def _shingles(text: bytes, words, at: np.ndarray, n: int) -> list[bytes]:
    return [b" ".join(text[a:b] for a, b in zip(words.start[i:i + n].tolist(), words.end[i:i + n].tolist()))
            for i in at.tolist()]


def index_items(rows, min_containment: float) -> list[Items]:
    """Index ``(item_id, text)`` rows, apart for each shingle length: an item
    with fewer words than a shingle is one shingle; without words it is left out."""
    found = defaultdict(lambda: ([], [], defaultdict(list), set()))
    for item_id, text in rows:
        data = np.frombuffer((text or "").encode().lower(), np.uint8)
        words = find_letter_words(Block(None, data, np.array([0, len(data)])))
        n = min(SHINGLE_WORDS, len(words.start))
        if not n:
            continue
        hashes, at = sequences(words, SpanHash(data, FOLDED_VALUES)(words.start, words.end), n)
        ids, shingles, sketched_in, every = found[n]
        distinct = np.unique(hashes)
        for h in distinct[:sketch_length(len(distinct), min_containment)].tolist():
            sketched_in[h].append(len(ids))
        every.update(distinct.tolist())
        ids.append(item_id)
        shingles.append(set(_shingles(data.tobytes(), words, at, n)))
    return [Items(n, ids, shingles, np.array(sorted(s), np.uint64), np.array(sorted(every), np.uint64), dict(s))
            for n, (ids, shingles, s, every) in sorted(found.items())]


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Positions in ``values`` of members of the sorted ``among``. A small table
    of 20 hash bits rules out nearly all others first."""
    low = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, bool)
    maybe[among & low] = True
    at = np.flatnonzero(maybe[values & low])
    place = np.minimum(np.searchsorted(among, values[at]), len(among) - 1)
    return at[among[place] == values[at]]


def match_block(block: Block, index: list[Items], min_containment: float):
    """``(row, item_id, item shingles, shared shingles)`` of the items that the
    block's texts contain."""
    words = find_letter_words(block)
    ids = SpanHash(block.data, FOLDED_VALUES)(words.start, words.end)
    text_of = words.text_of
    for items in index:
        hashes, at = sequences(words, ids, items.words)
        candidates = defaultdict(set)
        for k in _member(hashes, items.sketch).tolist():
            candidates[int(text_of[at[k]])].update(items.sketched_in[int(hashes[k])])
        if not candidates:
            continue
        known = at[_member(hashes, items.all_hashes)]
        first = np.searchsorted(text_of[known], np.arange(len(block.offsets)))
        folded = block.data.tobytes().lower()
        for row, near in candidates.items():
            held = set(_shingles(folded, words, known[first[row]:first[row + 1]], items.words))
            for i in sorted(near):
                shared = len(items.shingles[i] & held)
                if shared >= min_containment * len(items.shingles[i]) - 1e-9:
                    yield row, items.ids[i], len(items.shingles[i]), shared


def _item_blocks(benchmark: DataFrame, block_bytes: int):
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        rows.append((row["item_id"], row["text"]))
        size += len(row["text"].encode())
        if size >= block_bytes:
            yield rows
            rows, size = [], 0
    yield rows


def _sent_items(benchmark: DataFrame, min_containment: float, block_bytes: int) -> list:
    """The items' indexes as broadcasts, each of a bounded amount of text."""
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(index_items(rows, min_containment)) for rows in _item_blocks(benchmark, block_bytes)]


def contained_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT,
                    block_bytes: int = 4 * BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs`` and test item it contains: ``doc_id``,
    ``item_id``, ``n_shingles`` of the item, ``n_shared`` and ``containment``.

    Words are runs of letters and digits without regard to the case of A to Z, or
    single characters in scripts without spaces; shingles have five words, and a document contains an item that shares at least
    ``min_containment`` of its distinct shingles, anywhere in the whole text.
    Items of fewer words count as one shingle; null, empty and repeated items add
    nothing. Documents without an item, null and empty ones too, have no row.

    Items are sent to the tasks in blocks of bounded size, and each block is held
    against all documents where they lie: no document is shuffled."""
    docs = docs.select("doc_id", "text")
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_shingles long, n_shared long")

    def against(sent) -> DataFrame:
        def run(batches):
            for block in blocks(batches):
                if found := list(match_block(block, sent.value, min_containment)):
                    at, items, sizes, shared = map(list, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [block.rows.column(0).take(pa.array(at)), pa.array(items, item_type),
                         pa.array(sizes, pa.int64()), pa.array(shared, pa.int64())],
                        ["doc_id", "item_id", "n_shingles", "n_shared"])
        return docs.mapInArrow(run, schema)

    parts = [against(sent) for sent in _sent_items(benchmark, min_containment, block_bytes)]
    return reduce(DataFrame.unionByName, parts).withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def without_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT,
                  block_bytes: int = 4 * BLOCK_BYTES) -> DataFrame:
    """``docs``, with all columns, without the documents that contain an item."""
    def drop(docs, sent) -> DataFrame:
        def run(batches):
            for block in blocks(batches):
                clean = np.ones(len(block.rows), bool)
                clean[[row for row, *_ in match_block(block, sent.value, min_containment)]] = False
                yield block.rows.filter(pa.array(clean))
        return docs.mapInArrow(run, docs.schema)

    return reduce(drop, _sent_items(benchmark, min_containment, block_bytes), docs)
