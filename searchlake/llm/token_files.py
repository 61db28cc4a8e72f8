"""Token ids in compressed chunks.

The ids of all documents form one sequence, in the order of ``doc_id``. Every task
cuts its part of it into blocks of equally many ids. A block's bytes are transposed:
plane 0 holds the lowest byte of every id, plane 1 the next, and so on. Bytes of one
plane are much alike, so each plane is compressed by itself.

A file's rows are its chunks: the planes of one block and an index of the documents
in it. The index alone tells where a document lies, and any chunk decodes by itself."""

from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from searchlake.llm.text_arrays import NOT_SPACE, Block, blocks

BLOCK_IDS = 1 << 16
LEVEL = 3
BLOCK_BYTES = 1 << 22
CHUNK = "part int, first long, n int, planes array<binary>, doc_ids array<{id}>, starts array<long>, lengths array<long>"


def _cuts() -> np.ndarray:
    """For every two kinds of bytes whether a byte-level tokenizer always splits between them."""
    cuts = np.zeros((5, 5), bool)
    cuts[LETTER, [SPACE, OTHER, DIGIT]] = cuts[DIGIT, [SPACE, OTHER, LETTER]] = cuts[OTHER, SPACE] = True
    return cuts.reshape(-1)


SPACE, OTHER, LETTER, DIGIT, WIDE = range(5)
KIND = np.array([OTHER if b > 32 else SPACE if not NOT_SPACE[b] else WIDE for b in range(128)] + [WIDE] * 128, np.uint8)
KIND[[b for b in range(128) if chr(b).isalpha()]] = LETTER
KIND[[b for b in range(128) if chr(b).isdigit()]] = DIGIT
CUTS = _cuts()
# How byte-level vocabularies write a byte: as itself if it is printed, else as one of the characters from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
WRITTEN = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTED}))}

WRITTEN_SPACE = chr(WRITTEN[32])


def piece_starts(block: Block) -> np.ndarray:
    """Places where a block's texts can be cut without changing their tokens, because the
    tokenizer splits there anyway: after an ASCII letter or digit that something else in
    ASCII follows, and before white space that follows anything but white space."""
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64)
    kind = KIND[data]
    cut = np.empty(len(data), bool)
    cut[1:] = CUTS[kind[:-1] * np.uint8(5) + kind[1:]]
    after = np.flatnonzero((kind[1:] == SPACE) & (kind[:-1] == WIDE)) + 1
    last, second, third = (data[np.maximum(after - k, 0)] for k in (1, 2, 3))
    space = ((last < 128) | (second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (third == 0xE1) & (second == 0x9A)
             | (third == 0xE2) & ((second == 0x80) | (second == 0x81)) | (third == 0xE3) & (second == 0x80))
    cut[after] = ~space  # a wider class than Unicode's white space: a cut less does no harm
    cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes blocks of texts with a byte-level tokenizer, each different piece of a
    block once. Strings of special tokens are ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True

    def _ids(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece. A word is never split before merging, so it goes straight to the model."""
        merge, ids, rest = self._tokenizer.model.tokenize, [], []
        for piece in pieces:
            text = piece.decode("utf-8", "replace")
            spaced = text[:1] == " "
            if (text[1:] if spaced else text).isalpha():
                word = piece[spaced:].decode("latin-1")
                written = word if word.isascii() else word.translate(WRITTEN)
                ids.append([t.id for t in merge(WRITTEN_SPACE + written if spaced else written)])
            else:
                rest.append((len(ids), text))
                ids.append([])
        for (i, _), found in zip(rest, self._tokenizer.encode_batch_fast([t for _, t in rest], add_special_tokens=False)):
            ids[i] = found.ids
        return ids

    def __call__(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and their number per text."""
        starts = piece_starts(block)
        places = pa.py_buffer(np.append(starts, len(block.data)).astype(np.int32))
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, places, pa.py_buffer(block.data)])
        pieces = pieces.dictionary_encode()
        code = pieces.indices.to_numpy()
        ids = self._ids(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        held = sizes[code]
        before = np.concatenate([[0], np.cumsum(held)])
        source = np.repeat((np.cumsum(sizes) - sizes)[code] - before[:-1], held) + np.arange(before[-1])
        text_ends = before[np.searchsorted(starts, block.offsets[1:])]
        return np.insert(flat[source], text_ends, end_id), np.diff(text_ends, prepend=0) + 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The vocabulary is large, so a worker's tasks share it."""
    return Encoder(definition)


def to_planes(ids: np.ndarray) -> list[bytes]:
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p, max_output_size=n), np.uint8) for p in planes], 1).reshape(-1).view("<u4")


class Held(NamedTuple):
    """Ids from place ``first`` of a task's sequence on, and the documents they belong to."""

    first: int
    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray
    lengths: np.ndarray

    def plus(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> "Held":
        starts = self.first + len(self.ids) + np.cumsum(lengths) - lengths
        return Held(self.first, np.concatenate([self.ids, ids]), pa.concat_arrays([self.doc_ids, doc_ids]),
                    np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths]))

    def cut(self, n: int) -> tuple[dict, "Held"]:
        """A chunk of the first ``n`` ids, and the rest."""
        end = self.first + n
        inside = int(np.searchsorted(self.starts, end))
        over = int(np.searchsorted(self.starts + self.lengths, end, "right"))
        chunk = {"first": self.first, "n": n, "planes": to_planes(self.ids[:n]), "doc_ids": self.doc_ids[:inside].to_pylist(),
                 "starts": self.starts[:inside], "lengths": self.lengths[:inside]}
        return chunk, Held(end, self.ids[n:], self.doc_ids[over:], self.starts[over:], self.lengths[over:])


def write_token_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) with the byte-level
    tokenizer defined in the JSON text ``tokenizer``, append ``end_id`` to each
    document, and write all ids to the new folder ``path`` in ascending ``doc_id``.

    A null text is empty, so only ``end_id`` stands for it; a null ``doc_id`` comes
    first; repeated rows stay, those with one ``doc_id`` in an order set by their
    texts; other columns are ignored; an empty table gives a folder without chunks."""
    model = Tokenizer.from_str(tokenizer)
    if model.normalizer is not None or "ByteLevel(add_prefix_space=False" not in repr(model.pre_tokenizer):
        raise ValueError("only byte-level tokenizers without a normalizer or an added first space can be used")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encode, part, held = _encoder(sent.value), TaskContext.get().partitionId(), None
        for block in blocks(batches, "text", BLOCK_BYTES):
            doc_ids, none = block.rows.column(0), np.zeros(0, np.int64)
            held = (held or Held(0, np.zeros(0, np.uint32), doc_ids[:0], none, none)).plus(doc_ids, *encode(block, end_id))
            while len(held.ids) >= block_ids:
                chunk, held = held.cut(block_ids)
                yield row(part, chunk, doc_ids.type)
        if held and len(held.ids):
            yield row(part, held.cut(len(held.ids))[0], doc_ids.type)

    def row(part, chunk, id_type):
        kinds = {"part": pa.int32(), "first": pa.int64(), "n": pa.int32(), "planes": pa.list_(pa.binary()),
                 "doc_ids": pa.list_(id_type), "starts": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([(chunk | {"part": part})[c]], t) for c, t in kinds.items()], [*kinds])

    tie = F.xxhash64("text")
    (docs.select("doc_id", "text", tie.alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .drop("tie").mapInArrow(run, CHUNK.format(id=kind)).write.option("compression", "uncompressed").parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the files in ``path``: ``doc_id``, ``start`` (the
    number of ids before it), ``length`` and ``ids``, its ids as little-endian unsigned
    32-bit integers, the closing one included."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(whole: bool):
        """Documents that lie in one chunk, or else the pieces of all others."""
        def run(batches):
            for chunk in (r for batch in batches for r in map(batch.slice, range(batch.num_rows), [1] * batch.num_rows)):
                part, first, n, planes, _, starts, lengths = (c[0] for c in chunk.columns)
                data = from_planes(planes.as_py(), n.as_py()).view(np.uint8)
                starts, lengths = (np.asarray(c.values) for c in (starts, lengths))
                begin = np.maximum(starts - first.as_py(), 0)
                end = np.minimum(starts + lengths - first.as_py(), n.as_py())
                taken = np.flatnonzero((end - begin == lengths) == whole)
                doc_ids = chunk.column("doc_ids")[0].values
                # Documents lie end to end, so the bytes of those taken are one run for each call.
                ids = pa.array([data[4 * a:4 * b].tobytes() for a, b in zip(begin[taken], end[taken])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(taken), part.as_py(), np.int32)), pc.take(doc_ids, pa.array(taken)),
                     pa.array(starts[taken]), pa.array(lengths[taken]), pa.array(begin[taken] + first.as_py()), ids],
                    ["part", "doc_id", "begin", "length", "at", "ids"])
        return chunks.mapInArrow(run, f"part int, doc_id {kind}, begin long, length long, at long, ids binary")

    pieces = F.array_sort(F.collect_list(F.struct("at", "ids")))
    joined = (decode(False).groupBy("part", "begin", "length").agg(F.first("doc_id").alias("doc_id"), pieces.alias("pieces"))
              .withColumn("ids", F.expr("aggregate(pieces, X'', (all, piece) -> all || piece.ids)")))
    columns = ["part", "doc_id", "begin", "length", "ids"]
    parts = chunks.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # A row for each writing task: sent to the ids, as a shuffle would move all of them.
    return (decode(True).select(columns).unionByName(joined.select(columns)).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "length", "ids"))
