"""Whole texts as numpy arrays, for operators that run inside Arrow batches.

A batch's strings already lie end to end in one buffer, so word boundaries and
hashes of words, lines and word sequences are found for thousands of documents
at once. Every function sees whole texts; blocks only group documents.
"""

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Some rows of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are their byte positions in the block."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batches, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into runs of whole rows with about ``block_bytes`` of
    text each; a longer text is a block of its own. A null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        wide = pa.types.is_large_string(texts.type)
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64 if wide else np.int32)
        ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1
            stop = min(max(stop, row + 1), len(texts))
            yield Block(batch.slice(row, stop - row), data[ends[row]:ends[stop]],
                        ends[row:stop + 1] - ends[row])
            row = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over the whole word."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    up, down = np.full(size, _ODD), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SpanHash:
    """Hashes of any byte spans of a block, from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self._down = _powers(max(2 * BLOCK_BYTES, 1 << int(len(data) + 1).bit_length()))
        self._sum = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sum[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sum[end] - self._sum[start]) * self._down[start])

    def fixed(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every place on."""
        n = len(self._sum) - length
        return mixed((self._sum[length:] - self._sum[:n]) * self._down[:n])


def find_words(block: Block, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``in_word`` (256 booleans) holds; no
    run crosses texts."""
    return _runs(block, in_word[block.data], np.zeros(0, np.int64))


def find_letter_words(block: Block) -> Words:
    """Runs of letters, their marks and digits of any script; in scripts that put no
    spaces between words, every character is a word."""
    size = len(block.data)
    data = np.concatenate([block.data, np.zeros(3, np.uint8)])
    kinds = _character_kinds()
    kind = np.where(data < 128, kinds[data], 0)
    lead = np.flatnonzero(data >= 0xC0)
    length = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int32) & (0x7F >> length)
    for k in range(1, 4):
        code = np.where(length > k, code << 6 | data[lead + k] & 0x3F, code)
    for k in range(4):
        kind[lead[length > k] + k] = kinds[code[length > k]]
    alone = kinds[code] == ALONE
    cuts = np.concatenate([lead[alone], (lead + length)[alone]])
    return _runs(block, kind[:size] > 0, cuts[(cuts > 0) & (cuts < size)])


def _runs(block: Block, inside: np.ndarray, cuts: np.ndarray) -> Words:
    """The runs of bytes ``inside`` words; a run is also cut before each of ``cuts``."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    filled = np.diff(block.offsets) > 0
    first, last = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, block.offsets))


def sequences(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, with the index of each
    run's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        joined *= _ODD
        joined += hashes[k:len(hashes) - n + 1 + k]
    text_of = words.text_of
    within = np.flatnonzero(text_of[:len(joined)] == text_of[n - 1:])
    return mixed(joined[within]), within


NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

IN_WORD, ALONE = 1, 2
# Thai and Lao, Myanmar, Khmer, Tai scripts, kana, Chinese characters
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007),
            (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF),
            (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF)]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """For every code point 0 (between words), ``IN_WORD`` or ``ALONE``."""
    kinds = np.zeros(1 << 21, np.uint8)
    kinds[:0x110000] = [unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)]
    for first, last in UNSPACED:
        kinds[first:last + 1] *= ALONE
    return kinds
