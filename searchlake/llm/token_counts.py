"""Token counts that follow edits without encoding whole texts again.

A byte-pair tokenizer splits a text into pre-tokens and encodes each by itself,
so counts add up. A document keeps its pre-tokens in blocks, and a segment tree
over the blocks holds characters and tokens. An edit encodes anew only the blocks
it touches, up to where old and new pre-tokens meet again, and updates the sums
above them."""

import base64
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 64  # pre-tokens
AHEAD = 2  # characters after a pre-token that may decide where it ends
KNOWN_WORDS = 200_000
PERSONAL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\b\d{1,3}(?:\.\d{1,3}){3}\b"


class Counter:
    """Tokens of a text by a vocabulary of ranks; the counts of recent pre-tokens
    are kept, a bounded number of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._split, self._known = regex.compile(PATTERN), {}

    def pre_tokens(self, text: str, start: int = 0):
        return (m.end() for m in self._split.finditer(text, start))

    def tokens(self, piece: str) -> int:
        n = self._known.get(piece)
        if n is None:
            if len(self._known) >= KNOWN_WORDS:
                self._known.clear()
            n = self._known[piece] = len(self._encoding.encode_ordinary(piece))
        return n


class Edit(NamedTuple):
    """Characters ``start`` to ``end`` are replaced by ``text``."""

    start: int
    end: int
    text: str


class TokenTree:
    """A text with its segment tree: node ``i`` has the children ``2 i`` and
    ``2 i + 1``, and the sums of characters and tokens below it."""

    def __init__(self, text: str, counter: Counter):
        self.text, self._counter, self.encoded = text, counter, len(text)
        blocks, begin, tokens, held = [], 0, 0, 0
        at = 0
        for end in counter.pre_tokens(text):
            tokens += counter.tokens(text[at:end])
            at, held = end, held + 1
            if held == BLOCK:
                blocks.append((at - begin, tokens))
                begin, tokens, held = at, 0, 0
        blocks.append((at - begin, tokens))
        self._size = 1 << (len(blocks) - 1).bit_length()
        self._chars, self._tokens = [0] * 2 * self._size, [0] * 2 * self._size
        for i, (chars, tokens) in enumerate(blocks, self._size):
            self._chars[i], self._tokens[i] = chars, tokens
        for i in range(self._size - 1, 0, -1):
            self._add_up(i)

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def _add_up(self, i: int) -> None:
        self._chars[i] = self._chars[2 * i] + self._chars[2 * i + 1]
        self._tokens[i] = self._tokens[2 * i] + self._tokens[2 * i + 1]

    def _set(self, i: int, chars: int, tokens: int) -> None:
        self._chars[i], self._tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._add_up(i)

    def _block_at(self, place: int) -> tuple[int, int]:
        """The block that holds a character, and where it begins."""
        i, begin = 1, 0
        while i < self._size:
            i *= 2
            if place >= begin + self._chars[i]:
                begin += self._chars[i]
                i += 1
        return i, begin

    def apply(self, edit: Edit) -> None:
        first, begin = self._block_at(max(0, min(edit.start - AHEAD, len(self.text) - 1)))
        grown = len(edit.text) - (edit.end - edit.start)
        text = self.text[:edit.start] + edit.text + self.text[edit.end:]
        last, old_end = first, begin + self._chars[first]
        at, tokens = begin, 0
        for end in self._counter.pre_tokens(text, begin):
            tokens += self._counter.tokens(text[at:end])
            at = end
            while last + 1 < 2 * self._size and old_end + grown < at:
                last += 1
                old_end += self._chars[last]
            if at == old_end + grown and old_end >= edit.end:
                break
        while last + 1 < 2 * self._size and old_end + grown < len(text) and at == len(text):
            last += 1
            old_end += self._chars[last]
        self.encoded += at - begin
        self.text = text
        self._set(first, at - begin, tokens)
        for i in range(first + 1, last + 1):
            self._set(i, 0, 0)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def personal_data(text: str) -> list[Edit]:
    """Edits that mask e-mail and IP addresses, last first, so that earlier ones
    keep their places."""
    return [Edit(m.start(), m.end(), "[masked]") for m in _PERSONAL.finditer(text)][::-1]


_PERSONAL = regex.compile(PERSONAL)


def count_with_edits(docs: DataFrame, ranks: dict[bytes, int], edits=personal_data) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_tokens``, ``n_edits``, ``n_tokens_after`` all edits, and ``n_chars_encoded``,
    the characters encoded in total.

    ``edits`` gives a text's edits in the order in which they apply. A null text is
    empty and has no tokens; other columns are ignored; repeated rows stay."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        counter = Counter(sent.value)
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                tree = TokenTree(text or "", counter)
                before, found = tree.n_tokens, edits(tree.text)
                for edit in found:
                    tree.apply(edit)
                out.append((before, len(found), tree.n_tokens, tree.encoded))
            columns = [pa.array(x, pa.int64()) for x in zip(*out)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], NAMES)

    docs = docs.select("doc_id", F.col("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                + ", ".join(f"{c} long" for c in NAMES[1:]))


NAMES = ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded"]
