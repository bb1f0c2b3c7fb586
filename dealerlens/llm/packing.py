"""Packing of tokenised documents into training windows.

Each task packs the documents of its own partition as they arrive, so nothing
is shuffled.  A document fills whole windows first; what is left of it is
placed by the sum-of-squares rule.  ``count[level]`` holds how many windows
are filled up to ``level`` tokens, and the rest of a document goes to the
level (or to a new window) that makes the sum of the squared counts smallest.
That keeps the levels varied, so that some window fits nearly every rest.

At the end of a partition the windows that are still open are cut anew: their
pieces fill window after window, and the last window is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_OF_TEXT = 1

#: Words whose ids a worker remembers at most; then it starts afresh.
WORD_CACHE = 1_500_000
#: Bytes of token ids that one output batch holds, roughly.
BATCH_BYTES = 16_000_000


#: The characters that stand for the bytes 0 to 255 in a byte-level vocabulary:
#: printable ones for themselves, the others for 256, 257 and so on.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _PLAIN]
BYTE_CHARS = {b: chr(b if b in _PLAIN else 256 + _HIDDEN.index(b)) for b in range(256)}


class WordTokenizer(dict):
    """Token ids of texts for a vocabulary that never joins text across white space.

    Such a vocabulary gives a text the ids of its words in order, so each word
    is encoded once and then looked up here.  It lower-cases, and it takes
    letters apart from all else; a word of letters can therefore go straight
    to the merges, and a mark behind it has ids of its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._full = Tokenizer.from_file(path)
        self._merge = self._full.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text[-1] in ",.;:!?" and text[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif text.lower().isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text):
            ids = np.array([t.id for t in self._merge(
                "".join(map(BYTE_CHARS.__getitem__, text.lower().encode())))], "<u4").tobytes()
        else:
            ids = np.array(self._full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        if len(self) > WORD_CACHE:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return WordTokenizer(path)


@dataclass
class Piece:
    """``length`` tokens of one document from ``start`` on, and their place."""

    doc: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes
    sequence: int = 0
    offset: int = 0

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, length, self.doc_tokens, self.ids[:4 * length]),
                Piece(self.doc, self.start + length, self.length - length, self.doc_tokens,
                      self.ids[4 * length:]))


@dataclass
class Packer:
    """Places documents in windows; sequences are numbered from ``first`` on."""

    first: int = 0
    window: int = WINDOW
    count: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.count = np.zeros(self.window + 1, np.int64)

    def _close(self, pieces: list[Piece]) -> list[Piece]:
        at = 0
        for p in pieces:
            p.sequence, p.offset = self.first, at
            at += p.length
        self.first += 1
        return pieces

    def level_for(self, size: int) -> int:
        """The fill level that ``size`` tokens are added to; 0 is a new window.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (count[h + size] - count[h]) + 2.  A new window leaves no level
        and a full one reaches none, so these terms are missing there.
        """
        change = np.zeros(self.window - size + 1, np.int64)
        change[:-1] = 2 * self.count[size:self.window] + 1
        change[1:] += 1 - 2 * self.count[1:self.window - size + 1]
        change[1:][self.count[1:self.window - size + 1] == 0] = np.iinfo(np.int64).max
        return int(np.argmin(change))

    def add(self, doc: object, ids: bytes) -> Iterator[Piece]:
        """Places one document; yields the pieces of the windows that it fills."""
        n = len(ids) // 4
        rest = Piece(doc, 0, n, n, ids)
        while rest.length >= self.window:
            full, rest = rest.cut(self.window)
            yield from self._close([full])
        if not rest.length:
            return
        level = self.level_for(rest.length)
        pieces = self.open[level].pop() if level else []
        self.count[level] -= bool(level)
        pieces.append(rest)
        if level + rest.length == self.window:
            yield from self._close(pieces)
        else:
            self.count[level + rest.length] += 1
            self.open.setdefault(level + rest.length, []).append(pieces)

    def finish(self) -> Iterator[Piece]:
        """Cuts the open windows anew, without padding."""
        left = [p for level in sorted(self.open, reverse=True)
                for pieces in self.open[level] for p in pieces]
        tokens = sum(p.length for p in left)
        own: list[Piece] = []
        room = size = 0
        for p in left:
            while p.length:
                if not room:
                    yield from self._close(own) if own else ()
                    own, size = [], min(self.window, 1 << (tokens.bit_length() - 1))
                    room, tokens = size, tokens - size
                if p.length <= room:
                    own.append(p)
                    room -= p.length
                    break
                head, p = p.cut(room)
                own.append(head)
                room = 0
        yield from self._close(own) if own else ()
        self.open.clear()
        self.count[:] = 0


def pack(docs: DataFrame, tokenizer_path: str | None = None, doc_id: str = "doc_id",
         text: str = "text", window: int = WINDOW, end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document, with its token ids and its place.

    ``tokenizer_path`` defaults to the vocabulary ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.  The file must be readable on every
    executor.  ``window`` is a power of two.

    ``start`` counts the document's ids before the piece, ``ids`` holds
    ``length`` little-endian 32-bit ids, ``offset`` is the place in sequence
    ``sequence_id``.  A NULL or empty text is its end mark alone.  Rows are
    packed one by one, so repeated rows and NULL ids are packed as often as
    they occur.  Other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def batches(pieces: Iterable[Piece], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        held: list[Piece] = []
        size = 0

        def batch() -> pa.RecordBatch:
            column = lambda name, t: pa.array([getattr(p, name) for p in held], t)
            return pa.RecordBatch.from_pydict({
                "doc_id": column("doc", kind), "start": column("start", pa.int64()),
                "length": column("length", pa.int64()), "ids": column("ids", pa.binary()),
                "doc_tokens": column("doc_tokens", pa.int64()),
                "sequence_id": column("sequence", pa.int64()),
                "offset": column("offset", pa.int64())})

        for p in pieces:
            held.append(p)
            size += len(p.ids) + 200
            if size > BATCH_BYTES:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(path).encode, np.uint32(end_id).astype("<u4").tobytes()
        packer = Packer(first=TaskContext.get().partitionId() << 32, window=window)
        kind = pa.int64()

        def pieces() -> Iterator[Piece]:
            for part in parts:
                nonlocal kind
                kind = part.column(0).type
                for doc, words in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    yield from packer.add(doc, encode(words.as_py()) + end)
            yield from packer.finish()

        source = pieces()
        for first in source:  # the type of the ids is known from the first row on
            yield from batches((p for part in ([first], source) for p in part), kind)

    return rows.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, "
                                "doc_tokens long, sequence_id long, offset long")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of each piece's ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
