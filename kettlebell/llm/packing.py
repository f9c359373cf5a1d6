"""Packing token sequences into fixed windows with a bounded number of open windows.

Each task reads its documents once and keeps ``open_windows`` partly filled windows.  A
document longer than a window first fills whole windows of its own.  What remains goes
whole into the open window that it fills best.  When it fits none, the fullest window is
topped up with the head of the piece and emitted, and the tail is placed anew.  So a
document is cut only where that closes a window, and emitted windows are full.

At the end of a task its leftovers are merged the same way, which leaves less than one
window.  The leftovers of all tasks are then laid end to end and cut into windows; the very
last stretch is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kettlebell.llm.arrow import in_pieces
from kettlebell.operators.materialize import materialize

CACHE_ENTRIES = 400_000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r ]+")


class WordTokenizer:
    """Token ids for tokenizers that drop white space, so that words encode on their own."""

    def __init__(self, path: str):
        self._own = Tokenizer.from_file(path)
        self._own.encode_special_tokens = True
        self._model = self._own.model
        self._known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self._model.tokenize(word.lower())]
        else:
            ids = self._own.encode(word, add_special_tokens=False).ids
        found = np.array(ids, np.uint32).tobytes()
        if len(self._known) >= CACHE_ENTRIES:
            self._known.clear()
        if len(word) <= 64:
            self._known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        known = self._known.get
        words = _SPACE.split(text) if _ODD_SPACE.search(text) else text.split()
        return b"".join([known(w) or self._word(w) for w in words if w])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Places documents into windows of ``size`` ids; ``done`` collects (pieces, length)."""

    def __init__(self, size: int, open_windows: int):
        self.size, self.limit = size, open_windows
        self.open: list[list] = []  # [free ids, pieces]
        self.done: list[list] = []

    def add(self, doc: tuple, ids: bytes) -> None:
        """``doc`` is (id, its ids in all); a piece is (doc, first id, bytes of the ids)."""
        count, start = len(ids) // 4, 0
        while count - start >= self.size:
            self.done.append([(doc, start, ids[4 * start : 4 * (start + self.size)])])
            start += self.size
        if start < count:
            self.place((doc, start, ids[4 * start :]))

    def place(self, piece: tuple) -> None:
        doc, start, ids = piece
        length = len(ids) // 4
        fitting = [w for w in self.open if w[0] >= length]
        if fitting:
            window = min(fitting, key=lambda w: w[0])
        elif len(self.open) < self.limit:
            window = [self.size, []]
            self.open.append(window)
        else:
            fullest = min(self.open, key=lambda w: w[0])
            free = fullest[0]
            fullest[1].append((doc, start, ids[: 4 * free]))
            self._close(fullest)
            return self.place((doc, start + free, ids[4 * free :]))
        window[0] -= length
        window[1].append(piece)
        if not window[0]:
            self._close(window)

    def _close(self, window: list) -> None:
        self.open = [w for w in self.open if w is not window]
        self.done.append(window[1])

    def merge(self) -> list:
        """Pours the open windows into each other; returns the pieces of the last, part full."""
        left, self.open, self.limit = sorted(self.open, key=lambda w: w[0]), [], 1
        for _, pieces in left:
            for piece in pieces:
                self.place(piece)
        return self.open.pop()[1] if self.open else []


def _rows(sequences: list[tuple[int, list]]) -> pa.RecordBatch:
    rows = []
    for sequence, pieces in sequences:
        total, at = sum(len(p[2]) // 4 for p in pieces), 0
        for (doc, doc_tokens), start, ids in pieces:
            rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, sequence, at, total))
            at += len(ids) // 4
    columns = zip(*rows) if rows else [[]] * 8
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], re.findall(r"(\w+) long", _PIECE))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, open_windows: int = 32) -> DataFrame:
    """Every document's ids, followed by ``end_id``, in sequences of at most ``size``.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids_crc32`` of the little-endian 32-bit ids, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``sequence_tokens``, its filled length.
    Each id lies in exactly one piece.  All sequences are full but those cut from the very
    last stretch, whose lengths are powers of two.  Null and empty texts have just
    ``end_id``; repeated and null ids keep their pieces; other columns are ignored.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer, number = word_tokenizer(tokenizer_file), Packer(size, open_windows), 0
        part = None
        for batch in in_pieces(batches):
            for k, (doc, text, part) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                ids = (own.encode(text) if text else b"") + end
                packer.add((doc, len(ids) // 4), ids)
                if len(packer.done) >= 2000 or k == batch.num_rows - 1:
                    found = _rows([((part << 36) + number + i, s) for i, s in enumerate(packer.done)])
                    number, packer.done = number + len(packer.done), []
                    yield pa.RecordBatch.from_arrays([*found.columns, pa.nulls(found.num_rows, pa.binary())], [*found.schema.names, "ids"])
        if part is None:
            return
        left = packer.merge()
        found = _rows([((part << 36) + number + i, s) for i, s in enumerate(packer.done)])
        yield pa.RecordBatch.from_arrays([*found.columns, pa.nulls(found.num_rows, pa.binary())], [*found.schema.names, "ids"])
        found = _rows([(part, left)])
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array([p[2] for p in left], pa.binary())], [*found.schema.names, "ids"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.spark_partition_id().cast("long"))
    placed = materialize(source.mapInArrow(step, f"{_PIECE}, ids binary"))
    full = placed.where("ids is null").drop("ids")
    left = placed.where("ids is not null")

    # One row per task that left something over; the running total lays them end to end.
    lengths = left.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    before = Window.orderBy("sequence_id").rowsBetween(Window.unboundedPreceding, -1)
    places = lengths.select("sequence_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, length, doc_tokens, at, total, ids in zip(*(c.to_pylist() for c in batch.columns)):
                while length:
                    number, tail = at // size, total % size
                    first, room = number * size, size
                    sequence = (1 << 62) + number * 64
                    if at >= total - tail:
                        first = total - tail
                        for bit in reversed(range(size.bit_length())):
                            if tail >> bit & 1:
                                room, sequence = 1 << bit, (1 << 62) + number * 64 + bit + 1
                                if at < first + room:
                                    break
                                first += room
                    take = min(length, first + room - at)
                    rows.append((doc, start, take, zlib.crc32(ids[: 4 * take]), doc_tokens, sequence, at - first, room))
                    start, length, at, ids = start + take, length - take, at + take, ids[4 * take :]
            columns = zip(*rows) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], re.findall(r"(\w+) long", _PIECE))

    merged = left.join(places, "sequence_id").select("doc_id", "start", "length", "doc_tokens", (F.col("base") + F.col("offset")).alias("at"), "total", "ids")
    return full.unionByName(merged.mapInArrow(cut, _PIECE)).withColumnRenamed("doc_id", id_col)
