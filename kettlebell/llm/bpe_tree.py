"""Byte-level BPE encoding as a tree reduction, and decoding by table lookup.

Encoding is a monoid: a stretch of bytes maps to its token sequence, and two neighbours are
joined by encoding a small window around their border anew.  A token sequence is the
encoding of its bytes exactly when each two neighbouring tokens encode to themselves, so
the window grows until the tokens at both of its edges agree with those outside; beyond
that nothing can change.  Long stretches are halved down to short ones and joined upwards.

Stretches that the split pattern separates never merge, so there the join is plain
concatenation.  Encoding keeps what it found for each short stretch in a bounded cache.

Decoding needs no tree: each id stands for fixed bytes, whatever its neighbours are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.arrow import in_pieces, raw_texts

LEAF_BYTES = 64
CACHE_ENTRIES = 400_000
_SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts only where the split pattern also cuts, so each part can be split on its own.
_STRETCH = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class TreeCodec:
    """Encodes and decodes texts with ranks and a split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.values = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))
        self._leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self._known: dict[str, bytes] = {}

    def _stable(self, a: int, b: int) -> bool:
        return self._leaf(self.values[a] + self.values[b]) == [a, b]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` followed by those of ``right``."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        back, ahead = 2, 2
        while True:
            start, stop = max(0, len(left) - back), min(ahead, len(right))
            middle = self._leaf(b"".join(map(self.values.__getitem__, left[start:] + right[:stop])))
            before = start == 0 or self._stable(left[start - 1], middle[0])
            after = stop == len(right) or self._stable(middle[-1], right[stop])
            if before and after:
                return left[:start] + middle + right[stop:]
            back, ahead = (back if before else 2 * back), (ahead if after else 2 * ahead)

    def piece(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if len(data) <= LEAF_BYTES:
            return self._leaf(data) if data else []
        half = len(data) // 2
        return self.join(self.piece(data[:half]), self.piece(data[half:]))

    def _stretch(self, text: str) -> bytes:
        ids = np.array([i for m in self.pattern.findall(text) for i in self.piece(m.encode())], np.int32).tobytes()
        if len(text) <= LEAF_BYTES:
            if len(self._known) >= CACHE_ENTRIES:
                self._known.clear()
            self._known[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian 32-bit integers."""
        known = self._known.get
        return b"".join([known(s) or self._stretch(s) for s in _STRETCH.findall(text)])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes behind ``ids``, looked up one by one and joined."""
        return b"".join(map(self.values.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: str, pattern: str) -> TreeCodec:
    """The codec of a rank file (a base64 token and its rank per line), once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return TreeCodec(ranks, pattern)


def encode(docs: DataFrame, rank_file: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids array<int>)`` of every whole text; null and empty texts have no ids.

    ``rank_file`` must be readable on every executor.  Strings of special tokens are
    ordinary text.  Rows with equal or null ids are encoded like any other; other columns
    are ignored.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file, pattern)
        for batch in in_pieces(batches, 1000):
            found = [own.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)])
            flat = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(step, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, pattern: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes behind ``ids_col`` as binary column ``into``.

    Null ids decode to no bytes.  An id that the ranks lack is an error.
    """
    schema = encoded.withColumn(into, F.lit(b"")).schema

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = codec(rank_file, pattern).values
        width = max(values) + 1
        table = pa.array([values.get(i) for i in range(width)], pa.large_binary())
        for batch in in_pieces(batches, 1000):
            ids = batch.column(batch.schema.get_field_index(ids_col))
            flat = ids.flatten()
            known = pc.take(table, flat)
            if known.null_count:
                raise ValueError("an id has no entry in the rank file")
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(known).to_numpy(zero_copy_only=False))]).astype(np.int64)
            counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            ends = sizes[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
            whole = known.buffers()[2]
            data = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), whole or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, data.cast(pa.binary())], [*batch.schema.names, into])

    return encoded.mapInArrow(step, schema)
