"""Removal of passages that occur more than once, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the
same document or another.  The search has three steps.

1. Anchors.  Of the 32-byte strings inside each window of ``length`` bytes, the one with the
   least hash is its anchor.  Equal windows have equal anchors, so only windows whose anchor
   occurs elsewhere can repeat.  Neighbouring windows with one anchor form a segment.
2. Segments that are equal as a whole repeat as a whole; their hashes show it.
3. For the rest, the edges of repeated passages, tasks build a Burrows-Wheeler transform of
   segments with common anchors.  Intervals of suffixes are expanded breadth first, one
   letter to the left in each round.  That yields common prefixes by increasing length, and
   stops at ``length``: neighbours not told apart by then share a whole window.

An anchor with more segments than fit in a task has its windows counted by hash instead, so
that no group has to be in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.arrow import in_pieces, raw_texts
from kettlebell.llm.stored import stored
from kettlebell.operators.joins import hot_split_join

ANCHOR = 32
BUFFER = 1 << 20
#: Most anchors that are joined without a shuffle, each with that part of all segments or more.
MAX_HOT = 1000
_PACKED = 8
_POSITION = np.uint64(BUFFER * 2 - 1)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, 1 << k, 1 << 64) | 1) for k in range(9)]


def _powers(data: np.ndarray, most: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... bytes from each position on."""
    out = [(data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)]
    out[0] ^= out[0] >> np.uint64(32)
    while 2 << (len(out) - 1) <= most:
        size = 1 << (len(out) - 1)
        last = out[-1]
        out.append(last[:-size] * _FACTORS[len(out)] + last[size:] if len(last) > size else last[:0])
    return out


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _window_hash(powers: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position in ``at``."""
    out, done = np.zeros(len(at), np.uint64), 0
    for k in reversed(range(len(powers))):
        while length - done >= 1 << k:
            out = _mixed(out + powers[k][at + done]) * np.uint64(0x94D049BB133111EB)
            done += 1 << k
    return out


@dataclass
class Piece:
    """Part of a document: window starts from ``first`` up to those that fit into ``data``."""

    doc: int
    first: int
    data: bytes


def _buffers(docs: Iterator[tuple[int, bytes]], length: int) -> Iterator[list[Piece]]:
    """Documents gathered into buffers; long ones in pieces that share no window start."""
    held, size = [], 0
    for doc, data in docs:
        for first in range(0, len(data) - length + 1, BUFFER - length + 1):
            piece = Piece(doc, first, data[first : first + BUFFER])
            if size + len(piece.data) > BUFFER and held:
                yield held
                held, size = [], 0
            held.append(piece)
            size += len(piece.data)
    if held:
        yield held


def _segments(pieces: list[Piece], length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, document, first and last window start of each segment."""
    data = np.frombuffer(b"".join(p.data for p in pieces), np.uint8)
    sizes = np.array([len(p.data) for p in pieces])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    powers = _powers(data, length)
    grams = _mixed(powers[ANCHOR.bit_length() - 1])
    # The position in the low bits makes the leftmost of equal grams the least.
    least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    span, reach = length - ANCHOR + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    anchor = (least & _POSITION).astype(np.int64)
    owner = np.repeat(np.arange(len(pieces)), sizes)[: len(anchor)]
    fits = np.arange(len(anchor)) + length <= (begins + sizes)[owner]
    starts = np.flatnonzero(fits)
    changes = np.flatnonzero((np.diff(anchor[starts]) != 0) | (np.diff(owner[starts]) != 0)) + 1
    low = starts[np.concatenate([[0], changes])]
    high = starts[np.concatenate([changes - 1, [len(starts) - 1]])]
    at = anchor[low]
    whole = _mixed(_window_hash(powers, low, length) + _mixed(_window_hash(powers, high, length) + (high - low).astype(np.uint64) * np.uint64(1 << 20) + (at - low).astype(np.uint64)))
    who = owner[low]
    shift = np.array([p.first for p in pieces])[who] - begins[who]
    return grams[at].view(np.int64), whole.view(np.int64), np.array([p.doc for p in pieces])[who], low + shift, high + shift


def _first_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes ordered by their first eight bytes, the first place of each one's equals,
    and how many bytes each shares with the one before, -1 if eight or more."""
    packed, width = np.concatenate([data, np.zeros(_PACKED, np.uint8)]).astype(np.uint64), 1
    while width < _PACKED:
        packed = (packed[:-width] << np.uint64(8 * width)) | packed[width:]
        width *= 2
    packed = packed[: len(data)]
    order = np.argsort(packed)
    step = packed[order[1:]] ^ packed[order[:-1]]
    common = np.zeros(len(data) + 1, np.int16)
    for k in range(1, _PACKED):
        common[1:-1] += step < np.uint64(1 << (64 - 8 * k))
    common[1:-1][step == 0] = -1
    rank = np.empty(len(data), np.int64)
    rank[order] = np.maximum.accumulate(np.where(common[:-1] >= 0, np.arange(len(data)), 0))
    return order, rank, common


def _sort_further(order: np.ndarray, rank: np.ndarray, length: int) -> None:
    """Orders suffixes by at least ``length`` bytes, twice as many in each round; only those
    still equal to a neighbour are touched."""
    n, depth = len(order), _PACKED
    tied = np.ones(n, bool)
    while depth < length:
        ranks = rank[order]
        tied = np.concatenate([[False], ranks[1:] == ranks[:-1]])
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return
        members, old = order[places], ranks[places]
        ahead = members + depth
        key = old * np.int64(n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(key)
        members, key = members[by], key[by]
        order[places] = members
        rank[members] = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), places, 0))
        depth *= 2


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Starts of the windows in each text that occur at least twice among all ``texts``."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    n = len(data)
    order, rank, common = _first_letters(data)
    # Borders found in the last round close the intervals that the next one expands.
    high = np.flatnonzero(common[1:] == _PACKED - 1)
    low = rank[order[high]]
    _sort_further(order, rank, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    letter, back = data[order - 1], place[order - 1]

    for size in range(_PACKED, length):
        widths = high - low + 1
        which = np.repeat(np.arange(len(low)), widths)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(widths) - widths, widths) + low[which]
        new = back[inside]
        group = which * 256 + letter[inside]
        by = np.argsort(new)
        new, group = new[by], group[by]
        edge = np.flatnonzero(np.concatenate([group[1:] != group[:-1], [True]]))
        first, last = new[np.concatenate([[0], edge[:-1] + 1])], new[edge]
        fresh = common[last + 1] < 0
        low, high = first[fresh], last[fresh]
        common[high + 1] = size
        if not len(low):
            break
    same = np.cumsum(common[:n] >= 0)[place]
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    valid = np.concatenate([np.arange(b, b + s - length + 1) for b, s in zip(begins, sizes)])
    again = np.bincount(same[valid])[same[valid]] > 1
    cuts = np.cumsum(sizes - length + 1)[:-1]
    return [np.flatnonzero(a) for a in np.split(again, cuts)]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(s[0]), int(s[-1])) for s in np.split(starts, cuts)] if len(starts) else []


def repeated_ranges(docs: DataFrame, length: int = 200, task_segments: int = 2000) -> DataFrame:
    """``(id, low, high)``: window starts ``low`` to ``high`` of a document repeat somewhere.

    ``docs`` has ``id``, equal only for equal rows, and ``text``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc, text) for b in in_pieces(batches) for doc, text in zip(b.column(0).to_pylist(), raw_texts(b.column(1))))
        for pieces in _buffers(rows, length):
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in _segments(pieces, length)], ["anchor", "whole", "id", "low", "high"])

    segments = stored(docs.select("id", "text").mapInArrow(find, "anchor long, whole long, id long, low long, high long"))
    total = segments.count()
    shared = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")).where("n > 1")
    shared = stored(shared.select("anchor", "n", (F.col("a") == F.col("b")).alias("alike")))
    # A passage may lie in a large share of all documents: its anchor then never meets a shuffle.
    candidates = stored(hot_split_join(segments, shared, ["anchor"], "n", total, MAX_HOT))
    # Where the segments of an anchor differ, one of each kind stands for its copies.
    mixed = candidates.where("not alike").groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "low", "high")).alias("one"))
    mixed = stored(mixed)
    several = hot_split_join(candidates.where("not alike"), mixed.where("copies > 1").select("anchor", "whole", "copies"), ["anchor", "whole"], "copies", total, MAX_HOT)
    equal = candidates.where("alike").select("id", "low", "high").unionByName(several.select("id", "low", "high"))

    crowded = mixed.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > task_segments)
    crowded = stored(crowded.select("anchor", F.lit(True).alias("crowded")))
    wanted = mixed.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))).select("one.id", F.struct("anchor", "one.low", "one.high", "copies", "crowded").alias("s"))
    wanted = wanted.groupBy("id").agg(F.collect_list("s").alias("s"))
    texts = docs.join(wanted, "id").select("id", "text", "s")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("low", pa.int64()), ("copies", pa.int64()), ("crowded", pa.bool_()), ("data", pa.binary())])
        for batch in in_pieces(batches):
            out = []
            for doc, text, own in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist()):
                out += [(s["anchor"], doc, s["low"], s["copies"], s["crowded"], text[s["low"] : s["high"] + length]) for s in own]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    parts = stored(texts.mapInArrow(cut_out, "anchor long, id long, low long, copies long, crowded boolean, data binary"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def solve() -> pa.RecordBatch:
            found = repeated_windows([h[3] for h in held], length)
            rows = [(doc, first + a, first + b) for (doc, first, copies, _), starts in zip(held, found) if copies == 1 for a, b in _spans(starts)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["id", "low", "high"])

        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and size > BUFFER:
                    yield solve()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]), anchor
        if held:
            yield solve()

    edges = parts.where("not crowded").select("anchor", "id", "low", "copies", "data").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(expand, "id long, low long, high long")

    def each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, low, data in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.arange(len(data) - length + 1)
                found = _window_hash(_powers(np.frombuffer(data, np.uint8), length), at, length)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(at), doc)), pa.array(at + low)], ["window", "id", "low"])

    windows = parts.where("crowded").select("id", "low", "data").mapInArrow(each_window, "window long, id long, low long")
    twice = stored(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"))
    counted = windows.join(twice, "window").select("id", "low", F.col("low").alias("high"))
    return equal.unionByName(edges).unionByName(counted)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary, the bytes that stay, joined) and ``removed``, an array
    of ``(start, stop)`` for each run of bytes taken out.

    With ``as_text``, ``kept`` is text instead; where a cut falls inside a character, the
    rest of that character goes too.

    All copies of a repeated passage go, the first one too.  Texts are judged as given, not
    by what is left.  Null texts count as empty; texts under ``length`` bytes stay whole.
    Rows with equal or null ids count as documents of their own.  Other columns pass
    through, but for earlier ones named ``kept`` or ``removed``.
    """
    docs = docs.drop("kept", "removed")
    names = docs.columns
    # Rows that agree in both id and text may share a key, as they get the same result.
    text = F.col(text_col).cast("string")
    keyed = docs.withColumn("_row", F.xxhash64(F.col(id_col), text))
    ranges = repeated_ranges(docs.select(F.xxhash64(F.col(id_col), text).alias("id"), text.alias("text")), length)
    spans = ranges.groupBy(F.col("id").alias("_row")).agg(F.collect_list("low").alias("_low"), F.collect_list("high").alias("_high"))
    joined = keyed.join(spans, "_row", "left").select(*[F.col(f"`{c}`") for c in names], "_low", "_high")
    schema = docs.withColumn("kept", F.lit("" if as_text else b"")).withColumn("removed", F.expr("array(struct(0L as start, 0L as stop))")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in in_pieces(batches):
            kept, removed = [], []
            lows, highs = batch.column(len(names)).to_pylist(), batch.column(len(names) + 1).to_pylist()
            for text, low, high in zip(raw_texts(batch.column(names.index(text_col))), lows, highs):
                gone: list[list[int]] = []
                for a, b in sorted(zip(low or (), high or ())):
                    if gone and a <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], b + length)
                    else:
                        gone.append([a, b + length])
                edges = [0, *(x for g in gone for x in g), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                if as_text:
                    kept[-1] = kept[-1].decode(errors="ignore")
                removed.append([{"start": a, "stop": b} for a, b in gone])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, kind)], [*names, "kept", "removed"])

    return joined.mapInArrow(cut, schema)
