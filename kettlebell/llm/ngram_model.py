"""Interpolated modified Kneser-Ney bigram model of a corpus, and texts scored with it.

Spark counts words, then pairs of words, over all training texts.  Tasks write the merged
counts as sorted arrays to the shared checkpoint folder, one file for each range of hashes.
For scoring, workers map these files into memory: a lookup is a binary search that touches
a few pages, so the model may be far larger than a worker's memory.

Counts of pairs are 32-bit floats: exact up to 16 million, and within 1e-7 beyond.

Words are known by the rank of their hash among all training words.  A pair's key holds
both ranks, multiplied by an odd constant, which spreads frequent words over all files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.arrow import raw_texts
from kettlebell.operators.materialize import checkpoint_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_END = np.uint64(xxhash.xxh64_intdigest(b" "))
_LOW = np.uint64(0xFFFFFFFF)
CHUNK_WORDS = 1 << 20
_BLOB = "part int, keys binary, a binary, b binary"


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def _save(uri: str, *arrays: np.ndarray) -> None:
    """Writes arrays of equal length one after the other; a repeated task writes the same."""
    fs, path = _open(uri)
    part = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a))
    fs.move(part, path)


def _mapped(uri: str) -> np.ndarray:
    """The file's bytes, mapped into memory; from a remote store by way of an unnamed file."""
    fs, path = _open(uri)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.TemporaryFile() as own, fs.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            own.write(block)
        own.flush()
        return np.memmap(own, np.uint8, "r")


@dataclass
class SortedFiles:
    """Sorted 64-bit keys with columns of values, in files for rising ranges of keys."""

    folder: str
    name: str
    parts: int
    sizes: list[int]
    types: tuple[str, ...]
    _open_files: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open_files": {}}

    @property
    def bases(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)

    def arrays(self, part: int) -> list[np.ndarray]:
        if part not in self._open_files:
            n, at, out = self.sizes[part], 0, []
            data = _mapped(f"{self.folder}/{self.name}-{part:06d}")
            for kind in ("u8", *self.types):
                width = np.dtype(kind).itemsize * n
                out.append(data[at : at + width].view(kind))
                at += width
            self._open_files[part] = out
        return self._open_files[part]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each of the sorted ``keys`` among all keys, -1 if missing, and its values."""
        ranks = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys), kind) for kind in self.types]
        edges = np.searchsorted(part_of(keys, self.parts), np.arange(self.parts + 1))
        for part, base in enumerate(self.bases[:-1]):
            start, stop = edges[part], edges[part + 1]
            if start == stop or not self.sizes[part]:
                continue
            own, *columns = self.arrays(part)
            at = np.minimum(np.searchsorted(own, keys[start:stop]), len(own) - 1)
            hit = np.flatnonzero(own[at] == keys[start:stop])
            ranks[start + hit] = base + at[hit]
            for out, column in zip(values, columns):
                out[start + hit] = column[at[hit]]
        return ranks, values


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of 64-bit numbers each key is in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys, and the sum of each column of values over equal keys."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def _blobs(keys: np.ndarray, a: np.ndarray, b: np.ndarray, edges_of: np.ndarray, parts: int) -> pa.RecordBatch:
    edges = np.searchsorted(edges_of, np.arange(parts + 1))
    spans = [(p, slice(edges[p], edges[p + 1])) for p in range(parts) if edges[p] < edges[p + 1]]
    columns = [pa.array([p for p, _ in spans], pa.int32())]
    columns += [pa.array([x[s].tobytes() for _, s in spans], pa.binary()) for x in (keys, a, b)]
    return pa.RecordBatch.from_arrays(columns, ["part", "keys", "a", "b"])


def _merged(batches: Iterator[pa.RecordBatch], kinds: tuple[str, str, str]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Summed arrays of each part; rows are sorted by part and folded in as they come."""
    part, held, waiting = None, None, []

    def fold() -> tuple[np.ndarray, ...]:
        return _summed(*(np.concatenate(x) for x in zip(*([held] if held else []), *waiting)))

    for batch in batches:
        for p, *blobs in zip(*(c.to_pylist() for c in batch.columns)):
            if p != part and part is not None:
                yield part, fold()
                held, waiting = None, []
            part = p
            waiting.append([np.frombuffer(x, kind) for x, kind in zip(blobs, kinds)])
            if sum(len(w[0]) for w in waiting) > max(1 << 21, len(held[0]) if held else 0):
                held, waiting = fold(), []
    if part is not None:
        yield part, fold()


def _word_chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Word hashes of many texts, each followed by the end token; the texts' token counts."""
    hashes, counts, rows, total = [], [], [], 0
    for batch in batches:
        others = list(zip(*(c.to_pylist() for i, c in enumerate(batch.columns) if i != column))) or [()] * batch.num_rows
        for text, other in zip(raw_texts(batch.column(column)), others):
            words = text.lower().split()
            own = np.empty(len(words) + 1, np.uint64)
            own[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            own[-1] = _END
            hashes.append(own)
            counts.append(len(own))
            rows.append(other)
            total += len(own)
            if total >= CHUNK_WORDS:
                yield np.concatenate(hashes), np.array(counts), rows
                hashes, counts, rows, total = [], [], [], 0
    if rows:
        yield np.concatenate(hashes), np.array(counts), rows


def _counted(texts: DataFrame, keys_of: Callable, parts: int, kind: str) -> DataFrame:
    """Counts of keys, added up within each task before they are dealt out by part."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = None, 0
        for hashes, counts, _ in _word_chunks(batches, 0):
            keys, times = np.unique(keys_of(hashes, counts), return_counts=True)
            new = keys, times.astype(kind)
            held = new if held is None else _summed(*(np.concatenate(x) for x in zip(held, new)))
            if len(held[0]) > 1 << 22:
                yield _blobs(*held, np.zeros(len(held[0]), np.uint8), part_of(held[0], parts), parts)
                held = None
        if held is not None:
            yield _blobs(*held, np.zeros(len(held[0]), np.uint8), part_of(held[0], parts), parts)

    return texts.mapInArrow(step, _BLOB).repartition(parts, "part").sortWithinPartitions("part")


def _bigrams(words: SortedFiles, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each token its rank, the rank before it, and its training count.

    An unseen word ranks one past the last; the start of a text ranks two past.
    """
    distinct, where = np.unique(hashes, return_inverse=True)
    ranks, (times,) = words.find(distinct)
    size = int(words.bases[-1])
    word = np.where(ranks < 0, size, ranks)[where]
    before = np.concatenate([[size + 1], word[:-1]])
    before[np.concatenate([[0], np.cumsum(counts)[:-1]])] = size + 1
    return word, before, times[where]


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return ((before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)) * _MIX


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from the number of
    entries that occur once to four times.  Where these are too few, the middle of the range."""
    if min(n) <= 0:
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


@dataclass
class Model:
    """The files of a fitted model and the few numbers that hold for all words."""

    words: SortedFiles
    pairs: SortedFiles
    contexts: SortedFiles
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float
    distinct_pairs: int


def fit(texts: DataFrame, text_col: str = "text") -> Model:
    """Counts every word and pair of neighbouring words in all of ``texts``.

    Null and empty texts count as an end alone.  The files stay in the checkpoint folder,
    as checkpoints do, since scores are computed when a query runs.
    """
    spark = texts.sparkSession
    folder = f"{checkpoint_dir(spark)}/ngrams-{uuid.uuid4().hex}"
    fs, path = _open(folder)
    fs.create_dir(path, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    texts = texts.select(F.col(text_col).cast("string"))

    def write(name: str, kind: str) -> Callable:
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, (keys, times, _) in _merged(batches, ("u8", kind, "u1")):
                _save(f"{folder}/{name}-{part:06d}", keys, times)
                rare = [int((times == k).sum()) for k in (1, 2, 3, 4)]
                yield pa.RecordBatch.from_pylist([{"part": part, "n": len(keys), "total": int(times.sum(dtype=np.int64)), "rare": rare}], schema)

        schema = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("total", pa.int64()), ("rare", pa.list_(pa.int64()))])
        return step

    def files(name: str, rows: list, types: tuple[str, ...]) -> SortedFiles:
        found = {r.part: r.n for r in rows}
        return SortedFiles(folder, name, parts, [found.get(p, 0) for p in range(parts)], types)

    summary = "part int, n long, total long, rare array<long>"
    rows = _counted(texts, lambda hashes, _: hashes, parts, "u8").mapInArrow(write("words", "u8"), summary).collect()
    words, tokens = files("words", rows, ("u8",)), sum(r.total for r in rows)
    size = int(words.bases[-1])
    if size + 2 >= 1 << 32:
        raise ValueError("more than four billion distinct words")

    def pair_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        word, before, _ = _bigrams(words, hashes, counts)
        return _pair_keys(before, word)

    rows = _counted(texts, pair_keys, parts, "f4").mapInArrow(write("pairs", "f4"), summary).collect()
    pairs = files("pairs", rows, ("f4",))
    pair_discounts = discounts([sum(r.rare[k] for r in rows) for k in range(4)])

    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word: how often it comes before another and what its discounts add up to;
        and how many different words it follows."""
        for batch in batches:
            for part in batch.column(0).to_pylist():
                keys, times = pairs.arrays(part)
                plain = keys * _UNMIX
                first, uses, rest = _summed(plain >> np.uint64(32), times.astype(np.uint64), pair_discounts[np.minimum(times, 3).astype(np.int64)].astype(np.float32))
                # Ranks of followed words go below those of preceding ones, in one sorted column.
                second, follows = np.unique(plain & _LOW, return_counts=True)
                ids = np.concatenate([second, first + np.uint64(size + 2)])
                spread = ids * np.uint64((1 << 63) // (size + 2))
                values = np.concatenate([follows.astype(np.uint64), uses]), np.concatenate([np.zeros(len(second)), rest]).astype(np.float32)
                yield _blobs(spread, *values, part_of(spread, parts), parts)

    def write_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (keys, a, b) in _merged(batches, ("u8", "u8", "f4")):
            _save(f"{folder}/contexts-{part:06d}", keys, a, b)
            follows = a[keys < np.uint64((1 << 63) // (size + 2)) * np.uint64(size + 2)]
            rare = [int((follows == k).sum()) for k in (1, 2, 3, 4)] + [len(follows)]
            yield pa.RecordBatch.from_pylist([{"part": part, "n": len(keys), "total": 0, "rare": rare}], pa.schema([("part", pa.int32()), ("n", pa.int64()), ("total", pa.int64()), ("rare", pa.list_(pa.int64()))]))

    filled = [p for p in range(parts) if pairs.sizes[p]]
    stats = spark.createDataFrame([(p,) for p in filled], "part int").repartition(max(1, len(filled)), "part").mapInArrow(by_word, _BLOB)
    rows = stats.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(write_contexts, summary).collect()
    contexts = files("contexts", rows, ("u8", "f4"))
    rare = [sum(r.rare[k] for r in rows) for k in range(5)]
    word_discounts = discounts(rare[:4])
    distinct = int(pairs.bases[-1])
    rest = word_discounts[1] * rare[0] + word_discounts[2] * rare[1] + word_discounts[3] * (rare[4] - rare[0] - rare[1])
    return Model(words, pairs, contexts, tokens, pair_discounts, word_discounts, rest, distinct)


def log_probabilities(model: Model, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each token's probability after the one before it, and its training count."""
    size = int(model.words.bases[-1])
    word, before, times = _bigrams(model.words, hashes, counts)
    scale = np.uint64((1 << 63) // (size + 2))

    def context(ids: np.ndarray) -> list[np.ndarray]:
        distinct, where = np.unique(ids, return_inverse=True)
        return [v[where] for v in model.contexts.find(distinct.astype(np.uint64) * scale)[1]]

    follows, _ = context(word)
    uses, rest = context(before + size + 2)
    keys, where = np.unique(_pair_keys(before, word), return_inverse=True)
    (pairs,) = model.pairs.find(keys)[1]
    pairs = pairs[where]
    single = follows - model.word_discounts[np.minimum(follows, 3).astype(np.int64)] + model.word_rest / (size + 1)
    single = np.maximum(single, 1e-12) / max(1, model.distinct_pairs)
    both = (pairs - model.pair_discounts[np.minimum(pairs, 3).astype(np.int64)] + rest.astype(float) * single) / np.maximum(uses, 1)
    return np.log10(np.where(uses > 0, both, single)), times


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` of every whole text.

    ``score`` is the model's log10 probability of the text, its end included, and
    ``base_score`` that of single words with half a count added to each.  Null and empty
    texts are an end alone.  With no training texts, all words are equally unlikely.
    """
    size, tokens = int(model.words.bases[-1]), model.tokens

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts, rows in _word_chunks(batches, 1):
            found, times = log_probabilities(model, hashes, counts)
            base = np.log10((times + 0.5) / (tokens + 0.5 * (size + 1)))
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array(counts, pa.int64()), pa.array(np.add.reduceat((times > 0).astype(np.int64), starts)), pa.array(np.full(len(rows), tokens, np.int64))]
            columns += [pa.array(np.add.reduceat(x, starts), pa.float64()) for x in (base, found)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(step, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_col)
