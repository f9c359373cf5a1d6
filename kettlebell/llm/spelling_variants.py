"""Groups spelling variants: words one letter apart, each with its commoner spelling.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
Such an edit spoils at most one of two disjoint bigrams, so near words share a bigram that is
a pivot of one of them:

1. Each word's bigrams are ordered by how many words hold them, rarest first.  Its prefix is
   the first three, with all that tie with the third.
2. Dynamic programming picks the two disjoint bigrams of the prefix that are rarest together:
   the pivots.
3. Pivots look up the prefixes of other words.  The word with the rarer prefix finds the other
   one there.  The edit lies on one side of the shared pivot, so the other side must agree,
   and so must half of the edited side and its length up to one.  These go into the join key:
   words that share only a bigram never meet.
4. Words that meet are compared exactly.

Frequencies are kept for 65,536 kinds of bigram, whatever the alphabet; bigrams that share a
kind only weaken the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.stored import stored

BIGRAM_KINDS = 1 << 16
#: A prefix of three bigrams holds two disjoint ones.
SHORTEST = 4


def word_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in ``text`` with A-Z in lower case; null gives null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))


def vocabulary(occurrences: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``(word, n)`` of the words with at least ``shortest`` code points and ``rarest`` occurrences."""
    counted = occurrences.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= rarest)


def _kinds(word: str) -> list[int]:
    return [crc32(word[i : i + 2].encode()) % BIGRAM_KINDS for i in range(len(word) - 1)]


def _bigram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words are of each kind."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BIGRAM_KINDS, np.int64)
        for batch in batches:
            total += np.bincount([kind for word in batch.column(0).to_pylist() for kind in _kinds(word)], minlength=BIGRAM_KINDS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["kind", "n"])

    counts = np.zeros(BIGRAM_KINDS, np.int64)
    for kind, n in words.select("word").mapInArrow(count, "kind long, n long").groupBy("kind").agg(F.sum("n")).collect():
        counts[kind] = n
    return counts


def prefix(word: str, counts: np.ndarray) -> list[tuple[int, int]]:
    """Start and count of the three rarest bigrams and those that tie with the third."""
    ranked = sorted((int(counts[kind]), word[i : i + 2], i) for i, kind in enumerate(_kinds(word)))
    return sorted((i, n) for n, gram, i in ranked if (n, gram) <= ranked[2][:2])


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Starts of the two disjoint bigrams with the least total count; ``grams`` by start."""
    best = rarest = None
    waiting = 0
    for start, n in grams:
        while grams[waiting][0] <= start - 2:
            rarest = min(rarest or grams[waiting][::-1], grams[waiting][::-1])
            waiting += 1
        if rarest and (best is None or rarest[0] + n < best[0]):
            best = rarest[0] + n, rarest[1], start
    return best[1:]


def _halves(side: str, shared: str, edited: str, length: int) -> Iterator[str]:
    """Keys of a word whose ``edited`` part meets one of ``length`` code points; one half of
    that part stays."""
    half = length // 2
    if half <= len(edited):
        yield f"{side}<{length} {shared} {edited[:half]}"
    if length - half <= len(edited):
        yield f"{side}>{length} {shared} {edited[len(edited) - length + half:]}"


def _keys(word: str, start: int, slack: int) -> Iterator[str]:
    for side, shared, edited in (("after", word[: start + 2], word[start + 2 :]), ("before", word[start:], word[:start])):
        for length in range(max(0, len(edited) - slack), len(edited) + slack + 1):
            yield from _halves(side, shared, edited, length)


def _keyed(words: DataFrame, counts: np.ndarray, by_pivots: bool) -> DataFrame:
    """A row for each key of each word: of its pivots, or of its whole prefix."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, keys = [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                grams = prefix(word, counts)
                starts = pivots(grams) if by_pivots else [start for start, _ in grams]
                found = [key for start in starts for key in _keys(word, start, int(by_pivots))]
                keys += found
                of += [row] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(column.take(pa.array(of, pa.int64())) for column in batch.columns)], ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(keyed, "key string, word string, n long").withColumn("key", F.xxhash64("key"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for each word and each word near it; ``words`` is ``(word, n)``.

    Words are distinct and have at least four code points.
    """
    counts = _bigram_counts(words)
    finding = _keyed(words, counts, True).toDF("key", "a", "a_n")
    found = _keyed(words, counts, False).toDF("key", "b", "b_n")
    # Spark takes the keys for as few as the words and would send them all to every machine.
    met = finding.join(found.hint("merge"), "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    pair = lambda word, near: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(f"{near}_n").alias("near_n"))
    return met.select(F.inline(F.array(pair("a", "b"), pair("b", "a")))).distinct()


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """``(word, root)``: where following ``form`` ends.  Each step doubles the reach of every
    word; ``longest`` bounds the number of forms in a row."""
    reach = stored(forms.select("word", F.col("form").alias("root")))
    for _ in range(longest.bit_length()):
        beyond = reach.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reach = stored(reach.join(beyond.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return reach


def spelling_variants(occurrences: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """The words of ``occurrences`` (column ``word``, a row for each) with their spellings.

    A word's ``form`` is the commonest word near it, of equals the first in code-point order,
    if it occurs at least twice as often; else null.  ``root`` is where forms lead, the word
    itself if it has none.  ``n`` and ``form_n`` count occurrences, ``n_near`` near words.
    Null words don't count; an empty table gives an empty one.
    """
    if shortest < SHORTEST:
        raise ValueError(f"words need at least {SHORTEST} code points")
    words = stored(vocabulary(occurrences, shortest, rarest))
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), commonest.alias("top"))
    formed = -F.col("top.less") >= 2 * F.col("n")
    known = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("top.near")).alias("form"), F.when(formed, -F.col("top.less")).alias("form_n")))
    # Each form at least doubles the count.
    roots = _roots(known.where("form is not null"), int(words.agg(F.max("n")).first()[0] or 1).bit_length())
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
