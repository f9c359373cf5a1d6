"""Document fingerprints: all shingle hashes below a fixed fraction of their range.

A shingle is five words in a row, in lower case; a shorter text is one shingle.  A text keeps
a quarter of its shingles whatever its length, and the same ones as any other text that has
them.  So sketches can be merged, and the share of a short text that a long one contains can
be estimated from both sketches alone.  The least hash is always kept, so only texts without
words have an empty sketch.

Everything here is a column expression.  A sketch is an ascending array of distinct hashes
under 2^32; it needs a few times the text's own size in memory while it is made.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
SHARE = 0.25
_RANGE = 1 << 32


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _retained(hashes: Column, share: float) -> Column:
    kept = _let(F.array_min(hashes), lambda least: F.filter(hashes, lambda h: (h < int(share * _RANGE)) | (h == least)))
    return F.sort_array(F.array_distinct(kept))


def sketch(text: Column, words: int = WORDS, share: float = SHARE) -> Column:
    """The sketch of ``text``; a null text counts as empty."""

    def of(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - words, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(words))).bitwiseAND(_RANGE - 1))
        return F.when(F.size(found) == 0, F.array().cast("array<bigint>")).otherwise(_let(hashes, lambda h: _retained(h, share)))

    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return _let(F.array_remove(split, ""), of)


def merged(sketches: Column, share: float = SHARE) -> Column:
    """The sketch of several texts from an array of theirs."""
    return _let(F.flatten(sketches), lambda h: _retained(h, share))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of one text's shingles that another has too, from 0 to 1.

    An empty text is contained in any other.
    """
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the text with fewer hashes in the other; 0 if just one has no words."""
    one_empty = (F.size(a) == 0) != (F.size(b) == 0)
    return F.when(one_empty, 0.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.least(F.size(a), F.size(b)), F.lit(1)) + F.when(F.size(a) == 0, 1.0).otherwise(0.0))


def as_text(hashes: Column) -> Column:
    """A sketch as base64 of its hashes, four bytes each."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))
