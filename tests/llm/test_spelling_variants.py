"""Spelling groups against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kettlebell.llm import spelling_variants
from kettlebell.llm.stored import stored


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def by_all_pairs(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 2 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def grouped(spark, occurrences):
    rows = spelling_variants.spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string")).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    chosen = random.Random(11)
    occurrences = [None, "", "abcd", "abcd", "abcd"]
    for _ in range(120):
        word = "".join(chosen.choice("abcé") for _ in range(chosen.randrange(5, 9)))
        for _ in range(4):  # a word and made-up misspellings of it
            occurrences += [word] * chosen.choice((2, 3, 6, 7, 14, 30))
            at = chosen.randrange(len(word))
            word = word[:at] + chosen.choice(("", "b", "aé")) + word[at + 1 :]
    occurrences += ["aaaaaaaa"] * 5 + ["aaaaaaaaa"] * 50 + ["🦊🦊🦊🦊🦊"] * 3 + ["🦊🦊🦊🦊🐻"] * 9
    expected = by_all_pairs(occurrences)
    assert sum(bool(r[0]) for r in expected.values()) > 50
    assert grouped(spark, occurrences) == expected


def test_keys_of_words_are_shuffled_not_broadcast(spark):
    words = stored(spark.createDataFrame([("running", 5), ("runing", 3)], "word string, n long"))
    plan = spelling_variants.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_table_and_short_words(spark):
    assert grouped(spark, []) == {}
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(spark.createDataFrame([], "word string"), shortest=3)


def test_runs_of_latin_letters(spark):
    row = spark.createDataFrame([("L'ÉTÉ à Zürich2x, ÀB", )], "t string").select(spelling_variants.word_runs(F.col("t")).alias("w")).first()
    assert row.w == ["l", "ÉtÉ", "à", "zürich", "x", "Àb"]
