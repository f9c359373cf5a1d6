"""Toxicity scoring; the insults here are nonsense words made up for the test."""

import numpy as np

from kettlebell.llm import toxicity
from kettlebell.llm.toxicity import Lexicon, Term

SCHEMA = "doc_id long, text string, score string, toxic int"


def test_automaton_finds_misspelled_terms():
    lexicon = Lexicon([Term("blorgface", True, 2), Term("snarf", False, 0)])
    assert lexicon.find("blorgface") == (0, 0)
    assert lexicon.find("blorgfcae") == (1, 0)  # neighbours swapped
    assert lexicon.find("blrgfaces") == (2, 0)
    assert lexicon.find("snarfing") == (0, 1)
    assert lexicon.find("blueface") is None and lexicon.find("snark") is None


def test_quotation_is_told_from_abuse():
    lexicon = Lexicon([Term("blorgface", True, 1)])
    quoted = lambda text: [h[2] for h in lexicon.hits(text)]
    assert quoted("You are a blorgface") == [False]
    assert quoted('He wrote a note about "the blorgface affair" today') == [True]
    assert quoted("You Blorgface. She said blorgface") == [False, True]


def texts(random, count, first):
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(count):
        text = list(random.choice(words, 60))
        if i % 4 == 0:
            text[int(random.integers(0, 60))] = str(random.choice(["blorgface", "snarfling", "blorgfacce"]))
        rows.append((first + i, " ".join(text), "x", int(i % 4 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    random = np.random.default_rng(11)
    labelled = spark.createDataFrame([*texts(random, 400, 0), (None, None, None, None), (1, None, "x", 0), (1, "", "x", 0)], SCHEMA)
    model = toxicity.learn(labelled)
    held_out = texts(random, 200, 1000)
    got = toxicity.score(spark.createDataFrame([*held_out, (1, None, "x", 0), (1, "", "x", 0)], SCHEMA), *model).collect()
    assert len(got) == 202
    assert all((r["score"] >= 0.3) == bool(r.toxic) for r in got)


def test_nothing_to_learn_or_score(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = toxicity.learn(empty)
    assert toxicity.score(empty, *model).count() == 0
    assert toxicity.score(spark.createDataFrame([(1, "some text", "x", 0)], SCHEMA), *model).first()["score"] < 0.3


def test_terms_of_a_language_with_few_labels_enter(spark):
    random = np.random.default_rng(4)
    rare = lambda i, toxic: (9000 + i, " ".join([*(f"mot{n}" for n in random.integers(0, 80, 40)), "grumchon" if toxic else "plume"]), "x", toxic)
    labelled = [*texts(random, 400, 0), *(rare(i, int(i < 5)) for i in range(500)), (5, "a label that means nothing", "x", 7)]
    model = toxicity.learn(spark.createDataFrame(labelled, SCHEMA))
    assert "grumchon".startswith(tuple(t.text for t in model[0] if t.text[0] == "g"))
    got = toxicity.score(spark.createDataFrame([rare(i, i % 2) for i in range(100, 140)], SCHEMA), *model).collect()
    assert all((r["score"] >= 0.3) == bool(r.toxic) for r in got)
