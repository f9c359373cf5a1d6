import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from kettlebell.llm import ngram_model

SCHEMA = "doc_id long, text string, score string, n_tokens int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_probabilities_of_all_texts_sum_to_one(spark):
    random = np.random.default_rng(9)
    words = ["a", "b", "c"]
    trained = [" ".join(random.choice(words, random.integers(0, 4), p=[0.6, 0.3, 0.1])) for _ in range(300)]
    model = ngram_model.fit(frame(spark, trained))
    texts = [" ".join(t) for n in range(6) for t in product([*words, "unseen"], repeat=n)]
    total = sum(10**r.score for r in ngram_model.score(frame(spark, texts), model).collect())
    assert 0.97 < total < 1 + 1e-9


def test_base_score_equals_plain_counts(spark):
    trained = ["The cat sat", "the\tCAT ran ", None, "", "É é"]
    scored = ["the cat", None, "", "dog the", "é", "the " * 5000]
    counts = Counter(w for t in trained for w in [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), "<end>"])
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in ngram_model.score(frame(spark, scored), ngram_model.fit(frame(spark, trained))).collect()}
    for i, text in enumerate(scored):
        words = [*(text or "").split(), "<end>"]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words))


def test_held_out_texts_of_the_same_source_score_higher_than_by_single_words(spark):
    random = np.random.default_rng(10)
    follows = {i: random.integers(0, 50, 3) for i in range(50)}

    def text():
        words = [int(random.integers(0, 50))]
        for _ in range(40):
            words.append(int(random.choice(follows[words[-1]])))
        return " ".join(f"w{w}" for w in words)

    model = ngram_model.fit(frame(spark, [text() for _ in range(200)]))
    assert all(r["score"] > r.base_score + 10 for r in ngram_model.score(frame(spark, [text() for _ in range(30)]), model).collect())


def test_empty_tables(spark):
    model = ngram_model.fit(frame(spark, []))
    assert ngram_model.score(frame(spark, []), model).count() == 0
    assert all(math.isfinite(r["score"]) for r in ngram_model.score(frame(spark, ["a b", None]), model).collect())
