"""Nearest neighbours and vector links against brute force, odd vectors included."""

import numpy as np

from kettlebell.llm.learned_partitions import nearest
from kettlebell.llm.pstable_links import near_vector_groups

SCHEMA = "vec_id long, embedding array<double>, id string, part int"


def vectors(groups, seed=1):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(groups, 16))
    near = centres[random.integers(0, groups, 600)] + random.normal(size=(600, 16)) * random.choice([0.02, 0.2, 0.6], (600, 1))
    return {i: v for i, v in enumerate(np.concatenate([near, np.repeat(near[:1], 40, axis=0)]))}


ODD = {9000: None, 9001: [0.0] * 16, 9002: [1.0] * 15 + [None], 9003: [float("nan")] * 16, 9004: [float("inf")] + [1.0] * 15}


def frame(spark, found):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in found.items()]
    return spark.createDataFrame(rows, SCHEMA)


def cosines(found):
    x = np.array(list(found.values()))
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_search_finds_the_nearest(spark):
    found = vectors(30)
    got = nearest(frame(spark, found | ODD), "id % 20 = 0").collect()
    near = cosines(found)
    hits = 0
    for query in range(0, len(found), 20):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - near[query, r.vec_id]) < 1e-12 and r.vec_id != query for r in own)
        fifth = np.sort(np.delete(near[query], query))[-5]
        hits += sum(r.score >= fifth - 1e-12 for r in own)
    assert hits >= 0.9 * len(got)
    assert {r.query_id for r in got} == set(range(0, len(found), 20))


def test_queries_visit_parts_until_these_hold_enough_rows(spark):
    found = vectors(30)
    got = nearest(frame(spark, found), "id % 20 = 0", k=150, recall=0.0).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == dict.fromkeys(range(0, len(found), 20), 150)


def test_links_equal_brute_force(spark):
    found = vectors(60)
    linked = cosines(found) >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(linked))
    while True:
        new = np.minimum(component, np.where(linked, component, len(linked)).min(axis=1))
        if (new == component).all():
            break
        component = new
    got = {r.vec_id: r for r in near_vector_groups(frame(spark, found | ODD)).collect()}
    assert len(got) == len(found) + len(ODD)
    assert [got[i].n_links for i in found] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in found] == component.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in ODD)


def test_repeated_ids_keep_a_row_each(spark):
    x, y = [1.0] + [0.0] * 15, [0.0, 1.0] + [0.0] * 14
    rows = [(7, x), (7, x), (7, y), (3, y), (9, y), (7, None), (None, x)]
    got = near_vector_groups(spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (3, 2, 3, True), (7, 0, 7, True), (7, 1, 7, True), (7, 1, 7, True), (7, 2, 3, False), (9, 2, 3, False),
    ]


def test_tables_without_usable_vectors(spark):
    assert near_vector_groups(frame(spark, {})).count() == 0
    assert nearest(frame(spark, {}), "id % 20 = 0").count() == 0
    assert near_vector_groups(frame(spark, ODD)).count() == len(ODD)
    assert nearest(frame(spark, ODD), "id % 20 = 0").count() == 0
