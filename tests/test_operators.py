"""Generic operators: numbering, allocation, joins, repair, clipping, latest versions."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kettlebell.operators.clipping import sigma_clip
from kettlebell.operators.joins import band_join, hot_split_join, remap_to_allowed
from kettlebell.operators.numbering import allocate_by_share, global_row_number, ntile_of, number_distinct
from kettlebell.operators.versions import collapse_crowded, latest_versions, split_repeated


def test_number_distinct_is_dense_rank_for_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "B", "é"]), rnd.randint(1, 30), rnd.choice([None, 1.5, 2.0])) for _ in range(600)]
    df = spark.createDataFrame(rows, "s string, n long, x double")
    expected = {t: i + 1 for i, t in enumerate(sorted(set(rows), key=lambda t: (t[0].encode(), t[1], (t[2] is not None, t[2] or 0))))}
    for parts in (1, 3, 17):
        got = number_distinct(df.repartition(parts), ["s", "n", "x"], "id", num_partitions=parts).collect()
        assert {(r.s, r.n, r.x): r.id for r in got} == expected


def test_global_row_number_and_ntile(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(1, 24)], "k long, v double")
    got = global_row_number(df, [F.desc("v"), F.asc("k")], "p", total_col="n", num_partitions=4)
    got = got.withColumn("d", ntile_of("p", "n", 10)).collect()
    order = sorted(range(1, 24), key=lambda k: (-(k % 7), k))
    assert [r.k for r in sorted(got, key=lambda r: r.p)] == order
    sizes = {}
    for r in got:
        sizes[r.d] = sizes.get(r.d, 0) + 1
    assert [sizes[b] for b in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_allocate_by_share_on_the_cut(spark):
    df = spark.createDataFrame([(r, 10) for r in range(1, 11)], "rn long, n long")
    got = [r.g for r in df.select(allocate_by_share("rn", "n").alias("g")).collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5, 6, 7, 10]
    big = spark.createDataFrame([(22, 100), (23, 100), (98, 100), (99, 100)], "rn long, n long")
    assert [r.g for r in big.select(allocate_by_share("rn", "n").alias("g")).collect()] == [1, 2, 9, 10]


def test_band_join_edges_and_open_bound(spark):
    bands = spark.createDataFrame([(1, 0.0, 18.5), (2, 18.5, 25.0), (3, 25.0, None)], "id long, lo double, hi double")
    vals = spark.createDataFrame([(18.49,), (18.5,), (24.99,), (25.0,), (400.0,), (-1.0,)], "v double")
    got = {r.v: r.id for r in band_join(vals, bands, "v", "lo", "hi").collect()}
    assert got == {18.49: 1, 18.5: 2, 24.99: 2, 25.0: 3, 400.0: 3}


def test_remap_rotates_and_is_idempotent(spark):
    allowed = spark.createDataFrame([(8, 2), (8, 3), (9, 1), (9, 3), (9, 4)], "g long, v long")
    df = spark.createDataFrame([(1, 8, 1), (2, 8, 1), (3, 8, 4), (4, 8, 3), (5, 9, 2), (6, 7, 1)], "rid long, g long, v long")
    once = remap_to_allowed(df, allowed, "g", "v", "rid", "out")
    got = {r.rid: r.out for r in once.collect()}
    assert got == {1: 2, 2: 3, 3: 2, 4: 3, 5: 3, 6: None}
    twice = remap_to_allowed(once.drop("v").withColumnRenamed("out", "v"), allowed, "g", "v", "rid", "out")
    assert {r.rid: r.out for r in twice.collect()} == got


def test_hot_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 11) for i in range(3000)], "i long, k long")
    dim = big.groupBy("k").agg(F.count(F.lit(1)).alias("w")).withColumn("name", F.concat(F.lit("k"), F.col("k").cast("string")))
    got = hot_split_join(big, dim, ["k"], "w", 3000, 8)
    plain = big.join(dim.drop("w"), "k")
    assert sorted(got.select("i", "name").collect()) == sorted(plain.select("i", "name").collect())


def test_latest_versions_ties_and_copies(spark):
    rows = [
        (1, 10, "a", float("nan")), (1, 10, "a", float("nan")),    # exact copies at the latest time
        (2, 5, "x", 1.0), (2, 9, "y", 1.0),                        # a later correction wins
        (3, 7, "p", 1.0), (3, 7, "q", 1.0),                        # different rows tie: ambiguous
        (4, 7, None, 2.0), (4, 7, None, 2.0),
    ]
    df = spark.createDataFrame(rows, "k long, t long, s string, x double").withColumn("ts", F.timestamp_seconds("t"))
    got = {r.k: r for r in latest_versions(df, "k", "ts", ["k", "t", "s", "x"], count_versions=True).collect()}
    assert not got[1]._ambiguous and got[1]._versions == 1
    assert got[2]._latest.s == "y" and not got[2]._ambiguous and got[2]._versions == 2
    assert got[3]._ambiguous
    assert not got[4]._ambiguous


def _sent_again(spark):
    """Key 0 comes 500 times in two versions, the others once."""
    return spark.range(1000).select((F.greatest(F.col("id") - 499, F.lit(0))).alias("k"), F.timestamp_seconds(F.col("id") % 2).alias("ts"))


def test_rows_are_shuffled_once_and_only_crowded_keys_collapsed_before(spark):
    df = _sent_again(spark)
    plain, split = (latest_versions(df, "k", "ts", ["k", "ts"], crowded_rows=n) for n in (10_000, 100))
    plan = plain._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("partial_max") < plan.index("Exchange")
    assert sorted(plain.collect()) == sorted(split.collect())
    assert plain.count() == 501


def test_rows_of_keys_that_come_once_are_set_apart(spark):
    df = _sent_again(spark).unionByName(spark.createDataFrame([(-1, None)], "k long, ts timestamp"))
    once, repeated = (rows.collect() for rows in split_repeated(df, "k"))
    assert sorted(r.k for r in once) == [-1, *range(1, 501)]
    assert [r.k for r in repeated] == [0] * 500


def test_copies_of_crowded_keys_are_collapsed(spark):
    df = _sent_again(spark)
    assert collapse_crowded(df, "k", type(df).distinct, limit=100).count() == 502
    assert collapse_crowded(df, "k", type(df).distinct, limit=10_000).count() == 1000


def _brute_clip(values, k=3):
    kept = list(values)
    rounds = 0
    while True:
        rounds += 1
        n = len(kept)
        s, q = sum(kept), sum(v * v for v in kept)
        nxt = [v for v in kept if (n * v - s) ** 2 <= k * k * (n * q - s * s)]
        if len(nxt) == n:
            return len(values), n, rounds, s, q
        kept = nxt


def test_sigma_clip_matches_brute_force(spark):
    rnd = random.Random(5)
    data = {1: [rnd.randint(400, 900) for _ in range(300)] + [10_000_000, 50_000, 9_000], 2: [500] * 20, 3: [100, 101, 5000]}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs]
    got = {r.g: r for r in sigma_clip(spark.createDataFrame(rows, "g long, v double"), "g", "v").collect()}
    for g, vs in data.items():
        sessions, kept, rounds, s, q = _brute_clip(vs)
        r = got[g]
        assert (r.sessions, r.kept, r.rounds, r._s, r._q) == (sessions, kept, rounds, Decimal(s), Decimal(q))


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_exact_rounding_half_away(spark, digits):
    from fractions import Fraction

    from kettlebell.functions.rounding import ratio_round

    pairs = [(1005, 1000), (-1005, 1000), (2, 3), (-2, 3), (1, 8), (125, 1000), (0, 7), (7, 2)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(ratio_round(F.col("n"), F.col("d"), digits).alias("r")).collect()]
    for (n, d), g in zip(pairs, got):
        x = Fraction(n, d) * 10**digits
        mag = int(abs(x) + Fraction(1, 2))
        assert g == (mag if x >= 0 else -mag) / 10**digits


def test_rules_counted_from_one_scan_equal_separate_counts(spark):
    from kettlebell.functions.rules import Rule
    from kettlebell.operators.quality import foreign_key_violations, grouped_counts, summed_counts

    rows = [(1, 5.0), (1, None), (2, -1.0), (9, float("nan")), (None, 3.0), (9, 200.0)]
    counts = grouped_counts(spark.createDataFrame(rows, "k long, v double"), ["k"], [Rule("v", 0, 100, is_double=True)])
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert {tuple(r) for r in summed_counts(counts, "null").collect()} == {("k", 1), ("v", 1)}
    assert {tuple(r) for r in summed_counts(counts, "broken").collect()} == {("v", 3)}
    assert foreign_key_violations(counts, ["k"], parent, ["id"], "rows").first().violations == 2
    assert {r.violations for r in summed_counts(counts.where("false"), "null").collect()} == {0}
