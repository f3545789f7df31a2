"""Distributed tiles, exact quantiles and rank-sum AUC against brute force."""

from __future__ import annotations

import random

import pytest

from tabsmith.operators import ranking
from tabsmith.operators.ranking import exact_quantiles, rank_sum_auc, tile_table


def _brute_tiles(values, k):
    n = len(values)
    order = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    q, r = divmod(n, k)
    tiles, i = {}, 0
    for t in range(1, k + 1):
        size = q + 1 if t <= r else q
        chunk = order[i : i + size]
        i += size
        if chunk:
            nn = [v for v in chunk if v is not None]
            tiles[t] = (min(nn) if nn else None, max(nn) if nn else None, len(chunk))
    return tiles


def _tiles(spark, values, k=10, ranges=None):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return {r["tile"]: (r["min_value"], r["max_value"], r["count"]) for r in tile_table(df, "v", k).collect()}


def test_tile_sizes_small_cases(spark):
    got = _tiles(spark, [float(i) for i in range(23)])
    assert [got[t][2] for t in sorted(got)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    got3 = _tiles(spark, [5.0, 1.0, 3.0])
    assert got3 == {1: (1.0, 1.0, 1), 2: (3.0, 3.0, 1), 3: (5.0, 5.0, 1)}


def test_tiles_with_ties_and_nulls_match_brute_force(spark):
    rng = random.Random(3)
    # A heavy value holding a third of the rows, NULLs, and a spread of others.
    values = [7.0] * 400 + [None] * 57 + [float(rng.randint(0, 50)) for _ in range(743)]
    rng.shuffle(values)
    assert _tiles(spark, values) == _brute_tiles(values, 10)


def test_exact_quantiles_one_to_ten(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)] + [(None,)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    assert (row["q0"], row["q1"], row["q2"]) == (3.0, 5.0, 8.0)


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 200)) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    row = exact_quantiles(df, "v", probs).first()
    s = sorted(values)
    for i, p in enumerate(probs):
        want = next(v for v in s if sum(1 for x in s if x <= v) >= p * len(s))
        assert row[f"q{i}"] == want


@pytest.mark.parametrize("accuracy", [4, 50, 10_000])
def test_ranks_are_exact_however_rough_the_guesses(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ranking, "ACCURACY", accuracy)
    rng = random.Random(12)
    values = [rng.gauss(0, 1e6) for _ in range(3000)] + [5.0] * 1000 + [-0.0, 0.0, float("-inf"), float("inf")] + [float("nan")] * 3
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(4)
    ranks = [0, 1, 2, 1500, 1777, 2500, 4002, 4003, 4004, len(values) - 1]
    ordered = sorted(values, key=lambda v: (v != v, v))
    found = ranking.values_at(df, "v", ranks, len(values))
    assert [repr(found[r] + 0.0) for r in ranks] == [repr(ordered[r] + 0.0) for r in ranks]


def test_rank_sum_auc_with_ties(spark):
    pos = [0.9, 0.6, 0.5, 0.2]
    neg = [0.7, 0.6, 0.4, 0.1, 0.1]
    df = spark.createDataFrame([(s, 1) for s in pos] + [(s, 0) for s in neg], "s double, y int")
    auc = rank_sum_auc(df, "s", "y").first()["roc_auc"]
    assert abs(auc - 0.675) < 1e-12


def test_rank_sum_auc_brute_force(spark):
    rng = random.Random(5)
    rows = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(600)]
    df = spark.createDataFrame(rows, "s double, y int")
    p = [s for s, y in rows if y == 1]
    n = [s for s, y in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in p for b in n) / (len(p) * len(n))
    assert abs(rank_sum_auc(df, "s", "y").first()["roc_auc"] - want) < 1e-12


def test_many_ranges_use_the_same_offsets(spark):
    """With more ranges than the CASE-tree limit, results are unchanged."""
    from tabsmith.operators import ranking

    rng = random.Random(9)
    values = [float(rng.randint(0, 5000)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    hist = ranking.value_histogram(df, "v")
    few, g1 = ranking.prefix_sums(hist, "v", ["_n"], ranges=8)
    many, g2 = ranking.prefix_sums(hist, "v", ["_n"], ranges=300)
    a = {r["v"]: r["_n_before"] for r in few.collect()}
    b = {r["v"]: r["_n_before"] for r in many.collect()}
    assert a == b and g1 == g2
    s = sorted(values)
    assert all(a[v] == sum(1 for x in s if x < v) for v in list(a)[:50])
