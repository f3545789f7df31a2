"""Strict casts, rounding, keyed split and correlation guards on small built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabsmith.functions import keyed_fraction, round_half_away, safe_corr, strict_bigint, strict_double
from tabsmith.operators.prepare import add_row_totals, binary_label, train_test_split


def test_strict_double_cases(spark):
    df = spark.createDataFrame([("12.5",), (" ",), ("abc",), (None,), (" 7 ",), ("NaN",), ("inf",), ("1d",), ("-.5",)], "s string")
    got = [r[0] for r in df.select(strict_double("s")).collect()]
    assert got == [12.5, None, None, None, 7.0, None, None, None, -0.5]


def test_strict_bigint_cases(spark):
    df = spark.createDataFrame([(" 7 ",), ("1.5",), ("2.0",), (" 2",), ("2 ",), ("F",), ("n/a",), ("",), (None,), ("99999999999999999999",)], "s string")
    got = [r[0] for r in df.select(strict_bigint("s")).collect()]
    assert got == [7, None, None, 2, 2, None, None, None, None, None]


def test_row_total_null_propagates(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, None), (1.0, 2.0, 3.0, 4.0, 5.0, 6.0)], "a double, b double, c double, d double, e double, f double")
    got = [r["t"] for r in add_row_totals(df, {"t": list("abcdef")}).collect()]
    assert got == [None, 21.0]


def test_binary_label_exact_match_only(spark):
    df = spark.createDataFrame([("Yes",), ("No",), (None,), ("yes",), (" Yes",)], "c string")
    assert [r[0] for r in df.select(binary_label("c", "Yes")).collect()] == [1, 0, 0, 0, 0]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.345,), (-2.345,), (0.125,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [2.35, -2.35, 0.13, -0.13, None]


def test_keyed_fraction_matches_md5_prefix(spark):
    import hashlib

    keys = ["0001-ABCDE", "42", "x"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(keyed_fraction("k", 42)).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 4294967296 for k in keys]
    assert got == want


def test_split_survives_repartitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("holder_id"))
    a = {r[0]: r[1] for r in train_test_split(df, "holder_id").collect()}
    b = {r[0]: r[1] for r in train_test_split(df.repartition(7, "holder_id"), "holder_id").collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_safe_corr_constant_and_short_inputs_are_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, None)], "y double, c double, s double")
    row = df.agg(safe_corr("y", "c").alias("const"), safe_corr("y", "s").alias("short"), safe_corr("y", "y").alias("self")).first()
    assert row["const"] is None and row["short"] is None and abs(row["self"] - 1.0) < 1e-12


def test_keyless_split_is_seeded(spark):
    df = spark.range(1000).repartition(1)
    a = [r["is_train"] for r in train_test_split(df, None, seed="s").collect()]
    b = [r["is_train"] for r in train_test_split(df, None, seed="s").collect()]
    assert a == b and 0.6 < sum(a) / len(a) < 0.8


def test_latest_per_key_with_hot_key_and_ties(spark):
    import random

    from tabsmith.operators.prepare import latest_per_key

    rng = random.Random(4)
    # A hot key holds a third of the rows; order ties are broken by the second column.
    rows = [(1 if i % 3 == 0 else rng.randint(2, 60), rng.randint(0, 5), i, f"v{i}") for i in range(900)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, seq bigint, payload string")
    got = {r["k"]: tuple(r) for r in latest_per_key(df, "k", ["t", "seq"]).collect()}
    want = {}
    for r in rows:
        if r[0] not in want or (r[1], r[2]) > (want[r[0]][1], want[r[0]][2]):
            want[r[0]] = r
    assert got == want
