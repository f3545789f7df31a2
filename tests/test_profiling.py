"""Bands, rates, summaries and shares on small built inputs."""

from __future__ import annotations

from tabsmith.operators import profiling as prof


def test_age_bands_positions(spark):
    df = spark.createDataFrame([(29.0, 1.0), (30.0, 1.0), (59.0, 1.0), (60.0, 1.0), (None, 1.0)], "age double, m double")
    lab, pos = prof.band("age", [30, 40, 50, 60], ["a", "b", "c", "d", "e"])
    assert [r[0] + 1 for r in df.select(pos).collect()] == [1, 2, 4, 5, 5]


def test_tenure_bands_positions(spark):
    df = spark.createDataFrame([(11,), (12,), (47,), (48,), (None,)], "t bigint")
    _, pos = prof.band("t", [12, 24, 48], ["0-11", "12-23", "24-47", "48+"])
    assert [r[0] + 1 for r in df.select(pos).collect()] == [1, 2, 3, 4, 4]


def test_rate_counts_only_exact_positive(spark):
    df = spark.createDataFrame([("a", "Yes"), ("a", "No"), ("a", None), ("a", "yes")], "g string, c string")
    row = prof.rate_by_segment(df, "g", "c", "Yes").first()
    assert (row["total"], row["churned"], row["churn_rate_pct"]) == (4, 1, 25.0)


def test_null_group_is_kept_and_totals_sum(spark):
    df = spark.createDataFrame([(None, "Yes"), ("x", "No"), (None, "No")], "g string, c string")
    rows = prof.rate_by_segment(df, "g", "c", "Yes").collect()
    assert sum(r["total"] for r in rows) == 3
    assert {r["g"] for r in rows} == {None, "x"}


def test_numeric_summary_exact_one_to_ten(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    r = prof.numeric_summary(df, "x", exact=True).first()
    assert (r["q1"], r["median"], r["mean"], r["q3"], r["std_dev"], r["cv_percent"]) == (3.0, 5.0, 5.5, 8.0, 3.03, 55.05)


def test_numeric_summary_counts_null_rows_and_zero_mean_cv(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (None,)], "x double")
    r = prof.numeric_summary(df, "x", exact=False).first()
    assert r["n"] == 3 and r["mean"] == 0.0 and r["cv_percent"] is None


def test_class_distribution_percentages_sum_to_100(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("No",), (None,)], "c string")
    rows = prof.class_distribution(df, "c").collect()
    assert [r["c"] for r in rows] == ["Yes", "No", None]
    assert abs(sum(r["percentage"] for r in rows) - 100.0) < 0.05


def test_null_profile_zero_not_null(spark):
    df = spark.createDataFrame([("a", ""), ("b", " ")], "x string, y string")
    r = prof.null_profile(df).first()
    assert (r["total_rows"], r["null_x"], r["null_y"]) == (2, 0, 0)


def test_segment_rates_match_single_reports(spark):
    df = spark.createDataFrame(
        [("F", 0, "Yes"), ("M", 1, "No"), ("F", 1, "Yes"), (None, 0, "No")], "gender string, s bigint, Churn string"
    )
    combined = {(r["dimension"], r["value"]): r["total"] for r in prof.segment_rates(df, ["gender", "s"], "Churn", "Yes").collect()}
    assert combined == {("gender", "F"): 2, ("gender", "M"): 1, ("gender", None): 1, ("s", "0"): 2, ("s", "1"): 2}


def test_segment_without_measures_has_null_mean_and_median(spark):
    df = spark.createDataFrame(
        [(1, 100.0, 0), (1, 300.0, 1), (2, None, 0), (None, 50.0, None)], "sex bigint, limit double, d bigint"
    )
    rows = {r["sex"]: r for r in prof.segment_profile(df, "sex", "limit", "d").collect()}
    assert rows[2]["mean_limit"] is None and rows[2]["median_limit"] is None
    assert rows[1]["default_rate_percent"] == 50.0 and rows[None]["default_rate_percent"] is None
    assert sum(r["amount"] for r in rows.values()) == 4


def test_band_shares_sum_to_100(spark):
    df = spark.createDataFrame([(float(a), 1.0) for a in (18, 25, 33, 41, 47, 52, 64, 70)] + [(None, 2.0)], "age double, m double")
    rows = prof.band_profile(df, "age", [30, 40, 50, 60], ["a", "b", "c", "d", "e"], "m").collect()
    assert [r["age_group"] for r in rows] == ["a", "b", "c", "d", "e"]
    assert abs(sum(r["percent"] for r in rows) - 100.0) < 0.05
    assert rows[-1]["amount"] == 3
