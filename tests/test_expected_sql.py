"""Every job with expected-result SQL equals that SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from tabsmith.plans import  credit_profile

from .conftest import assert_same_rows, data_root, duck

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


def _within_rank_band(values: list[float], q: float, p: float) -> bool:
    m = len(values)
    below = sum(1 for v in values if v < q)
    upto = sum(1 for v in values if v <= q)
    return q in values and below - 0.01 * m <= p * m <= upto + 0.01 * m


def test_sketch_quartiles_within_rank_band(spark):
    src = os.path.join(data_root(), "sf0.01")
    typed = credit_profile.typed(spark, src)
    limits = [r[0] for r in typed.select("credit_limit").collect() if r[0] is not None]
    row = credit_profile.limit_summary(spark, src).first()
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert _within_rank_band(limits, row[name], p), name


def test_sketch_medians_per_segment_within_rank_band(spark):
    src = os.path.join(data_root(), "sf0.01")
    typed = credit_profile.typed(spark, src).select("sex", "credit_limit").collect()
    for r in credit_profile.profile_by_sex(spark, src).collect():
        group = [x["credit_limit"] for x in typed if x["sex"] == r["sex"] and x["credit_limit"] is not None]
        if group:
            assert _within_rank_band(group, r["median_limit"], 0.5), r["sex"]
        else:
            assert r["median_limit"] is None


def test_reports_with_sketch_medians_equal_sql_elsewhere(spark):
    """All columns but the approximate medians, which stay within their rank band."""
    src, con = os.path.join(data_root(), "sf0.01"), duck("sf0.01")
    cases = [
        (credit_profile.age_summary, credit_profile.AGE_SUMMARY_SQL, "median_age"),
        (credit_profile.profile_by_education, credit_profile.PROFILE_BY_EDUCATION_SQL, "median_limit"),
    ]
    for job, sql, median in cases:
        assert_same_rows(job(spark, src).drop(median), f"SELECT * EXCLUDE ({median}) FROM ({sql})", con)
    typed = credit_profile.typed(spark, src).select("age", "education_level", "credit_limit").collect()
    ages = [r["age"] for r in typed if r["age"] is not None]
    assert _within_rank_band(ages, credit_profile.age_summary(spark, src).first()["median_age"], 0.5)
    for r in credit_profile.profile_by_education(spark, src).collect():
        limits = [x["credit_limit"] for x in typed if x["education_level"] == r["education_level"] and x["credit_limit"] is not None]
        assert _within_rank_band(limits, r["median_limit"], 0.5) if limits else r["median_limit"] is None
