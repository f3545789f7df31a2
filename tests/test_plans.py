"""Plan shape: no Python outside the archive parser, no single-partition pass over base rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabsmith.operators.ranking import exact_quantiles, ntile, prefix_sums, value_histogram
from tabsmith.plans import churn_profile, credit_prepare, credit_profile, exports

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        churn_profile.churn_segment_rates,
        churn_profile.churn_by_tenure_band,
        credit_prepare.split_table,
        credit_prepare.holders_conflicts,
        credit_profile.profile_by_sex,
        credit_profile.limit_correlations,
    ],
)
def test_no_python_in_jvm_jobs(spark, job):
    assert not any(node in _plan(job(spark, os.path.join(data_root(), "sf0.01"))) for node in PYTHON_NODES)


def test_archive_parser_is_the_only_python_step(spark):
    plan = _plan(exports.archive_quarantine(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("MapInPandas") == 1
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInPandas")


def test_ranking_never_uses_a_single_partition(spark):
    df = spark.range(5000).select((F.col("id") % 97).cast("double").alias("v"))
    hist = value_histogram(df, "v")
    ranked, _ = prefix_sums(hist, "v", ["_n"], ranges=8)
    # Running counts and row numbers are partitioned by value range.
    assert "SinglePartition" not in _plan(ranked)
    small, _ = prefix_sums(hist, "v", ["_n"])
    assert small.count() == 97
    assert "SinglePartition" not in _plan(ntile(df, "v", 10))
    # Quantiles come from counts alone: no value is shuffled.
    assert "Exchange" not in _plan(exact_quantiles(df, "v", [0.5]))


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(credit_prepare.null_audit(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(limit_balance)]" in plan
    assert "ReadSchema: struct<limit_balance:double,sex:string,age:double>" in plan
