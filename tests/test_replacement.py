"""Replaced tables and models: readers keep what they have, failures change nothing; and rules that have no cut-off."""

import datetime

import pytest
from pyspark.sql import functions as F

from tabsmith.functions.casting import strict_bigint, strict_double
from tabsmith.operators.ranking import prefix_sums
from tabsmith.plans import credit_prepare
from tabsmith.workspace import Workspace

from .conftest import source


def test_first_result_stays_readable_after_a_second_run(spark):
    first = credit_prepare.split_table(spark, source("sf0.001"))
    rows = first.count()
    second = credit_prepare.split_table(spark, source("sf0.001"))
    assert first.count() == second.count() == rows


def test_table_can_be_made_from_itself_and_survives_a_failed_write(spark):
    ws = Workspace(spark, "/tables/replaced")
    assert not ws.has_table("t")
    with pytest.raises(LookupError):
        ws.table("t")
    ws.save_table(spark.range(3), "t")
    ws.save_table(ws.table("t").union(spark.range(2)), "t")
    with pytest.raises(Exception, match="broken"):
        ws.save_table(spark.range(1).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), "t")
    assert ws.table("t").count() == spark.table(ws.table_name("t")).count() == 5
    ws.save_table(spark.range(1).select(F.lit("x").alias("other")), "t")
    assert spark.table(ws.table_name("t")).columns == ["other"]


def test_holders_current_is_the_same_after_a_second_merge(spark):
    first = credit_prepare.holders_current(spark, source("sf0.001"))
    second = credit_prepare.holders_current(spark, source("sf0.001"))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_number_before_a_line_break_is_no_literal(spark):
    row = spark.createDataFrame([("2\n", " 2 ")], "a string, b string").select(strict_bigint("a"), strict_double("a"), strict_bigint("b"), strict_double("b")).first()
    assert tuple(row) == (None, None, 2, 2.0)


@pytest.mark.parametrize("ranges", [1, 10, 100])
def test_running_sums_for_any_number_of_ranges(spark, ranges):
    values = [float(i) for i in range(300)] + [float("nan")]
    hist = spark.createDataFrame([(v, 2) for v in values], "v double, n long")
    out, totals = prefix_sums(hist, "v", ["n"], ranges=ranges)
    found = sorted((r["n_before"] for r in out.collect()))
    assert totals == {"n": 602} and found == list(range(0, 602, 2))
