"""Contract history, backtest, model refresh and lift, against plain Python over the same rows."""

from __future__ import annotations

import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tabsmith.operators.ranking import grouped_cuts
from tabsmith.plans import churn_model, export_history, exports
from tabsmith.workspace import Workspace

from .conftest import data_root, source

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("scale", SCALES)
def test_contract_history_equals_plain_python(spark, scale):
    lines = exports.classified_lines(spark.read.parquet(f"{source(scale)}/churn_archives.parquet"))
    last = {}
    for r in exports.current_candidates(lines).collect():
        key, order = (r["customerID"], r["export_month"]), tuple(r[c] for c in exports.MERGE_ORDER)
        if key not in last or order > last[key][0]:
            last[key] = (order, r["Contract"])
    want = set()
    in_order = [(*key, last[key][1]) for key in sorted(last)]
    for customer, months in groupby(in_order, key=lambda x: x[0]):
        runs = [list(run) for _, run in groupby(list(months), key=lambda x: x[2])]
        for i, run in enumerate(runs, 1):
            want.add((customer, i, run[0][2], run[0][1], run[-1][1], len(run), i == len(runs)))
    got = export_history.contract_history(spark, source(scale)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_spells_join_over_a_gap_and_treat_null_as_a_value(spark):
    # Made-up export months of one subscriber, and one of another.
    months = [("a", "2026-01", "One year"), ("a", "2026-03", "One year"), ("a", "2026-04", None), ("a", "2026-05", None), ("a", "2026-06", "One year"), ("b", "2026-02", None)]
    got = export_history.contract_spells(spark.createDataFrame(months, "customerID string, export_month string, Contract string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("a", 1, "One year", "2026-01", "2026-03", 2, False),
        ("a", 2, None, "2026-04", "2026-05", 2, False),
        ("a", 3, "One year", "2026-06", "2026-06", 1, True),
        ("b", 1, None, "2026-02", "2026-02", 1, True),
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_backtest_counts_and_later_months_do_not_matter(spark, scale):
    rows = export_history.monthly_backtest(spark, source(scale)).collect()
    lines = exports.classified_lines(spark.read.parquet(f"{source(scale)}/churn_archives.parquet"))
    sizes = sorted(tuple(r) for r in exports.current_candidates(lines).groupBy("export_month").agg(F.count_distinct("customerID")).collect())
    want = [(month, sum(n for _, n in sizes[:i]), n) for i, (month, n) in enumerate(sizes) if i]
    assert [tuple(r)[:3] for r in rows] == want
    assert all(v is None or 0 <= v <= 1 for r in rows for v in tuple(r)[3:])


def test_refresh_counts_agree_with_the_load_and_leave_the_model_in_use(spark):
    src = source("sf0.01")
    ws = Workspace(spark, src)
    churn_model.classifier(ws)
    in_use = ws.latest_model_path(churn_model.MODEL_NAME)
    row = export_history.refresh_from_exports(spark, src).first()
    manifest = exports.archive_manifest(spark, src).agg(F.sum("good_rows"), F.sum("bad_rows"), F.count_if(~F.col("readable"))).first()
    assert (row["good_rows"], row["bad_rows"], row["unreadable_archives"]) == tuple(manifest)
    assert row["train_rows"] + row["holdout_rows"] == row["subscribers"] == exports.export_merge(spark, src).count()
    assert row["roc_auc"] > 0.5
    assert ws.latest_model_path(churn_model.MODEL_NAME) == in_use and ws.latest_model_path(export_history.REFRESHED_MODEL)
    assert ws.table(export_history.REFRESHED_RISKS).count() == 30


@pytest.mark.parametrize("scale", SCALES)
def test_lift_table_equals_plain_python(spark, scale):
    scored = churn_model.predict_holdout(spark, source(scale)).select("probability_churn", "customerID", "churn_label").collect()
    scored = sorted(map(tuple, scored), key=lambda r: (-r[0], r[1]))
    q, r = divmod(len(scored), 10)
    total, reached, want = sum(x[2] for x in scored), 0, []
    for tile in range(10):
        start = tile * q + min(tile, r)
        part = scored[start:start + q + (tile < r)]
        churned = sum(x[2] for x in part)
        reached += churned
        if part:
            want.append((tile + 1, len(part), churned, sum(x[0] for x in part) / len(part), 100 * churned / len(part),
                         churned / len(part) / (total / len(scored)), 100 * reached / total))
    got = [tuple(x) for x in churn_model.lift_table(spark, source(scale)).collect()]
    assert [x[:3] for x in got] == [x[:3] for x in want]
    for a, b in zip(got, want):
        assert a[3:] == pytest.approx(b[3:], abs=0.0051)


def test_lift_without_leavers_or_rows(spark):
    schema = "customerID string, churn_label bigint, probability_churn double"
    rows = churn_model.lift_by_tile(spark.createDataFrame([("a", 0, 0.2), ("b", 0, 0.9)], schema)).collect()
    assert [(r["tile"], r["rows"], r["mean_probability"], r["lift"], r["captured_pct"]) for r in rows] == [(1, 1, 0.9, None, None), (2, 1, 0.2, None, None)]
    assert churn_model.lift_by_tile(spark.createDataFrame([], schema)).count() == 0


def test_cuts_of_several_groups(spark):
    rows = [("even", float(v), 1) for v in range(1, 101)] + [("heavy", 1.0, 98), ("heavy", 2.0, 2)]
    cuts = grouped_cuts(spark.createDataFrame(rows, "g string, v double, n long"), "g", "v", "n", 10)
    assert {r["g"]: r["cuts"] for r in cuts.collect()} == {"even": [10.0 * i for i in range(1, 10)], "heavy": [1.0]}
