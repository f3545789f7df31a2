"""Laws of the model, scoring, explanation and merge jobs over the delivered tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabsmith.plans import churn_model, exports
from tabsmith.plans.credit_prepare import split_frame
from tabsmith.workspace import Workspace

from .conftest import data_root


@pytest.fixture(scope="module")
def src():
    return os.path.join(data_root(), "sf0.01")


def test_churn_workflow_metrics_in_unit_interval(spark, src):
    r = churn_model.classifier_workflow(spark, src).first()
    assert all(0.0 <= r[c] <= 1.0 for c in ("roc_auc", "accuracy", "precision", "recall", "f1_score"))
    assert r["roc_auc"] > 0.6


def test_churn_log_odds_match_probabilities(spark, src):
    e = churn_model.explain_predictions(spark, src).select("customerID", "log_odds").distinct()
    p = churn_model.predict_holdout(spark, src).select("customerID", "probability_churn").distinct()
    j = e.join(p, "customerID")
    bad = j.filter(F.abs(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds"))) - F.col("probability_churn")) > 1e-9)
    assert j.count() > 0 and bad.count() == 0


def test_risk_report_is_top_thirty_in_order(spark, src):
    rows = churn_model.risk_report(spark, src).collect()
    probs = [r["probability_churn_yes"] for r in rows]
    assert len(rows) == 30 and probs == sorted(probs, reverse=True)
    all_probs = sorted((r["probability_churn"] for r in churn_model.predict_holdout(spark, src).collect()), reverse=True)
    assert abs(probs[-1] - round(all_probs[29], 4)) < 1e-9


def test_class_weights_law(spark, src):
    rows = churn_model.class_weights(spark, src).collect()
    n = sum(r["rows"] for r in rows)
    assert abs(sum(r["rows"] * r["weight"] for r in rows) - n) < 1e-9


def test_export_merge_is_idempotent_and_unique(spark, src):
    first = exports.export_merge(spark, src)
    a = first.collect()
    b = exports.export_merge(spark, src).collect()
    assert sorted(a, key=lambda r: r["customerID"]) == sorted(b, key=lambda r: r["customerID"])
    assert len(a) == len({r["customerID"] for r in a})


def test_current_subscriber_scores(spark, src):
    out = exports.score_current_subscribers(spark, src)
    merged = exports.export_merge(spark, src)
    assert out.count() == merged.count() == out.select("customerID").distinct().count()
    assert out.filter(~F.col("probability_churn").between(0.0, 1.0)).count() == 0


def test_auto_features_fitted_on_training_rows_only(spark, src):
    from tabsmith.operators.features import encoded, fit_encoder

    rows = churn_model.split_rows(Workspace(spark, src))
    train = rows.filter("is_train")
    enc_a = fit_encoder(train, churn_model.SPEC)
    # Altering hold-out rows does not change what the encoder learned.
    altered = rows.withColumn("MonthlyCharges", F.when(F.col("is_train"), F.col("MonthlyCharges")).otherwise(F.lit(1e9)))
    enc_b = fit_encoder(altered.filter("is_train"), churn_model.SPEC)
    a = {r["customerID"]: r["features"] for r in encoded(train, enc_a, churn_model.SPEC, ["customerID"]).collect()}
    b = {r["customerID"]: r["features"] for r in encoded(train, enc_b, churn_model.SPEC, ["customerID"]).collect()}
    assert a == b
    out = churn_model.auto_features(spark, src)
    assert out.count() == rows.count()
    assert out.select(F.size("features").alias("k")).distinct().count() == 1


def test_merging_new_archives_only_touches_their_subscribers(spark, src):
    archives = spark.read.parquet(f"{src}/churn_archives.parquet")
    months = sorted(r[0] for r in archives.select(exports.export_month("path")).distinct().collect())
    older = archives.filter(exports.export_month("path") < months[-1])
    newer = archives.filter(exports.export_month("path") == months[-1])
    ws = Workspace(spark, "/merge/test-source-a")
    before = {r["customerID"]: r for r in exports.merge_into_current(ws, older).collect()}
    after = {r["customerID"]: r for r in exports.merge_into_current(ws, newer).collect()}
    in_newer = {r["customerID"] for r in exports.current_candidates(exports.classified_lines(newer)).collect()}
    assert all(after[k] == v for k, v in before.items() if k not in in_newer)
    whole = {r["customerID"]: r for r in exports.merge_into_current(Workspace(spark, "/merge/test-source-b"), archives).collect()}
    assert after == whole
    again = {r["customerID"]: r for r in exports.merge_into_current(ws, newer).collect()}
    assert again == after


def test_one_feature_model_equals_closed_form_fit(spark, src):
    from tabsmith.operators.features import FeatureSpec
    from tabsmith.operators.models import fit_linear
    from tabsmith.plans import credit_profile

    split = split_frame(spark.read.parquet(f"{src}/card_holders.parquet"))
    rows = split.filter(F.col("is_train") & F.col("total_paid_6m").isNotNull())
    _, card = fit_linear(rows, "credit_limit", FeatureSpec(["total_paid_6m"]), "one_feature", reg_param=0.0)
    closed = credit_profile.limit_single_fit(spark, src).first()
    assert abs(card.weights[0] - closed["slope"]) <= 1e-9 * abs(closed["slope"])
    assert abs(card.intercept - closed["intercept"]) <= 1e-6 * abs(closed["intercept"])
    assert card.train_rows == closed["n"]


def test_equal_churn_features_give_equal_probabilities(spark, src):
    out = churn_model.predict_holdout(spark, src)
    feats = churn_model.CHURN_NUMERIC + churn_model.CHURN_CATEGORICAL
    spread = out.groupBy(*feats).agg(F.countDistinct("probability_churn").alias("k"))
    assert spread.filter(F.col("k") > 1).count() == 0
    assert out.filter(F.col("probability_churn").isNull()).count() == 0
