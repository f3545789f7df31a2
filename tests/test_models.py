"""Feature encoding, model fits, storage and explanations on small built inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabsmith.operators.explain import global_attribution, local_explanations
from tabsmith.operators.features import FeatureSpec, encoded
from tabsmith.operators.models import class_weight_column, fit_linear, fit_logistic, load_model, save_model, score
from tabsmith.workspace import Workspace


def test_class_weights_four_and_five(spark):
    df = spark.createDataFrame([(1,)] * 4 + [(0,)] * 5, "y bigint")
    _, info = class_weight_column(df, "y")
    assert info["weights"] == {"1": 1.125, "0": 0.9}


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 0.5 * x[:, 2] + 7 + rng.normal(scale=0.1, size=300)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    _, card = fit_linear(df, "y", FeatureSpec(["a", "b", "c"]), "t", reg_param=0.0)
    coef, *_ = np.linalg.lstsq(np.c_[x, np.ones(300)], y, rcond=None)
    assert np.allclose(card.weights, coef[:3], atol=1e-8)
    assert abs(card.intercept - coef[3]) < 1e-8


def _toy_frames(spark):
    # Made-up subscriber-like rows: a number, a category and a 0/1 label.
    train = spark.createDataFrame(
        [(i, float(i % 7), ["a", "b", None][i % 3], int(i % 7 > 3)) for i in range(60)],
        "id bigint, num double, cat string, y bigint",
    )
    new = spark.createDataFrame([(1000, None, "never-seen", 0), (1001, 3.0, None, 1)], "id bigint, num double, cat string, y bigint")
    return train, new


def test_unseen_category_and_null_number_are_scored(spark):
    train, new = _toy_frames(spark)
    spec = FeatureSpec(["num"], ["cat"])
    model, card = fit_logistic(train, "y", spec, "toy")
    enc = {r["id"]: r["features"] for r in encoded(new, model, spec, ["id"]).collect()}
    mean_num = train.agg(F.avg("num")).first()[0]
    assert abs(enc[1000][0] - mean_num) < 1e-12
    assert enc[1000][1:] == [0.0] * (len(enc[1000]) - 1)  # unseen category: all zeros
    assert sum(enc[1001][1:]) == 1.0  # NULL is a category seen in training
    scored = score(model, card, new, "p", probability=True).collect()
    assert len(scored) == 2 and all(0.0 <= r["p"] <= 1.0 for r in scored)


def test_explanations_add_up_and_reload_scores_identically(spark):
    train, new = _toy_frames(spark)
    spec = FeatureSpec(["num"], ["cat"])
    model, card = fit_linear(train.withColumn("y", F.col("y").cast("double") * 10 + F.col("num")), "y", spec, "toy_lin")
    rows = train.unionByName(new)
    enc = encoded(rows, model, spec, ["id"])
    local = local_explanations(enc, card, "id", "prediction")
    sums = local.groupBy("id", "baseline", "prediction").agg(F.sum("contribution").alias("s")).collect()
    assert all(abs(r["baseline"] + r["s"] - r["prediction"]) <= 1e-9 * max(1.0, abs(r["prediction"])) for r in sums)
    pred = {r["id"]: r["p"] for r in score(model, card, rows, "p").collect()}
    assert all(abs(pred[r["id"]] - r["prediction"]) < 1e-9 for r in sums)
    attrib = global_attribution(enc, card).collect()
    assert [r["rank"] for r in attrib] == [1, 2] and all(r["attribution"] >= 0 for r in attrib)

    ws = Workspace(spark, "/models/toy-source")
    save_model(ws, model, card)
    loaded, loaded_card = load_model(ws, "toy_lin")
    again = {r["id"]: r["p"] for r in score(loaded, loaded_card, rows, "p").collect()}
    assert again == pred and loaded_card == card


def test_half_saved_model_does_not_count(spark):
    from tabsmith.operators.models import load_or_train

    train, _ = _toy_frames(spark)
    spec = FeatureSpec(["num"], ["cat"])
    ws = Workspace(spark, "/models/broken-source")
    calls = []

    def retrain(w):
        calls.append(1)
        model, card = fit_linear(train.withColumn("y", F.col("y").cast("double")), "y", spec, "half_saved")
        save_model(w, model, card)

    # No complete version is present, as after an interrupted save.
    _, card = fit_linear(train.withColumn("y", F.col("y").cast("double")), "y", spec, "half_saved")
    spark.createDataFrame([(card.to_json(),)], "card string").write.text(ws.model_path("half_saved") + "/card")
    model, loaded = load_or_train(ws, "half_saved", retrain)
    assert calls == [1] and loaded.name == "half_saved"
    model, loaded = load_or_train(ws, "half_saved", retrain)
    assert calls == [1]


def test_text_columns_with_many_values_get_hashed_categories(spark, monkeypatch):
    from tabsmith.operators import features

    rows = spark.range(600).select(
        F.when(F.col("id") % 2 == 0, "often's").otherwise(F.concat(F.lit("rare \\ "), "id")).alias("note"), F.lit("a").alias("code"), F.repeat(F.lit("long"), 100).alias("essay")
    )
    spec = features.FeatureSpec([], ["note", "code", "essay"])
    plain = features.slot_names(features.fit_encoder(rows.drop("essay"), features.FeatureSpec([], ["note", "code"])), features.FeatureSpec([], ["note", "code"]))
    assert len(plain) == 302
    monkeypatch.setattr(features, "MOST_CATEGORIES", 3)
    slots = features.slot_names(features.fit_encoder(rows, spec), spec)
    notes = [value for column, value in slots if column == "note"]
    assert "often's" in notes and "rare \\ 1" in notes and len(notes) <= 3 + features.HASHED
    assert [value for column, value in slots if column == "code"] == ["a"]
    assert all(len(value) < 10 for column, value in slots if column == "essay")
