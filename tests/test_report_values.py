"""Reports over exports, requests and stored models equal plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tabsmith.operators.features import FeatureSpec, encoded
from tabsmith.plans import churn_model, exports
from tabsmith.workspace import Workspace

from .conftest import source

SRC = "sf0.01"


def test_rate_by_export_month(spark):
    lines = exports.classified_lines(spark.read.parquet(f"{source(SRC)}/churn_archives.parquet"))
    months = defaultdict(list)
    for r in exports.good_rows(lines).collect():
        months[r["source_path"].split("/")[-2]].append(r)
    got = exports.rate_by_export_month(spark, source(SRC)).collect()
    assert [r["export_month"] for r in got] == sorted(months)
    for r in got:
        rows = months[r["export_month"]]
        churned = sum(x["Churn"] == "Yes" for x in rows)
        ids = {x["customerID"] for x in rows} - {None}
        assert (r["rows"], r["subscribers"], r["churned"]) == (len(rows), len(ids), churned)
        assert r["churn_rate_pct"] == pytest.approx(100 * churned / len(rows), abs=0.0051)


def test_churn_global_explain(spark):
    """Mean size of the per-row contributions, from the stored weights of each feature's own slots."""
    ws = Workspace(spark, source(SRC))
    model, card = churn_model.classifier(ws)
    train = churn_model.split_rows(ws).filter("is_train")
    x = np.array([r["features"] for r in encoded(train, model, card.spec, ["customerID"]).collect()])
    parts = (x - x.mean(axis=0)) * np.array(card.weights)
    want = defaultdict(lambda: np.zeros(len(x)))
    for i, slot in enumerate(card.slots):
        want[slot[0]] = want[slot[0]] + parts[:, i]
    got = {r["feature"]: r["attribution"] for r in churn_model.global_explain(spark, source(SRC)).collect()}
    assert got == pytest.approx({name: np.abs(v).mean() for name, v in want.items()}, rel=1e-6, abs=1e-9)
