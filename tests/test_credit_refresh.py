"""Jobs that rebuild, judge and extend the credit models, and the retention list, by the rules they promise."""

import math

import pytest

from tabsmith.operators.models import  score
from tabsmith.plans import churn_model, exports
from tabsmith.workspace import Workspace

from .conftest import source


@pytest.fixture(scope="module")
def src():
    return source("sf0.001")


def test_retention_list_undoes_class_weights_and_names_reasons(spark, src):
    ws = Workspace(spark, src)
    found = {r["customerID"]: r for r in exports.retention_list(spark, src).collect()}
    scored = {r["customerID"]: r["probability_churn"] for r in exports.score_current_subscribers(spark, src).collect()}
    merged = {r["customerID"]: r for r in exports.export_merge(spark, src).collect()}
    assert set(found) == {k for k, r in merged.items() if r["Churn"] != "Yes"}
    counts = {r["churn_label"]: r["rows"] for r in churn_model.class_weights(spark, src).collect()}
    for k, r in found.items():
        odds = scored[k] * counts[1], (1 - scored[k]) * counts[0]
        assert math.isclose(r["churn_chance"], odds[0] / sum(odds), rel_tol=1e-9)
        assert r["expected_loss"] == (None if r["MonthlyCharges"] is None else r["churn_chance"] * r["MonthlyCharges"])
        assert len(r["reasons"]) <= 3 and set(r["reasons"]) <= set(churn_model.SPEC.sources)
    assert ws.table("churn_retention_list").count() == len(found)
