"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.llm import hard_negatives
from tabsmith.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score double, part int, anchor string"


def expected(rows, anchors, n_positives=5, n_negatives=10):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in rows), default=0)
    points = {r[0]: [math.floor(256 * x) for x in r[2]] + [0] * (width - len(r[2])) for r in rows}
    labels, out = {r[0]: r[1] for r in rows}, set()
    for anchor in filter(anchors, points):
        scores = {i: sum(a * b for a, b in zip(points[anchor], p)) for i, p in points.items()}
        ranked = sorted(points, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor] and i != anchor][:n_positives]:
            best = scores[positive]
            fits = [i for i in ranked if labels[i] != labels[anchor] and 30 * best <= 100 * scores[i] <= 90 * best]
            out |= {(anchor, positive, rank, i, best, scores[i]) for rank, i in enumerate(fits[:n_negatives], 1)}
    return out


def check(spark, rows):
    table = spark.createDataFrame([(*r, 0.5, 1, "clash") for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 4 == 0).collect()
    want = expected(list({r[0]: r for r in reversed(rows)}.values()), lambda i: i % 4 == 0)
    assert set(map(tuple, found)) == want and len(found) == len(want)
    return want


@pytest.fixture(params=["one task", "many trees and tasks"])
def sizes(request, monkeypatch):
    if request.param != "one task":
        for name, value in {"TREE_ROWS": 64, "CELL_ROWS": 100, "CELL_QUERIES": 20}.items():
            monkeypatch.setattr(hard_negatives, name, value)


def test_random_vectors_with_ties_and_copies(spark, sizes):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.5, (6, 5))
    rows = [(i, int(i % 3), (centres[i % 6] + rng.normal(0, 0.1, 5)).tolist()) for i in range(300)]
    rows += [(i, i % 2, [0.5, 0.25, 0.0, 0.0, 0.25]) for i in range(300, 420)]
    assert len(check(spark, rows)) > 1000


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (4, 1, [1.0, 0.5]), (8, 2, [0.5]), (12, 2, []), (1, 1, [0.9, 0.5]), (2, 2, [0.6, 0.3]), (3, 2, [0.6, 0.3])]
    rows += [(5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [None, 1.0]), (9, 2, [nan, 1.0]), (10, 2, [inf, 1.0]), (None, 2, [0.6, 0.3])]
    rows += [(2, 2, [0.6, 0.3]), (16, 3, [-1.0, -0.5]), (20, 3, [1e4, 300.0]), (11, 4, [7e3, 20.0])]
    assert check(spark, rows)


def test_nothing_to_mine(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0], 0.0, 0, "")], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_packing_keeps_close_rows_together():
    grid = np.array([(x, y) for x in range(32) for y in range(32)], float)
    points = grid[np.random.default_rng(1).permutation(len(grid))]
    ordered = points[hard_negatives.packed_order(points, np.zeros(len(points), np.int64), leaf=64)]
    boxes = ordered.reshape(16, 64, 2)
    assert np.ptp(boxes, axis=1).max() <= 16
