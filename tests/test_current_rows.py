"""Tables of current rows: the order, number and timing of merges make no difference; outdated pieces go."""

import random
import uuid

import pytest
from tabsmith.workspace import Workspace

SCHEMA = "k string, t long, n long, held string, v string"


def deliveries(seed, count, rows=30):
    draw = random.Random(seed)
    key = lambda: draw.choice([None, *"abcdefghijklmnop"])
    return [[(key(), draw.choice([None, *range(9)]), batch * 1000 + i, "clash", f"{batch}-{i}") for i in range(rows)] for batch in range(count)]


def latest(batches):
    best = {}
    for row in sum(batches, []):
        order = (row[1] is not None, row[1] or 0, row[2])
        if row[0] not in best or order > best[row[0]][0]:
            best[row[0]] = order, row
    return {row for _, row in best.values()}


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_outdated_versions_of_replaced_tables(spark):
    ws = Workspace(spark, f"/tables/{uuid.uuid4().hex}")
    first = ws.save_table(spark.range(3), "t")
    ws.save_table(spark.range(5), "t")
    assert first.count() == 3
    root = ws.table_path("t")
    ws.remove_outdated(root, ws.versions(root)[-1:], keep=0)
    assert len(ws.versions(root)) == 1 and ws.table("t").count() == 5
