"""As-of joins against a search of all records, also where a busy key spans many ranges."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tabsmith.operators.asof import as_of


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("ranges", [1, 16])
def test_nearest_record_of_each_request(spark, later, ranges):
    draw = random.Random(5)
    moment = lambda: datetime.datetime(2026, 1, 1) + datetime.timedelta(hours=draw.randint(0, 60))
    key = lambda: draw.choice([None, 1, 1, 1, 1, 2, 3, 4])
    records = [(key(), moment(), i, draw.choice([None, 1.0 * i])) for i in range(150)]
    requests = [(i, key() or 5, moment(), "clash") for i in range(400)]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        asked = spark.createDataFrame(requests, "request_id long, k long, at timestamp, record string").drop("record")
        known = spark.createDataFrame(records + records[:40], "k long, at timestamp, n long, v double")
        found = {r["request_id"]: r["record"] and r["record"]["n"] for r in as_of(asked, known, "k", "at", "at", "n", later).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    for number, k, at, _ in requests:
        fits = [(r[1], r[2]) for r in records if r[0] == k and (r[1] > at if later else r[1] <= at)]
        first = min(fits)[0] if fits and later else None
        want = max((r for r in fits if not later or r[0] == first), default=(None, None))[1]
        assert found[number] == want
    assert len(found) == len(requests)


def test_plan_has_no_join_of_requests_and_records(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("k"), F.current_timestamp().alias("at"))
    plan = as_of(rows, rows, "k", "at", "at", "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == plan.count("BroadcastHashJoin")
