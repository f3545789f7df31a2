"""Reading and writing tables: CSV with quoting, zipped CSV, views, stored tables, schema listing."""

from __future__ import annotations

import io
import os
import random
import tempfile
import zipfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabsmith.operators.ranking import ntile
from tabsmith.sources import tables
from tabsmith.sources.archives import read_zipped_csv
from tabsmith.workspace import Workspace


def test_read_csv_infers_and_widens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('id,name,amount\n1,"Smith, J",2.5\n2,"say ""hi""",\n')
    df = tables.read_csv(spark, folder)
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "amount": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Smith, J", 2.5), (2, 'say "hi"', None)]


def test_read_zipped_csv_folder(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("part.csv", "id,v\n1,2.5\n2,x\n3,\n")
    with open(os.path.join(folder, "a.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    good, bad = read_zipped_csv(spark, folder, ["id", "v"], {"id": "bigint", "v": "double"}, ["id"], ["v"])
    assert sorted((r["id"], r["v"]) for r in good.collect()) == [(1, 2.5), (3, None)]
    assert [(r["line_number"], r["reason"]) for r in bad.collect()] == [(3, "bad_number")]


def test_stored_table_view_and_types(spark):
    ws = Workspace(spark, "/tables/test-source")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, s string")
    stored = tables.create_table_as(ws, df, "t_small")
    assert stored.count() == 2
    again = tables.load_table(ws, df.filter("id = 1"), "t_small")
    assert again.count() == 1
    view = tables.create_view(ws, f"SELECT s FROM {ws.table_name('t_small')}", "v_small")
    assert view.count() == 1
    tables.load_table(ws, df, "t_small")
    assert tables.scan_table(spark.newSession(), ws.table_name("v_small")).count() == 2
    types = [tuple(r) for r in tables.column_types(df).collect()]
    assert types == [("id", "bigint", 1), ("s", "string", 2)]


def test_row_ntile_matches_window_counts(spark):
    rng = random.Random(2)
    # A heavy value (a third of the rows), NULLs, and spread values.
    values = [4.0] * 300 + [None] * 40 + [float(rng.randint(0, 30)) for _ in range(561)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v double")
    got = ntile(df, "v", 10)
    want = df.withColumn("tile", F.ntile(10).over(Window.orderBy(F.col("v").asc_nulls_first())))
    def sizes(d):
        return sorted((r["tile"], r["n"]) for r in d.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).collect())

    assert sizes(got) == sizes(want.withColumn("tile", F.col("tile").cast("bigint")))
    bounds = got.groupBy("tile").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("tile").collect()
    assert all((a["hi"] or float("-inf")) <= (b["lo"] if b["lo"] is not None else float("inf")) for a, b in zip(bounds, bounds[1:]))
    assert got.count() == len(values)


def test_read_csv_with_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("id,amount\n1,2.5\n2,oops\n")
    df = tables.read_csv(spark, folder, "id bigint, amount double")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5), (2, None)]


def test_row_ntile_edge_cases(spark):
    few = spark.createDataFrame([(i, float(i)) for i in range(3)], "id bigint, v double")
    assert sorted(r["tile"] for r in ntile(few, "v", 10).collect()) == [1, 2, 3]
    nulls = spark.createDataFrame([(i, None) for i in range(25)], "id bigint, v double")
    sizes = sorted(r["n"] for r in ntile(nulls, "v", 10).groupBy("tile").agg(F.count(F.lit(1)).alias("n")).collect())
    assert sizes == [2] * 5 + [3] * 5
