"""Zipped CSV parsing: line rules on made-up archives, and laws over the delivered ones."""

from __future__ import annotations

import io
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabsmith.plans.exports import bad_rows, classified_lines, good_rows
from tabsmith.sources.archives import csv_fields, csv_quoting_ok, manifest

from .conftest import source

HEADER = "customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn"


def _row(cid="0001-AAAAA", tenure="5", monthly="20.5", payment="E-wallet", total="102.5"):
    return f"{cid},Female,0,Yes,No,{tenure},Yes,No,DSL,No,No,No,No,No,No,Month-to-month,Yes,{payment},{monthly},{total},No"


def test_csv_line_quoting(spark):
    cases = {
        'a,"b,c",d': ["a", "b,c", "d"],
        'a,"say ""hi""",': ["a", 'say "hi"', ""],
        " a , b": [" a ", " b"],
        'a,b"c,d': ["a", 'b"c', "d"],
        "": [""],
        ",": ["", ""],
        '"",""""': ["", '"'],
        ",".join(["x"] * 20000): ["x"] * 20000,
        'a,"open': None,
        'a,"x"y,b': None,
        'a,"""': None,
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    for row in lines.select("line", csv_fields(F.col("line")), csv_quoting_ok(F.col("line"))).collect():
        want = cases[row[0]]
        assert row[2] == (want is not None), row[0][:40]
        assert want is None or row[1] == want


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_made_up_archive_lines(spark):
    # Made-up deliveries: BOM + CRLF, quoted comma, repeated header, blank lines, a README,
    # a short line, a stray quote, non-numeric tenure, NA values, and a truncated upload.
    member = "\r\n".join(
        [
            "\ufeff" + HEADER,
            _row(payment='"Bank debit, automatic"'),
            "",
            HEADER,
            _row(cid="0002-BBBBB", tenure="NA", total=" "),
            _row(cid="0003-CCCCC")[:40],
            _row(cid='"0004-DDDDD'),
            _row(cid="0005-EEEEE", tenure="n/a"),
            "   ",
            "",
        ]
    ).encode("utf-8")
    good_zip = _zip({"export_202601_1.CSV": member, "README.txt": b"not data"})
    broken = good_zip[: len(good_zip) // 2]
    import datetime

    t = datetime.datetime(2026, 1, 31)
    archives = spark.createDataFrame(
        [("landing/subscriber_exports/2026-01/batch_000001.zip", t, len(good_zip), good_zip),
         ("landing/subscriber_exports/2026-01/batch_000002.zip", t, len(broken), broken)],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    lines = classified_lines(archives)
    good = {r["line_number"]: r for r in good_rows(lines).collect()}
    bad = {r["line_number"]: r["reason"] for r in bad_rows(lines).collect()}
    assert set(good) == {2, 5}
    assert good[2]["PaymentMethod"] == "Bank debit, automatic" and good[2]["tenure"] == 5
    assert good[5]["tenure"] is None and good[5]["TotalCharges"] == " "
    assert bad == {6: "field_count", 7: "bad_quote", 8: "bad_number"}
    m = {(r["path"][-10:], r["member"]): r for r in manifest(lines).collect()}
    assert m[("000001.zip", "export_202601_1.CSV")]["data_lines"] == 5
    assert m[("000002.zip", None)]["readable"] is False


def _python_line_count(scale: str) -> int:
    """Non-blank, non-header lines of the CSV members, counted without Spark."""
    table = pq.read_table(f"{source(scale)}/churn_archives.parquet").to_pylist()
    total = 0
    for row in table:
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = [(n, zf.read(n)) for n in zf.namelist() if n.lower().endswith(".csv")]
        except Exception:
            continue
        for _, data in members:
            lines = data.decode("utf-8").split("\n")
            header = lines[0].rstrip("\r").lstrip("\ufeff")
            total += sum(1 for x in lines[1:] if x.rstrip("\r").strip() and x.rstrip("\r").lstrip("\ufeff") != header)
    return total


def test_load_and_quarantine_cover_every_line(spark):
    archives = spark.read.parquet(f"{source('sf0.01')}/churn_archives.parquet")
    lines = classified_lines(archives)
    n_good, n_bad = good_rows(lines).count(), bad_rows(lines).count()
    assert n_good + n_bad == _python_line_count("sf0.01")
    keys = good_rows(lines).select("source_path", "member", "line_number").unionByName(
        bad_rows(lines).select("source_path", "member", "line_number")
    )
    assert keys.distinct().count() == n_good + n_bad
    laws = manifest(lines).filter(F.col("good_rows") + F.col("bad_rows") != F.col("data_lines")).count()
    assert laws == 0


def test_load_job_with_an_unreadable_archive(spark, tmp_path):
    """A made-up source folder: one good archive and one truncated upload."""
    import datetime

    from tabsmith.plans import exports

    member = "\n".join([HEADER, _row(cid="0007-GGGGG"), _row(cid="0008-HHHHH", tenure="x")]).encode("utf-8")
    good_zip = _zip({"export_202603_1.csv": member})
    t = datetime.datetime(2026, 3, 31)
    spark.createDataFrame(
        [("landing/subscriber_exports/2026-03/batch_000009.zip", t, len(good_zip), good_zip),
         ("landing/subscriber_exports/2026-03/batch_000010.zip", t, 10, good_zip[:10])],
        "path string, modification_time timestamp, length bigint, content binary",
    ).write.parquet(str(tmp_path / "churn_archives.parquet"))
    loaded = exports.archive_load(spark, str(tmp_path))
    assert [r["customerID"] for r in loaded.collect()] == ["0007-GGGGG"]
    m = {r["path"][-10:]: r for r in exports.archive_manifest(spark, str(tmp_path)).collect()}
    assert m["000010.zip"]["readable"] is False and m["000010.zip"]["member"] is None
    assert (m["000009.zip"]["good_rows"], m["000009.zip"]["bad_rows"]) == (1, 1)
