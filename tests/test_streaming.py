"""Archive files that land in a folder are ingested once each, across a restart."""

from __future__ import annotations

import os
import zipfile

from tabsmith.streaming import ingest
from tabsmith.streaming.sinks import appended
from tabsmith.workspace import Workspace

from .test_archives import HEADER, _row


def test_landed_files_are_ingested_once(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "source"))
    landing = tmp_path / "landing"

    def land(month: str, *lines: str) -> None:
        os.makedirs(landing / month)
        with zipfile.ZipFile(landing / month / "batch.zip", "w") as archive:
            archive.writestr("export.csv", "\n".join([HEADER, *lines]))

    def run() -> list[tuple]:
        archives = ingest.landed_archives(spark, str(landing))
        ingest.start_ingest(archives, ws, str(tmp_path / "checkpoint")).awaitTermination()
        return sorted((r["source_path"], r["customerID"]) for r in appended(ws, ingest.LANDED_TABLE).collect())

    # Made-up exports; the second one lands late, for an earlier month.
    land("2026-02", _row("0001-AAAAA"), _row("0002-BBBBB", tenure="x"))
    first = run()
    assert first == [("2026-02/batch.zip", "0001-AAAAA")]
    land("2026-01", _row("0003-CCCCC"))
    assert run() == [("2026-01/batch.zip", "0003-CCCCC"), *first]
    assert [r["reason"] for r in appended(ws, ingest.LANDED_QUARANTINE).collect()] == ["bad_number"]
    # A catalog that forgot the tables finds all batches again.
    spark.sql(f"DROP TABLE {ws.table_name(ingest.LANDED_TABLE)}")
    assert run() == [("2026-01/batch.zip", "0003-CCCCC"), *first]
