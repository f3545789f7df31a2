"""Continuous ingest of zipped subscriber exports as they land.

Archives are read with the ``binaryFile`` stream source from a landing
folder; each file is processed exactly once (the checkpoint records which
files were taken), in modification-time order, and an archive that lands
late for an earlier month is still taken.  Each micro-batch is parsed like
the batch load, and its good rows and malformed lines are appended to two
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabsmith.plans.exports import bad_rows, classified_lines, good_rows, merge_into_current
from tabsmith.streaming.sinks import append_batch, create_appended
from tabsmith.workspace import Workspace

# Files older than this, relative to the newest file seen, would be skipped by
# the file source; archives may land weeks late, so keep it wide.
MAX_FILE_AGE = "36500d"
LANDED_TABLE, LANDED_QUARANTINE = "telco_churn_landed", "telco_churn_landed_quarantine"


def landed_archives(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of landed ``*.zip`` files as (path, modification_time, length, content).

    ``path`` is relative to ``landing_dir``, so it matches the landing path
    recorded for the file.
    """
    root = landing_dir.rstrip("/")
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(root)
    )
    rel = F.expr(f"substr(path, instr(path, '{root}/') + {len(root) + 1})")
    return stream.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


def start_ingest(archives: DataFrame, ws: Workspace, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending good rows to ``telco_churn_landed`` and malformed lines to its quarantine table."""
    expected = classified_lines(archives)
    create_appended(ws, LANDED_TABLE, good_rows(expected).schema)
    create_appended(ws, LANDED_QUARANTINE, bad_rows(expected).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = classified_lines(batch).persist()
        append_batch(ws, good_rows(lines), LANDED_TABLE, batch_id)
        append_batch(ws, bad_rows(lines), LANDED_QUARANTINE, batch_id)
        lines.unpersist()

    writer = archives.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_current_upsert(
    archives: DataFrame, ws: Workspace, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``subscribers_current`` of workspace ``ws`` up to date as archives land.

    Each micro-batch's archives are parsed and upserted by customerID with
    the export ordering (month, archive time, path, member, line).  The
    upsert keeps the greatest row per subscriber, so replaying a batch after
    a failure leaves the table unchanged.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(ws, batch)

    writer = archives.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
