"""Tables that streams append to, one partition per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tabsmith.workspace import Workspace

BATCH = "batch_id"


def create_appended(ws: Workspace, name: str, schema: StructType) -> None:
    """Make sure a table of ``schema`` exists for :func:`append_batch`."""
    ws.create_parted_table(name, StructType([*schema.fields]).add(BATCH, LongType()), [BATCH])


def append_batch(ws: Workspace, df: DataFrame, name: str, batch_id: int) -> None:
    """Append one micro-batch to table ``name``. The same batch again, after a failure, replaces its first attempt."""
    ws.replace_parts(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), name)


def appended(ws: Workspace, name: str) -> DataFrame:
    """All rows appended so far."""
    return ws.parted_table(name).drop(BATCH)
