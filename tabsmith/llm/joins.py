"""Broadcast joins behind a check of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of a few short columns are broadcast up to so many rows, which is some tens of MB.
MOST_BROADCAST = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast if its rows are few; else the join shuffles.

    ``table`` is counted, so it should be checkpointed or cheap, and its rows short.
    """
    return F.broadcast(table) if table.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else table
