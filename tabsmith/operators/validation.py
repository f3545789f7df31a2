"""Type checks of text feature columns against their expected numeric types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsmith.functions.casting import to_type


def failed_casts(types: Mapping[str, str]) -> Column:
    """Names of the columns (in mapping order) whose value is present but fails its cast."""
    flags = [F.when(F.col(c).isNotNull() & to_type(F.col(c), t).isNull(), F.lit(c)) for c, t in types.items()]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def null_count(cols: Sequence[str]) -> Column:
    """Number of NULL values among ``cols`` in the row, as int."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total.cast("int")
