"""Keyed, reproducible pseudo-random numbers.

``F.rand(seed)`` depends on partitioning: the same row can draw a different
number after a repartition or on a retried task.  A hash of a seed and the
row's key does not, so every row of one key gets the same draw in every run
and on every cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def keyed_fraction(key: Column | str, seed: str | int = 42) -> Column:
    """A number in [0, 1) from md5 of ``'<seed>:<key>'``.

    The first eight hex digits of the digest are read as an unsigned 32-bit
    integer and divided by 2**32.  A NULL key gives NULL.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)
