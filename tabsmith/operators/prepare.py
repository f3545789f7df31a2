"""Row-wise preparation: retyping, totals, labels, splits and de-duplication.

Everything here is a projection or one hash aggregate, so it runs map-side or
with a single partially-aggregated shuffle; no operator sorts the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.casting import to_type
from tabsmith.functions.hashing import keyed_fraction


def retype_columns(
    df: DataFrame,
    types: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast many columns at once with null-on-failure casts; no row is lost.

    ``types`` maps a column to ``bigint``/``double``/another Spark type;
    ``renames`` maps old to new names.  Column order is kept.
    """
    renames = dict(renames or {})
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in types:
            want = types[name]
            have = df.schema[name].dataType.simpleString()
            c = c if have == want else to_type(c, want)
        out.append(c.alias(renames.get(name, name)))
    return df.select(*out)


def row_total(cols: Sequence[str | Column]) -> Column:
    """Sum of columns per row; one NULL part makes the total NULL (no coalesce)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return reduce(lambda a, b: a + b, parts)


def add_row_totals(df: DataFrame, totals: Mapping[str, Sequence[str]]) -> DataFrame:
    """Append one total column per entry of ``totals`` (name -> parts)."""
    return df.withColumns({name: row_total(parts) for name, parts in totals.items()})


def binary_label(c: Column | str, positive: str) -> Column:
    """1 when the value equals ``positive`` exactly, else 0 (NULL included), as bigint."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def split_flag(key: Column | str, fraction: float = 0.7, seed: str | int = 42) -> Column:
    """True for about ``fraction`` of keys, from a keyed hash; stable across runs and partitionings."""
    return keyed_fraction(key, seed) < F.lit(float(fraction))


def train_test_split(
    df: DataFrame,
    key: str | None,
    fraction: float = 0.7,
    seed: str | int = 42,
    out: str = "is_train",
) -> DataFrame:
    """Append ``is_train``: TRUE trains, FALSE is held out.

    With a key, all rows of a key share the flag and the flag never changes.
    Without one, each row draws ``rand(seed)``; that draw depends on the
    partitioning, so store the result as a table before using the flag twice.
    """
    if key is None:
        numeric_seed = int(hashlib.md5(str(seed).encode()).hexdigest()[:8], 16)
        return df.withColumn(out, F.rand(numeric_seed) < F.lit(float(fraction)))
    return df.withColumn(out, split_flag(key, fraction, seed))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats over all columns (NULL equals NULL; text compared exactly)."""
    return df.dropDuplicates()


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key when copies of a key are identical; any copy serves."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row that is greatest by ``order`` (lexicographic, later wins).

    A ``max`` over a struct whose leading fields are the ordering columns is a
    plain hash aggregate: it combines map-side, so a key holding a third of
    all rows costs one small partial result per task, never a sorted group.
    Columns keep their order and types.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` in at least as many partitions as there are cores, for rows that are small but costly to work on.

    A table may pack all its rows into one file split, which one task would
    read; hashing by ``key`` moves them once, so that every core takes part.
    Streams and inputs that are already wide are left alone.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target, key)
