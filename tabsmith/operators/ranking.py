"""Global order statistics without a single-partition sort.

``NTILE(k) OVER (ORDER BY x)``, exact percentiles and the rank-sum AUC all
need to know, for a value, how many rows come before it in a total order.
Spark evaluates a window with no ``PARTITION BY`` in one task, which does not
scale. There are two ways here:

* **A few ranks** (percentiles, the ends of tiles) are found by repeated
  counting: a sketch guesses the value at a rank, one aggregate counts the rows
  below and up to the guesses, and where a guess was off the rows between the
  nearest guesses are searched in the same way. Nothing is shuffled but counts.
* **Every rank** (tiles of each row, AUC) comes from rows or value counts that
  are range-partitioned on the order: each task numbers its own range, and one
  total per range gives the offsets.

Only guesses and range totals, bounded by the number of ranges, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.numeric import round_half_away
from tabsmith.workspace import ensure_checkpoint_dir

_BUCKET = "_range"
#: Relative accuracy of the sketches that guess values: one part in so many.
ACCURACY = 10_000


def prefix_sums(
    hist: DataFrame, order_col: str, weights: Sequence[str], ranges: int | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<w>_before``: the sum of ``w`` over rows with a smaller ``order_col``.

    ``hist`` must hold one row per distinct, non-NULL ``order_col`` value.
    Returns the extended frame and the grand total of each weight. Rows are
    sorted into ranges, as many as the session's shuffle partitions unless
    ``ranges`` is given, and every range is a task of its own.
    """
    ensure_checkpoint_dir(hist.sparkSession)
    dealt = hist.repartitionByRange(ranges, order_col) if ranges else hist.repartitionByRange(order_col)
    placed = dealt.withColumn(_BUCKET, F.spark_partition_id()).checkpoint(eager=True)
    totals = {r[_BUCKET]: r for r in placed.groupBy(_BUCKET).agg(*[F.sum(w).alias(w) for w in weights]).collect()}
    n_ranges = max(totals, default=0) + 1
    grand = {w: 0 for w in weights}
    before = {w: [] for w in weights}
    for b in range(n_ranges):
        for w in weights:
            before[w].append(grand[w])
            grand[w] += int(totals[b][w] or 0) if b in totals else 0
    win = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = placed.repartitionById(n_ranges, F.col(_BUCKET)).withColumns(
        {
            f"{w}_before": F.element_at(F.array(*map(F.lit, before[w])), F.col(_BUCKET) + 1) + F.coalesce(F.sum(w).over(win), F.lit(0))
            for w in weights
        }
    )
    return out.drop(_BUCKET), grand


def values_at(df: DataFrame, value: str, ranks: Sequence[int], n: int) -> dict[int, float]:
    """The values at some ranks, counted from 0, among the ``n`` non-NULL numbers of a column; NaN comes last.

    Each pass makes three guesses for every open rank, the sketched value and one
    on either side, and counts the rows below them and up to them. The guesses are
    values of the column, so each pass narrows the search, by a factor of
    thousands where all values differ, and ends it where many are equal.
    """
    x = F.col(value).cast("double") + 0.0  # -0.0 is 0.0
    found: dict[int, float] = {}
    # Rows strictly between two values: how many are below them, and how many they are.
    between = {r: (None, None, 0, n) for r in ranks}
    while between:
        guesses = []
        for r, (low, high, below, held) in between.items():
            inside = (F.lit(True) if low is None else x > low) & (F.lit(True) if high is None else x < high)
            at = (r - below + 0.5) / held
            near = [min(max(at + step / ACCURACY, 0.0), 1.0) for step in (-2, 0, 2)]
            guesses.append(F.percentile_approx(F.when(inside & ~F.isnan(x), x), near, ACCURACY))
        sketched = df.agg(*[g.alias(f"_{i}") for i, g in enumerate(guesses)]).first()
        values = sorted({v for guess in sketched for v in guess or []})
        # Where only NaN is left there is nothing to guess.
        found |= {r: float("nan") for r, guess in zip(between, sketched) if guess is None}
        between = {r: b for r, b in between.items() if r not in found}
        if not between:
            break
        counts = df.agg(*[c for v in values for c in (F.count_if(x < v), F.count_if(x <= v))]).first()
        for v, smaller, upto in zip(values, counts[::2], counts[1::2]):
            for r, (low, high, below, held) in list(between.items()):
                if smaller <= r < upto:
                    found[r] = v
                    del between[r]
                elif upto <= r and (low is None or v > low):
                    between[r] = (v, high, upto, below + held - upto)
                elif smaller > r and (high is None or v < high):
                    between[r] = (low, v, below, smaller - below)
    return found


def value_histogram(df: DataFrame, value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct value (NULL included) with its row count ``_n`` and extra sums."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(c).alias(name) for name, c in (extra or {}).items()]
    return df.groupBy(value).agg(*aggs)


def tile_table(df: DataFrame, value: str, k: int = 10, digits: int = 2) -> DataFrame:
    """Per tile of ``NTILE(k) OVER (ORDER BY value NULLS FIRST)``: tile, min, max, count.

    The first ``n mod k`` tiles hold ``n div k + 1`` rows, the rest ``n div k``;
    empty tiles are omitted. Equal values may straddle adjacent tiles.
    ``min_value``/``max_value`` ignore NULLs.
    """
    n, numbers = df.agg(F.count(F.lit(1)), F.count(value)).first()
    q, r = divmod(n, k)
    ends = [t * q + min(t, r) for t in range(k + 1)]
    # Ranks of each tile's first and last number, among the numbers; NULLs come before all of them.
    spans = [(max(a - n + numbers, 0), b - 1 - n + numbers) for a, b in zip(ends, ends[1:])]
    at = values_at(df, value, sorted({rank for a, b in spans if a <= b for rank in (a, b)}), numbers)
    rows = [(t, at.get(a) if a <= b else None, at.get(b), size) for t, ((a, b), size) in enumerate(zip(spans, (b - a for a, b in zip(ends, ends[1:]))), 1) if size]
    tiles = df.sparkSession.createDataFrame(rows, "tile bigint, min_value double, max_value double, count bigint")
    return tiles.select("tile", *[round_half_away(c, digits).alias(c) for c in ("min_value", "max_value")], "count").orderBy("tile")


def quantile_values(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """For each p the smallest non-NULL v with at least p x m of the m values <= v; None when there are no values."""
    m = df.agg(F.count(value)).first()[0]
    ranks = [max(math.ceil(float(p) * m) - 1, 0) for p in probs]
    at = values_at(df, value, sorted(set(ranks)), m) if m else {}
    return [at.get(rank) for rank in ranks]


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """One row of :func:`quantile_values`, in columns ``q0``, ``q1``, ... in the order of ``probs``."""
    schema = ", ".join(f"q{i} double" for i in range(len(probs)))
    return df.sparkSession.createDataFrame([tuple(quantile_values(df, value, probs))], schema)


def rank_sum_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting half.

    Returns a one-row DataFrame with column ``roc_auc`` (NULL when a class is empty).
    """
    scored = df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    hist = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("_neg"),
    )
    ranked, grand = prefix_sums(hist, score, ["_neg", "_pos"])
    pos_total, neg_total = grand["_pos"], grand["_neg"]
    denom = float(pos_total) * float(neg_total)
    wins = F.sum(F.col("_pos") * (F.col("_neg_before").cast("double") + F.col("_neg") * F.lit(0.5)))
    return ranked.agg(F.try_divide(wins, F.lit(denom if denom > 0 else None).cast("double")).alias("roc_auc"))


def grouped_cuts(hist: DataFrame, group: str, value: str, weight: str, k: int) -> DataFrame:
    """Per group the ``cuts`` that divide its rows into ``k`` even parts, equal ones once.

    Cut i is the smallest value with at least i/k of the group's weight at or
    below it.  ``hist`` holds one row per group and distinct, non-NULL value.
    All groups are sorted together by range, so one long group spreads over
    many tasks; only one total per group and range is joined back.
    """
    ensure_checkpoint_dir(hist.sparkSession)
    placed = hist.repartitionByRange(group, value).withColumn(_BUCKET, F.spark_partition_id()).checkpoint(eager=True)
    in_group = Window.partitionBy(group)
    sums = placed.groupBy(group, _BUCKET).agg(F.sum(weight).alias("_sum"))
    offsets = sums.select(
        group,
        _BUCKET,
        F.sum("_sum").over(in_group).alias("_total"),
        (F.sum("_sum").over(in_group.orderBy(_BUCKET)) - F.col("_sum")).alias("_before"),
    )
    running = F.sum(weight).over(Window.partitionBy(group, _BUCKET).orderBy(value))
    upto = placed.withColumn("_running", running).join(F.broadcast(offsets), [group, _BUCKET])
    reached = (F.col("_before") + F.col("_running")) * F.lit(k)
    cuts = [F.min(F.when(reached >= F.col("_total") * F.lit(i), F.col(value))) for i in range(1, k)]
    return upto.groupBy(group).agg(F.array_distinct(F.array(*cuts)).alias("cuts"))


def ntile(df: DataFrame, value: str | Sequence[Column], k: int, out: str = "tile") -> DataFrame:
    """Every row with its ``NTILE(k) OVER (ORDER BY value NULLS FIRST)`` number.

    Instead of one column, ``value`` may be a list of sort expressions.
    Rows are range-partitioned on the order plus a unique tiebreak, so a value
    held by many rows spreads over several tasks; each task numbers its sorted
    rows, and per-partition row counts (one per partition) give the global
    rank.  The sorted data is checkpointed once so counting and numbering see
    the same partitions.  Rows with equal values may straddle tiles.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Keep the input's own parallelism: its splits already reflect the data size.
    n_parts = max(1, df.rdd.getNumPartitions())
    keyed = df.withColumn("_tb", F.monotonically_increasing_id())
    order = [*([F.col(value).asc_nulls_first()] if isinstance(value, str) else value), F.col("_tb")]
    ranked = (
        keyed.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = {r["_pid"]: r["n"] for r in ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    q, r = divmod(total, k)
    b = r * (q + 1)
    i = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_pid") + 1) + F.col("_pos")
    first = F.floor(i / F.lit(q + 1)) + 1
    tile = first if q == 0 else F.when(i < F.lit(b), first).otherwise(F.lit(r) + F.floor((i - F.lit(b)) / F.lit(q)) + 1)
    return ranked.withColumn(out, tile.cast("bigint")).drop("_tb", "_pid", "_pos")
