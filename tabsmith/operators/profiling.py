"""Column profiles: audits, summaries, segment and band reports, correlations.

Each report is one scan with a (partially aggregated) hash aggregate.  Shares
of the grand total use a window over the aggregated group rows, which hold
one row per segment, never the base rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.numeric import round_half_away, safe_corr, safe_ratio
from tabsmith.operators.prepare import binary_label
from tabsmith.operators.ranking import quantile_values

# Relative rank error 1/10000 keeps sketch quantiles far inside a 1% rank band.
SKETCH_ACCURACY = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _share_of_total(count_col: str) -> Column:
    """100 x count / sum of counts over all group rows."""
    return safe_ratio(F.lit(100.0) * F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def null_profile(
    df: DataFrame,
    cols: Sequence[str] | Mapping[str, str] | None = None,
    total_name: str = "total_rows",
) -> DataFrame:
    """One row: the row count and a NULL count per column (``null_<col>`` unless renamed).

    Only true NULLs count; empty or blank text does not.  Counts are bigint
    and 0 (never NULL) when no row qualifies.
    """
    if cols is None:
        cols = df.columns
    named = dict(cols) if isinstance(cols, Mapping) else {c: f"null_{c}" for c in cols}
    aggs = [F.count(F.lit(1)).alias(total_name)] if total_name else []
    aggs += [F.count_if(F.col(c).isNull()).cast("bigint").alias(name) for c, name in named.items()]
    return df.agg(*aggs)


def numeric_summary(
    df: DataFrame,
    col: str,
    exact: bool = False,
    digits: int = 2,
) -> DataFrame:
    """n, min, q1, median, mean, q3, max, std_dev, cv_percent of one column.

    ``n`` counts all rows, NULLs included; the rest use non-NULL values.
    Quartiles are sketch-based (an actual value within 1/10000 of the rank)
    or, with ``exact``, the smallest v with at least p x m values <= v.  The
    coefficient of variation is 100 x std / mean from unrounded parts, NULL
    when the mean is 0.
    """
    x = F.col(col).cast("double")
    quartiles = [0.25, 0.5, 0.75]
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("_min"),
        F.max(x).alias("_max"),
        F.avg(x).alias("_mean"),
        F.stddev_samp(x).alias("_std"),
        *([] if exact else [F.percentile_approx(x, quartiles, SKETCH_ACCURACY).alias("_q")]),
    )
    quart = [F.lit(q).cast("double") for q in quantile_values(df, col, quartiles)] if exact else [F.col("_q")[i] for i in range(3)]
    return stats.select(
        F.col("n").cast("bigint"),
        round_half_away("_min", digits).alias("min"),
        round_half_away(quart[0], digits).alias("q1"),
        round_half_away(quart[1], digits).alias("median"),
        round_half_away("_mean", digits).alias("mean"),
        round_half_away(quart[2], digits).alias("q3"),
        round_half_away("_max", digits).alias("max"),
        round_half_away("_std", digits).alias("std_dev"),
        round_half_away(safe_ratio(F.lit(100.0) * F.col("_std"), F.col("_mean")), digits).alias("cv_percent"),
    )


def short_summary(df: DataFrame, col: str, names: Sequence[str], digits: int = 1) -> DataFrame:
    """count (all rows), min, mean, sketch median, max of one column, under the given names."""
    x = F.col(col).cast("double")
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias(names[0]),
        round_half_away(F.min(x), digits).alias(names[1]),
        round_half_away(F.avg(x), digits).alias(names[2]),
        round_half_away(F.percentile_approx(x, 0.5, SKETCH_ACCURACY), digits).alias(names[3]),
        round_half_away(F.max(x), digits).alias(names[4]),
    )


def class_distribution(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Per value: ``count`` and ``percentage`` of all rows; value descending, NULL last."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("percentage", round_half_away(_share_of_total("count"), digits))
        .orderBy(F.col(col).desc_nulls_last())
    )


def segment_profile(
    df: DataFrame,
    by: str,
    measure: str,
    flag: str,
    digits: int = 2,
    measure_prefix: str = "limit",
    flag_name: str = "default_rate_percent",
) -> DataFrame:
    """Per segment: amount, percent of rows, mean and sketch median of a measure, event rate.

    Ordered by the segment key ascending with NULL first.
    """
    m = F.col(measure).cast("double")
    return (
        df.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("amount"),
            F.avg(m).alias("_mean"),
            F.percentile_approx(m, 0.5, SKETCH_ACCURACY).alias("_median"),
            F.avg(F.col(flag).cast("double")).alias("_rate"),
        )
        .select(
            by,
            "amount",
            round_half_away(_share_of_total("amount"), digits).alias("percent"),
            round_half_away("_mean", digits).alias(f"mean_{measure_prefix}"),
            round_half_away("_median", digits).alias(f"median_{measure_prefix}"),
            round_half_away(F.col("_rate") * F.lit(100.0), digits).alias(flag_name),
        )
        .orderBy(F.col(by).asc_nulls_first())
    )


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """(label, position) of a number cut at ``edges`` (below edge i -> label i; else the last).

    A NULL falls in the last band, as an unmatched CASE with ELSE does.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = _col(col)
    lab, pos = None, None
    for i, e in enumerate(edges):
        cond = c < F.lit(e)
        lab = F.when(cond, F.lit(labels[i])) if lab is None else lab.when(cond, F.lit(labels[i]))
        pos = F.when(cond, F.lit(i)) if pos is None else pos.when(cond, F.lit(i))
    return lab.otherwise(F.lit(labels[-1])), pos.otherwise(F.lit(len(edges)))


def band_profile(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    measure: str,
    band_name: str = "age_group",
    measure_name: str = "avg_limit",
    digits: int = 2,
) -> DataFrame:
    """Per band: amount, percent of rows, mean measure; in band order."""
    lab, pos = band(col, edges, labels)
    return (
        df.select(lab.alias(band_name), pos.alias("_pos"), F.col(measure).cast("double").alias("_m"))
        .groupBy("_pos", band_name)
        .agg(F.count(F.lit(1)).alias("amount"), F.avg("_m").alias("_avg"))
        .select(
            "_pos",
            band_name,
            "amount",
            round_half_away(_share_of_total("amount"), digits).alias("percent"),
            round_half_away("_avg", digits).alias(measure_name),
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def rate_by_segment(
    df: DataFrame,
    by: str,
    outcome: str,
    positive: str,
    with_events: bool = True,
    label: tuple[str, Column] | None = None,
    events_name: str = "churned",
    rate_name: str = "churn_rate_pct",
    digits: int = 2,
) -> DataFrame:
    """Per segment value (NULL its own group): total, events, rate = 100 x events / total.

    An event is ``outcome`` equal to ``positive`` exactly; other spellings and
    NULL are non-events.  ``label`` adds a display column computed from the
    key.  Ordered by rate descending, then the key ascending.
    """
    flag = binary_label(outcome, positive)
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("total"), F.sum(flag).cast("bigint").alias(events_name))
    cols = [F.col(by)]
    if label is not None:
        cols.append(label[1].alias(label[0]))
    cols.append(F.col("total"))
    if with_events:
        cols.append(F.col(events_name))
    cols.append(round_half_away(safe_ratio(F.lit(100.0) * F.col(events_name), F.col("total")), digits).alias(rate_name))
    return agg.select(*cols).orderBy(F.col(rate_name).desc_nulls_last(), F.col(by).asc_nulls_first())


def rate_by_band(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    outcome: str,
    positive: str,
    band_name: str = "tenure_group",
    rate_name: str = "churn_rate_pct",
    digits: int = 2,
) -> DataFrame:
    """Per band of a number: total and event rate, in band order."""
    lab, pos = band(col, edges, labels)
    flag = binary_label(outcome, positive)
    return (
        df.select(lab.alias(band_name), pos.alias("_pos"), flag.alias("_e"))
        .groupBy("_pos", band_name)
        .agg(F.count(F.lit(1)).alias("total"), F.sum("_e").alias("_events"))
        .select(
            "_pos",
            band_name,
            "total",
            round_half_away(safe_ratio(F.lit(100.0) * F.col("_events"), F.col("total")), digits).alias(rate_name),
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def segment_rates(
    df: DataFrame,
    dims: Sequence[str],
    outcome: str,
    positive: str,
    events_name: str = "churned",
    rate_name: str = "churn_rate_pct",
    digits: int = 2,
) -> DataFrame:
    """Event rates for several segment columns in one scan.

    Each row is expanded into one (dimension, value-as-text) pair per column
    and aggregated once; partial aggregation runs before the shuffle, so the
    expansion never reaches the network.
    """
    flag = binary_label(outcome, positive)
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    )
    order = F.create_map(*[x for i, d in enumerate(dims) for x in (F.lit(d), F.lit(i))])
    return (
        df.select(F.explode(pairs).alias("_p"), flag.alias("_e"))
        .groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("total"), F.sum("_e").cast("bigint").alias(events_name))
        .withColumn(rate_name, round_half_away(safe_ratio(F.lit(100.0) * F.col(events_name), F.col("total")), digits))
        .orderBy(order[F.col("dimension")], F.col(rate_name).desc_nulls_last(), F.col("value").asc_nulls_first())
    )


def target_correlations(
    df: DataFrame,
    target: str,
    cols: Mapping[str, str],
    digits: int = 4,
) -> DataFrame:
    """One row of Pearson correlations of ``target`` with each column (output name -> column).

    Pairs with a NULL are skipped; NULL when fewer than two pairs remain or a
    side is constant, never an error.
    """
    return df.agg(
        *[round_half_away(safe_corr(target, c), digits).alias(name) for name, c in cols.items()]
    )
