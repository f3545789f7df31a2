"""How far incoming limit requests have moved from the rows the credit model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.functions.numeric import safe_ratio
from tabsmith.operators.ranking import grouped_cuts
from tabsmith.plans.credit_model import split_rows, typed_requests
from tabsmith.plans.credit_prepare import CREDIT_FEATURES, LABEL, SPLIT_TABLE_SQL, TOTALS_SQL, TYPED_SQL
from tabsmith.plans.requests import REQUESTS, unique_requests
from tabsmith.workspace import Workspace

BINS = 10
# An empty bin counts as this share, so that its logarithm is defined.
LEAST_SHARE = 0.0001


def _long(df: DataFrame, features: list[str], trained: int) -> DataFrame:
    """One row per feature and input row, marked as trained on or asked."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "feature", "value")
    return values.withColumns({"trained": F.lit(trained), "asked": F.lit(1 - trained)})


def drift(trained: DataFrame, asked: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: mean and share of NULLs on both sides, and the population stability index.

    The index compares the shares of rows in ten bins, cut where the training
    values divide evenly, plus one bin for NULL.  Both sides first collapse to
    counts per distinct value, so a common value costs one row.  With no rows
    on one side, the index is NULL.
    """
    hist = _long(trained, features, 1).unionByName(_long(asked, features, 0)).groupBy("feature", "value")
    hist = hist.agg(F.sum("trained").alias("trained"), F.sum("asked").alias("asked")).checkpoint()
    cuts = grouped_cuts(hist.filter("value IS NOT NULL AND trained > 0"), "feature", "value", "trained", BINS)
    value = F.col("value")
    binned = hist.join(F.broadcast(cuts), "feature", "left").withColumn(
        "bin", F.when(value.isNotNull(), F.coalesce(F.size(F.filter("cuts", lambda cut: cut < value)), F.lit(0)))
    )
    sides = ["trained", "asked"]
    bins = binned.groupBy("feature", "bin").agg(
        *[F.sum(s).alias(s) for s in sides],
        *[F.sum(F.when(F.col(s) > 0, value * F.col(s))).alias(f"{s}_sum") for s in sides],
    )
    per_feature = Window.partitionBy("feature")

    def share(side: str) -> F.Column:
        exact = safe_ratio(side, F.sum(side).over(per_feature))
        return F.when(exact < LEAST_SHARE, F.lit(LEAST_SHARE)).otherwise(exact)

    shares = bins.withColumns({"a": share("trained"), "b": share("asked")})

    def mean(side: str) -> F.Column:
        return safe_ratio(F.sum(f"{side}_sum"), F.sum(F.when(F.col("bin").isNotNull(), F.col(side))))

    def null_pct(side: str) -> F.Column:
        nulls = F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(side))), F.lit(0))
        return safe_ratio(F.lit(100.0) * nulls, F.sum(side))

    return shares.groupBy("feature").agg(
        mean("trained").alias("train_mean"),
        mean("asked").alias("request_mean"),
        null_pct("trained").alias("train_null_pct"),
        null_pct("asked").alias("request_null_pct"),
        F.sum((F.col("b") - F.col("a")) * F.ln(F.col("b") / F.col("a"))).alias("psi"),
    )


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of every feature of the linear credit model between its training rows and all distinct requests."""
    ws = Workspace(spark, source_dir)
    ws.checkpoint_root()
    trained = split_rows(ws).filter(F.col("is_train") & F.col(LABEL).isNotNull())
    asked = typed_requests(unique_requests(ws.read_source(REQUESTS)))
    return drift(trained, asked, list(CREDIT_FEATURES))


_VALUES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CREDIT_FEATURES)
_FEATURE_LIST = ", ".join(CREDIT_FEATURES)
FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT {_VALUES} FROM ({SPLIT_TABLE_SQL}) WHERE is_train AND credit_limit IS NOT NULL),
     r AS (SELECT {_VALUES} FROM (SELECT *, {TOTALS_SQL} FROM (SELECT {TYPED_SQL} FROM (SELECT DISTINCT * FROM limit_requests)))),
     l AS (SELECT 1 AS side, feature, v FROM t UNPIVOT INCLUDE NULLS (v FOR feature IN ({_FEATURE_LIST}))
           UNION ALL SELECT 2, feature, v FROM r UNPIVOT INCLUDE NULLS (v FOR feature IN ({_FEATURE_LIST}))),
     o AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto, count(*) OVER (PARTITION BY feature) AS m
           FROM l WHERE side = 1 AND v IS NOT NULL),
     c AS (SELECT DISTINCT feature, cut FROM (
             SELECT feature, k, min(v) AS cut FROM o, range(1, {BINS}) s(k) WHERE {BINS} * upto >= k * m GROUP BY ALL)),
     n AS (SELECT side, feature, v, count(*) AS n FROM l GROUP BY ALL),
     b AS (SELECT n.feature, CASE WHEN v IS NULL THEN -1 ELSE (SELECT count(*) FROM c WHERE c.feature = n.feature AND cut < v) END AS bin,
                  side, n FROM n),
     s AS (SELECT feature, bin, greatest(coalesce(sum(n) FILTER (side = 1), 0) / (SELECT count(*) FROM t), {LEAST_SHARE}) AS a,
                  greatest(coalesce(sum(n) FILTER (side = 2), 0) / (SELECT count(*) FROM r), {LEAST_SHARE}) AS b FROM b GROUP BY ALL),
     p AS (SELECT feature, sum((b - a) * ln(b / a)) AS psi FROM s GROUP BY feature)
SELECT feature, avg(v) FILTER (side = 1) AS train_mean, avg(v) FILTER (side = 2) AS request_mean,
       100.0 * count(*) FILTER (side = 1 AND v IS NULL) / count(*) FILTER (side = 1) AS train_null_pct,
       100.0 * count(*) FILTER (side = 2 AND v IS NULL) / count(*) FILTER (side = 2) AS request_null_pct, any_value(psi) AS psi
FROM l JOIN p USING (feature) GROUP BY feature"""
