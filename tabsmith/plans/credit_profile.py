"""Credit-limit profiling jobs over the typed card-holder table.

Every report reads the typed frame of all raw rows (repeats and NULL labels
included), which is a projection of one scan, and aggregates it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.numeric import round_half_away, safe_ratio
from tabsmith.operators import profiling as prof
from tabsmith.operators.metrics import regression_metrics
from tabsmith.operators.ranking import tile_table
from tabsmith.plans.churn_profile import _summary_sql, _tiles_sql
from tabsmith.plans.credit_prepare import (
    DEFAULT_FLAG,
    LABEL,
    PREPARE_TABLE_SQL,
    SPLIT_TABLE_SQL,
    raw_holders,
    split_frame,
    typed_frame,
)
from tabsmith.plans.sqlbits import corr, rnd

# Age bands in years: below 30, 40, 50, 60, otherwise the last.
AGE_EDGES = [30, 40, 50, 60]
AGE_LABELS = ["under 30", "30-39", "40-49", "50-59", "60+"]


def typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_frame(raw_holders(spark, source_dir))


def limit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit limit: count, extremes, sketch quartiles, mean, sample spread and CV."""
    return prof.numeric_summary(typed(spark, source_dir), LABEL, exact=False)


def limit_summary_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit limit summary with exact quartiles, for reproducible reports."""
    return prof.numeric_summary(typed(spark, source_dir), LABEL, exact=True)


LIMIT_SUMMARY_EXACT_SQL = _summary_sql(f"({PREPARE_TABLE_SQL})", LABEL)
# The sketch is accurate to 1/10000 of the rank, so on these sizes it returns the exact quantile.
LIMIT_SUMMARY_SQL = LIMIT_SUMMARY_EXACT_SQL


def limit_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten near-equal tiles of all holders by credit limit (NULLs first): range and size."""
    return tile_table(typed(spark, source_dir), LABEL, k=10)


LIMIT_DECILES_SQL = _tiles_sql(f"({PREPARE_TABLE_SQL})", LABEL)


def profile_by(spark: SparkSession, source_dir: str, by: str) -> DataFrame:
    """Per code of ``by``: size, share, mean and sketch median limit, default rate."""
    return prof.segment_profile(typed(spark, source_dir), by, LABEL, DEFAULT_FLAG)


def profile_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit limit and default rate per sex code."""
    return profile_by(spark, source_dir, "sex")


def profile_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit limit and default rate per education code."""
    return profile_by(spark, source_dir, "education_level")


def _profile_sql(by: str) -> str:
    return f"""
SELECT {by}, count(*)::BIGINT AS amount, {rnd("100.0 * count(*) / sum(count(*)) OVER ()", 2)} AS percent,
       {rnd("avg(credit_limit)", 2)} AS mean_limit, {rnd("quantile_disc(credit_limit, 0.5)", 2)} AS median_limit,
       {rnd("avg(default_payment_next_month) * 100.0", 2)} AS default_rate_percent
FROM ({PREPARE_TABLE_SQL}) GROUP BY {by} ORDER BY {by} ASC NULLS FIRST"""


PROFILE_BY_SEX_SQL = _profile_sql("sex")
PROFILE_BY_EDUCATION_SQL = _profile_sql("education_level")


def age_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holder age: count, minimum, mean, sketch median, maximum (1 place)."""
    return prof.short_summary(
        typed(spark, source_dir), "age", ["amount", "min_age", "mean_age", "median_age", "max_age"], digits=1
    )


AGE_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS amount, {rnd("min(age)", 1)} AS min_age, {rnd("avg(age)", 1)} AS mean_age,
       {rnd("quantile_disc(age, 0.5)", 1)} AS median_age, {rnd("max(age)", 1)} AS max_age
FROM ({PREPARE_TABLE_SQL})"""


def age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders per age band: amount, share and mean limit, youngest band first."""
    return prof.band_profile(typed(spark, source_dir), "age", AGE_EDGES, AGE_LABELS, LABEL)


AGE_BANDS_SQL = f"""
WITH b AS (
  SELECT CASE WHEN age < 30 THEN 0 WHEN age < 40 THEN 1 WHEN age < 50 THEN 2 WHEN age < 60 THEN 3 ELSE 4 END AS pos,
         CASE WHEN age < 30 THEN 'under 30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
              WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_group, credit_limit
  FROM ({PREPARE_TABLE_SQL}))
SELECT age_group, count(*)::BIGINT AS amount, {rnd("100.0 * count(*) / sum(count(*)) OVER ()", 2)} AS percent,
       {rnd("avg(credit_limit)", 2)} AS avg_limit
FROM b GROUP BY pos, age_group ORDER BY pos"""

# Output name -> column correlated with the credit limit.
LIMIT_CORRELATES = {
    "corr_age": "age",
    "corr_pay_0": "pay_0",
    "corr_bill_1": "bill_amt_1",
    "corr_pay_amt_1": "pay_amt_1",
    "corr_total_billed": "total_billed_6m",
    "corr_total_paid": "total_paid_6m",
    "corr_default": DEFAULT_FLAG,
}


def limit_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of the credit limit with age, delay, bill, payment, totals, default."""
    return prof.target_correlations(typed(spark, source_dir), LABEL, LIMIT_CORRELATES)


LIMIT_CORRELATIONS_SQL = "SELECT " + ", ".join(
    f"{rnd(corr('credit_limit', f'CAST({c} AS DOUBLE)'), 4)} AS {name}" for name, c in LIMIT_CORRELATES.items()
) + f" FROM ({PREPARE_TABLE_SQL})"


def limit_single_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of credit limit on six-month payments over training rows.

    Closed form from one aggregate of co-moments: slope = Sxy / Sxx,
    intercept = mean(y) - slope * mean(x), R² = Sxy² / (Sxx Syy).  NULL when
    fewer than two rows or a constant regressor.
    """
    df = split_frame(raw_holders(spark, source_dir))
    y, x = F.col(LABEL), F.col("total_paid_6m")
    rows = df.filter(F.col("is_train") & y.isNotNull() & x.isNotNull())
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.avg(y).alias("my"),
        F.avg(x).alias("mx"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, safe_ratio("sxy", "sxx"))
    return s.select(
        F.col("n").cast("bigint"),
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.when(F.col("syy") > 0, safe_ratio(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).otherwise(F.lit(1.0))).alias("r_squared"),
    )


LIMIT_SINGLE_FIT_SQL = f"""
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(credit_limit, total_paid_6m) > 0 THEN regr_slope(credit_limit, total_paid_6m) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(credit_limit, total_paid_6m) > 0 THEN regr_intercept(credit_limit, total_paid_6m) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(credit_limit, total_paid_6m) > 0 THEN regr_r2(credit_limit, total_paid_6m) END AS r_squared
FROM ({SPLIT_TABLE_SQL}) WHERE is_train AND credit_limit IS NOT NULL AND total_paid_6m IS NOT NULL"""


def metrics_fixed_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regression metrics of the stand-in predictor 20000 + 0.5 x total bill on hold-out rows."""
    df = split_frame(raw_holders(spark, source_dir))
    rows = df.filter(~F.col("is_train") & F.col(LABEL).isNotNull() & F.col("total_billed_6m").isNotNull())
    scored = rows.withColumn("_p", F.lit(20000.0) + F.lit(0.5) * F.col("total_billed_6m"))
    return regression_metrics(scored, LABEL, "_p", with_n=True)


METRICS_FIXED_SCORE_SQL = f"""
WITH r AS (SELECT credit_limit AS y, 20000.0 + 0.5 * total_billed_6m AS p FROM ({SPLIT_TABLE_SQL})
           WHERE NOT is_train AND credit_limit IS NOT NULL AND total_billed_6m IS NOT NULL)
SELECT count(*)::BIGINT AS n,
       {rnd("1.0 - sum((y - p) * (y - p)) / nullif(var_pop(y) * count(*), 0)", 4)} AS r_squared,
       {rnd("avg(abs(y - p))", 2)} AS mae, {rnd("sqrt(avg((y - p) * (y - p)))", 2)} AS rmse
FROM r"""


def default_by_pay_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per latest repayment status (typed pay_0, NULL its own group): holders, defaults, rate, mean limit."""
    df = typed(spark, source_dir)
    return (
        df.groupBy("pay_0")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.count_if(F.col(DEFAULT_FLAG) == 1).cast("bigint").alias("defaults"),
            F.avg(F.col(DEFAULT_FLAG).cast("double")).alias("_rate"),
            F.avg(LABEL).alias("_limit"),
        )
        .select(
            "pay_0",
            "holders",
            "defaults",
            round_half_away(F.col("_rate") * F.lit(100.0), 2).alias("default_rate_pct"),
            round_half_away("_limit", 2).alias("mean_limit"),
        )
        .orderBy(F.col("pay_0").asc_nulls_first())
    )


DEFAULT_BY_PAY_STATUS_SQL = f"""
SELECT pay_0, count(*)::BIGINT AS holders,
       count(*) FILTER (WHERE default_payment_next_month = 1)::BIGINT AS defaults,
       {rnd("avg(default_payment_next_month) * 100.0", 2)} AS default_rate_pct,
       {rnd("avg(credit_limit)", 2)} AS mean_limit
FROM ({PREPARE_TABLE_SQL}) GROUP BY pay_0 ORDER BY pay_0 ASC NULLS FIRST"""
