"""Churn profiling jobs over the subscriber table.

Every report reads the raw subscriber table as delivered (repeats included)
or its prepared form, and is one scan plus one partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.casting import strict_double
from tabsmith.operators import profiling as prof
from tabsmith.operators.prepare import binary_label, split_flag
from tabsmith.operators.ranking import tile_table
from tabsmith.plans.sqlbits import corr, rnd, split_flag as sql_split, to_double
from tabsmith.sources import tables
from tabsmith.workspace import Workspace

SUBSCRIBERS = "telco_subscribers"
OUTCOME, POSITIVE = "Churn", "Yes"

# The 21 columns of the subscriber export, in file order.
SUBSCRIBER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]

# Tenure bands in months: below 12, below 24, below 48, otherwise the last.
TENURE_EDGES = [12, 24, 48]
TENURE_LABELS = ["0-11", "12-23", "24-47", "48+"]

# Segment columns of the combined churn report, in report order.
SEGMENT_DIMENSIONS = ["gender", "SeniorCitizen", "Dependents", "Contract", "InternetService"]


def subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir).read_source(SUBSCRIBERS)


def with_model_columns(df: DataFrame) -> DataFrame:
    """Add churn_label (Churn exactly 'Yes'), TotalCharges_num and the keyed is_train flag."""
    return df.withColumns(
        {
            "churn_label": binary_label(OUTCOME, POSITIVE),
            "TotalCharges_num": strict_double("TotalCharges"),
            "is_train": split_flag("customerID"),
        }
    )


# --------------------------------------------------------------------- counts
def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of subscriber rows, repeats counted."""
    return subscribers(spark, source_dir).agg(F.count(F.lit(1)).alias("total_customers"))


CUSTOMER_COUNT_SQL = "SELECT count(*)::BIGINT AS total_customers FROM telco_subscribers"


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of key, demographic, tenure, charge and outcome columns."""
    return prof.null_profile(
        subscribers(spark, source_dir),
        {
            "customerID": "null_customerID",
            "gender": "null_gender",
            "Partner": "null_partner",
            "Dependents": "null_dependents",
            "tenure": "null_tenure",
            "MonthlyCharges": "null_monthly_charges",
            "TotalCharges": "null_total_charges",
            "Churn": "null_churn",
        },
        total_name=None,
    )


NULL_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE customerID IS NULL)::BIGINT AS null_customerID,
       count(*) FILTER (WHERE gender IS NULL)::BIGINT AS null_gender,
       count(*) FILTER (WHERE Partner IS NULL)::BIGINT AS null_partner,
       count(*) FILTER (WHERE Dependents IS NULL)::BIGINT AS null_dependents,
       count(*) FILTER (WHERE tenure IS NULL)::BIGINT AS null_tenure,
       count(*) FILTER (WHERE MonthlyCharges IS NULL)::BIGINT AS null_monthly_charges,
       count(*) FILTER (WHERE TotalCharges IS NULL)::BIGINT AS null_total_charges,
       count(*) FILTER (WHERE Churn IS NULL)::BIGINT AS null_churn
FROM telco_subscribers
"""


def class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned against retained subscribers: count and percentage per Churn value."""
    return prof.class_distribution(subscribers(spark, source_dir), OUTCOME)


CLASS_DISTRIBUTION_SQL = f"""
SELECT Churn, count(*)::BIGINT AS count,
       {rnd("100.0 * count(*) / sum(count(*)) OVER ()", 2)} AS percentage
FROM telco_subscribers GROUP BY Churn ORDER BY Churn DESC NULLS LAST
"""


# ----------------------------------------------------------------- churn rates
def _rate_sql(col: str, with_events: bool, label: str | None = None) -> str:
    events = "sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END)"
    parts = [col]
    if label:
        parts.append(label)
    parts.append("count(*)::BIGINT AS total")
    if with_events:
        parts.append(f"{events}::BIGINT AS churned")
    parts.append(f"{rnd(f'100.0 * {events} / count(*)', 2)} AS churn_rate_pct")
    return (
        f"SELECT {', '.join(parts)} FROM telco_subscribers GROUP BY {col} "
        f"ORDER BY churn_rate_pct DESC, {col} ASC NULLS FIRST"
    )


def churn_by(spark: SparkSession, source_dir: str, column: str, with_events: bool = True) -> DataFrame:
    """Churn rate per value of one subscriber column."""
    return prof.rate_by_segment(subscribers(spark, source_dir), column, OUTCOME, POSITIVE, with_events=with_events)


def churn_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by gender, as written."""
    return churn_by(spark, source_dir, "gender")


def churn_by_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by contract type."""
    return churn_by(spark, source_dir, "Contract")


def churn_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by payment method."""
    return churn_by(spark, source_dir, "PaymentMethod")


def churn_by_dependents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by dependents; the event count is not reported."""
    return churn_by(spark, source_dir, "Dependents", with_events=False)


def churn_by_internet_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by internet service; the event count is not reported."""
    return churn_by(spark, source_dir, "InternetService", with_events=False)


def churn_by_seniority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of seniors against the rest, with a readable group label."""
    label = F.when(F.col("SeniorCitizen") == 1, F.lit("senior")).otherwise(F.lit("not senior"))
    return prof.rate_by_segment(
        subscribers(spark, source_dir), "SeniorCitizen", OUTCOME, POSITIVE, label=("age_group", label)
    )


CHURN_BY_GENDER_SQL = _rate_sql("gender", True)
CHURN_BY_CONTRACT_SQL = _rate_sql("Contract", True)
CHURN_BY_PAYMENT_METHOD_SQL = _rate_sql("PaymentMethod", True)
CHURN_BY_DEPENDENTS_SQL = _rate_sql("Dependents", False)
CHURN_BY_INTERNET_SERVICE_SQL = _rate_sql("InternetService", False)
CHURN_BY_SENIORITY_SQL = _rate_sql(
    "SeniorCitizen", True, "CASE WHEN SeniorCitizen = 1 THEN 'senior' ELSE 'not senior' END AS age_group"
)


def churn_by_tenure_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per tenure band, shortest tenure first; NULL tenure joins the last band."""
    return prof.rate_by_band(
        subscribers(spark, source_dir), "tenure", TENURE_EDGES, TENURE_LABELS, OUTCOME, POSITIVE
    )


CHURN_BY_TENURE_BAND_SQL = f"""
WITH b AS (
  SELECT CASE WHEN tenure < 12 THEN 0 WHEN tenure < 24 THEN 1 WHEN tenure < 48 THEN 2 ELSE 3 END AS pos,
         CASE WHEN tenure < 12 THEN '0-11' WHEN tenure < 24 THEN '12-23' WHEN tenure < 48 THEN '24-47' ELSE '48+' END AS tenure_group,
         CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS e
  FROM telco_subscribers)
SELECT tenure_group, count(*)::BIGINT AS total, {rnd("100.0 * sum(e) / count(*)", 2)} AS churn_rate_pct
FROM b GROUP BY pos, tenure_group ORDER BY pos
"""


def churn_segment_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rates for gender, seniority, dependents, contract and internet service in one report."""
    return prof.segment_rates(subscribers(spark, source_dir), SEGMENT_DIMENSIONS, OUTCOME, POSITIVE)


CHURN_SEGMENT_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*)::BIGINT AS total,
       sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END)::BIGINT AS churned,
       {rnd("100.0 * sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) / count(*)", 2)} AS churn_rate_pct
FROM telco_subscribers GROUP BY {d}"""
    for d in SEGMENT_DIMENSIONS
)


# ---------------------------------------------------------------- summaries
def tenure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenure: count, extremes, exact quartiles, mean, sample spread and CV."""
    return prof.numeric_summary(subscribers(spark, source_dir), "tenure", exact=True)


def _summary_sql(table: str, col: str, exact: bool = True) -> str:
    return f"""
SELECT count(*)::BIGINT AS n, {rnd(f"min({col})", 2)} AS min,
       {rnd(f"quantile_disc({col}, 0.25)", 2)} AS q1, {rnd(f"quantile_disc({col}, 0.5)", 2)} AS median,
       {rnd(f"avg({col})", 2)} AS mean, {rnd(f"quantile_disc({col}, 0.75)", 2)} AS q3,
       {rnd(f"max({col})", 2)} AS max, {rnd(f"stddev_samp({col})", 2)} AS std_dev,
       {rnd(f"CASE WHEN avg({col}) <> 0 THEN 100.0 * stddev_samp({col}) / avg({col}) END", 2)} AS cv_percent
FROM {table}"""


TENURE_SUMMARY_SQL = _summary_sql("(SELECT CAST(tenure AS DOUBLE) AS tenure FROM telco_subscribers)", "tenure")


def monthly_charges_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten near-equal tiles of subscribers by monthly charge (NULLs first): range and size."""
    return tile_table(subscribers(spark, source_dir), "MonthlyCharges", k=10)


def _tiles_sql(table: str, col: str) -> str:
    return f"""
SELECT CAST(tile AS BIGINT) AS tile, {rnd("min(v)", 2)} AS min_value, {rnd("max(v)", 2)} AS max_value,
       count(*)::BIGINT AS count
FROM (SELECT CAST({col} AS DOUBLE) AS v, ntile(10) OVER (ORDER BY {col} ASC NULLS FIRST) AS tile FROM {table})
GROUP BY tile ORDER BY tile"""


MONTHLY_CHARGES_DECILES_SQL = _tiles_sql("telco_subscribers", "MonthlyCharges")


# ------------------------------------------------------- prepared-table audits
PREPARED_SQL = f"""
SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END::BIGINT AS churn_label,
       {to_double("TotalCharges")} AS TotalCharges_num,
       {sql_split("customerID")} AS is_train
FROM telco_subscribers"""


def numeric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the churn label with tenure, monthly and total charge, seniority."""
    df = with_model_columns(subscribers(spark, source_dir))
    return prof.target_correlations(
        df,
        "churn_label",
        {
            "corr_tenure": "tenure",
            "corr_monthly_charges": "MonthlyCharges",
            "corr_total_charges": "TotalCharges_num",
            "corr_senior": "SeniorCitizen",
        },
    )


NUMERIC_CORRELATIONS_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT {rnd(corr("churn_label::DOUBLE", "tenure::DOUBLE"), 4)} AS corr_tenure,
       {rnd(corr("churn_label::DOUBLE", "MonthlyCharges"), 4)} AS corr_monthly_charges,
       {rnd(corr("churn_label::DOUBLE", "TotalCharges_num"), 4)} AS corr_total_charges,
       {rnd(corr("churn_label::DOUBLE", "SeniorCitizen::DOUBLE"), 4)} AS corr_senior
FROM p"""


def cast_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """After retyping: blank and failed total charges, NULL numeric charges, odd outcome spellings."""
    df = with_model_columns(subscribers(spark, source_dir))
    tc, tcn, churn = F.col("TotalCharges"), F.col("TotalCharges_num"), F.col(OUTCOME)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(tc.isNotNull() & (F.trim(tc) == F.lit(""))).cast("bigint").alias("blank_total_charges"),
        F.count_if(tc.isNotNull() & tcn.isNull()).cast("bigint").alias("failed_total_charges"),
        F.count_if(tcn.isNull()).cast("bigint").alias("null_total_charges_num"),
        F.count_if(churn.isNotNull() & ~churn.isin("Yes", "No")).cast("bigint").alias("odd_churn"),
    )


CAST_AUDIT_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE TotalCharges IS NOT NULL AND trim(TotalCharges) = '')::BIGINT AS blank_total_charges,
       count(*) FILTER (WHERE TotalCharges IS NOT NULL AND TotalCharges_num IS NULL)::BIGINT AS failed_total_charges,
       count(*) FILTER (WHERE TotalCharges_num IS NULL)::BIGINT AS null_total_charges_num,
       count(*) FILTER (WHERE Churn IS NOT NULL AND Churn NOT IN ('Yes', 'No'))::BIGINT AS odd_churn
FROM p"""


def shape_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table size and the five rows with the smallest customerID."""
    df = subscribers(spark, source_dir)
    n_rows, n_columns, head = tables.shape_preview(df, "customerID", 5)
    return head.select(
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        *df.columns,
    ).orderBy(F.col("customerID").asc_nulls_last())


SHAPE_PREVIEW_SQL = """
SELECT (SELECT count(*) FROM telco_subscribers)::BIGINT AS n_rows, 21::INTEGER AS n_columns, *
FROM telco_subscribers ORDER BY customerID ASC NULLS LAST LIMIT 5"""
