"""Churn classification: prepare, train, store, evaluate, score and explain.

The class-weighted logistic model is trained on the stored split table and
stored as ``churn_classifier``; scoring jobs load it by name (training it
first when the workspace has none).  Scores are probabilities of churn; a
subscriber is predicted to churn at probability 0.5 or more.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.functions.numeric import round_half_away, safe_ratio
from tabsmith.operators.explain import global_attribution, local_explanations
from tabsmith.operators.features import FeatureSpec, encoded, fit_encoder
from tabsmith.operators.metrics import classification_metrics
from tabsmith.operators.models import ModelCard, decision, fit_logistic, load_or_train, save_model, score
from tabsmith.operators.ranking import ntile
from tabsmith.plans.churn_profile import PREPARED_SQL, SUBSCRIBERS, with_model_columns
from tabsmith.plans.sqlbits import rnd
from tabsmith.workspace import Workspace

MODEL_NAME = "churn_classifier"
SPLIT_TABLE = "telco_churn_split"
LABEL, KEY = "churn_label", "customerID"
PROBABILITY = "probability_churn"

# The 19 model features: four numbers, fifteen categories.
CHURN_NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges_num"]
CHURN_CATEGORICAL = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]
SPEC = FeatureSpec(numeric=CHURN_NUMERIC, categorical=CHURN_CATEGORICAL)


def split_rows(ws: Workspace) -> DataFrame:
    return with_model_columns(ws.read_source(SUBSCRIBERS))


def train_classifier(
    ws: Workspace, split: DataFrame | None = None, name: str = MODEL_NAME
) -> tuple[PipelineModel, ModelCard]:
    """Fit the class-weighted model on the training rows of ``split`` and store it under ``name``."""
    split = split if split is not None else split_rows(ws)
    model, card = fit_logistic(split.filter(F.col("is_train")), LABEL, SPEC, name, balance=True)
    save_model(ws, model, card)
    return model, card


def classifier(ws: Workspace) -> tuple[PipelineModel, ModelCard]:
    """The stored churn model, trained first when the workspace has none."""
    return load_or_train(ws, MODEL_NAME, train_classifier)


# -------------------------------------------------------------------- jobs
def prepare_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace table ``telco_churn_split``: 0/1 label, numeric total charge, keyed 70/30 flag."""
    ws = Workspace(spark, source_dir)
    return ws.save_table(split_rows(ws), SPLIT_TABLE)


PREPARE_SPLIT_SQL = PREPARED_SQL


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per churn class in the training rows: row count and balancing weight n / (2 x rows)."""
    ws = Workspace(spark, source_dir)
    train = split_rows(ws).filter(F.col("is_train"))
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select(LABEL, "rows", safe_ratio(n, F.lit(2) * F.col("rows")).alias("weight")).orderBy(LABEL)


CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT churn_label, count(*)::BIGINT AS rows FROM ({PREPARED_SQL}) WHERE is_train GROUP BY churn_label)
SELECT churn_label, rows, (SELECT sum(rows) FROM t) / (2.0 * rows) AS weight FROM t ORDER BY churn_label"""


def classifier_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and store the weighted logistic model; report hold-out AUC, accuracy, precision, recall, F1.

    The split is a projection of the raw table; the solver caches its own
    training instances, so no intermediate table is written.
    """
    ws = Workspace(spark, source_dir)
    split = split_rows(ws)
    model, card = train_classifier(ws, split)
    holdout = split.filter(~F.col("is_train"))
    return classification_metrics(score(model, card, holdout, "_s", probability=True), LABEL, "_s")


def predict_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hold-out subscriber with all 24 columns, churn probability and 0/1 decision."""
    ws = Workspace(spark, source_dir)
    model, card = classifier(ws)
    scored = score(model, card, split_rows(ws).filter(~F.col("is_train")), PROBABILITY, probability=True)
    return scored.withColumn("predicted_churn_label", decision(PROBABILITY))


def risk_report(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` hold-out subscribers most likely to churn, with decision and outcome."""
    return most_at_risk(predict_holdout(spark, source_dir), k)


def most_at_risk(scored: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` scored subscribers most likely to churn, with decision and outcome."""
    p = F.col(PROBABILITY)
    yes = p >= F.lit(0.5)
    churn = F.col("Churn")
    result = (
        F.when((churn == "Yes") & yes, F.lit("true positive"))
        .when((churn == "No") & ~yes, F.lit("true negative"))
        .when((churn == "Yes") & ~yes, F.lit("false negative"))
        .when((churn == "No") & yes, F.lit("false positive"))
    )
    top = scored.orderBy(p.desc(), F.col(KEY).asc()).limit(k)
    return top.select(
        p.alias("_p"),
        KEY,
        churn.alias("actual_churn"),
        round_half_away(p, 4).alias("probability_churn_yes"),
        F.when(yes, F.lit("yes")).otherwise(F.lit("no")).alias("model_decision"),
        result.alias("result"),
        "tenure",
        "MonthlyCharges",
        "Contract",
    ).orderBy(F.col("_p").desc(), F.col(KEY).asc()).drop("_p")


def lift_by_tile(scored: DataFrame, tiles: int = 10) -> DataFrame:
    """Leavers reached when subscribers are contacted from the highest churn probability down.

    One row per tile of near-equal size, riskiest first: its leavers and churn
    rate, how that compares with everyone's (``lift``), and the share of all
    leavers reached up to and including it.  Ties go by customerID.
    """
    order = [F.col(PROBABILITY).desc(), F.col(KEY).asc()]
    per_tile = ntile(scored.select(KEY, LABEL, PROBABILITY), order, tiles).groupBy("tile").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("bigint").alias("churned"), F.avg(PROBABILITY).alias("_mean")
    )
    # At most ``tiles`` rows are left here.
    everyone, so_far = Window.partitionBy(), Window.orderBy("tile")
    rate = safe_ratio("churned", "rows")
    all_churned = F.sum("churned").over(everyone)
    return per_tile.select(
        "tile",
        "rows",
        "churned",
        round_half_away("_mean", 4).alias("mean_probability"),
        round_half_away(F.lit(100.0) * rate, 2).alias("churn_rate_pct"),
        round_half_away(safe_ratio(rate, safe_ratio(all_churned, F.sum("rows").over(everyone))), 4).alias("lift"),
        round_half_away(safe_ratio(F.lit(100.0) * F.sum("churned").over(so_far), all_churned), 2).alias("captured_pct"),
    ).orderBy("tile")


def lift_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenth of the hold-out subscribers, riskiest first: churn rate, lift and leavers reached so far."""
    return lift_by_tile(predict_holdout(spark, source_dir))


def global_explain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 source features ranked by mean absolute log-odds contribution over training rows."""
    ws = Workspace(spark, source_dir)
    model, card = classifier(ws)
    train = split_rows(ws).filter(F.col("is_train"))
    return global_attribution(encoded(train, model, card.spec, [KEY]), card)


def explain_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hold-out log-odds split into a baseline plus one contribution per source feature."""
    ws = Workspace(spark, source_dir)
    model, card = classifier(ws)
    holdout = split_rows(ws).filter(~F.col("is_train"))
    return local_explanations(encoded(holdout, model, card.spec, [KEY]), card, KEY, "log_odds")


def fixed_score(df: DataFrame) -> F.Column:
    """Stand-in rule score: 0.1, +0.4 month-to-month, +0.3 fibre, +0.2 tenure under 12."""
    return (
        F.lit(0.1)
        + F.when(F.col("Contract") == "Month-to-month", F.lit(0.4)).otherwise(F.lit(0.0))
        + F.when(F.col("InternetService") == "Fiber optic", F.lit(0.3)).otherwise(F.lit(0.0))
        + F.when(F.col("tenure") < 12, F.lit(0.2)).otherwise(F.lit(0.0))
    )


def outcomes_fixed_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts and metrics of the fixed rule score on hold-out subscribers."""
    ws = Workspace(spark, source_dir)
    holdout = split_rows(ws).filter(~F.col("is_train"))
    scored = holdout.withColumn("_s", fixed_score(holdout))
    return classification_metrics(scored, LABEL, "_s", with_counts=True)


OUTCOMES_FIXED_SCORE_SQL = f"""
WITH h AS (
  SELECT churn_label AS y,
         0.1 + CASE WHEN Contract = 'Month-to-month' THEN 0.4 ELSE 0.0 END
             + CASE WHEN InternetService = 'Fiber optic' THEN 0.3 ELSE 0.0 END
             + CASE WHEN tenure < 12 THEN 0.2 ELSE 0.0 END AS s
  FROM ({PREPARED_SQL}) WHERE NOT is_train),
c AS (
  SELECT count(*) FILTER (WHERE s >= 0.5 AND y = 1)::BIGINT AS tp, count(*) FILTER (WHERE s >= 0.5 AND y = 0)::BIGINT AS fp,
         count(*) FILTER (WHERE s < 0.5 AND y = 1)::BIGINT AS fn, count(*) FILTER (WHERE s < 0.5 AND y = 0)::BIGINT AS tn FROM h),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM h GROUP BY s),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT sum(pos * (below + 0.5 * neg)) / nullif(sum(pos) * sum(neg), 0) AS auc FROM r)
SELECT tp, fp, fn, tn, {rnd("auc", 4)} AS roc_auc,
       {rnd("(tp + tn) / nullif(tp + tn + fp + fn, 0)", 4)} AS accuracy,
       {rnd("tp / nullif(tp + fp, 0)", 4)} AS precision,
       {rnd("tp / nullif(tp + fn, 0)", 4)} AS recall,
       {rnd("2.0 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / nullif((tp / nullif(tp + fp, 0)) + (tp / nullif(tp + fn, 0)), 0)", 4)} AS f1_score
FROM c, a"""


def auto_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 19 churn features encoded (categories, mean-imputed numbers), fitted on training rows."""
    ws = Workspace(spark, source_dir)
    split = split_rows(ws)
    encoder = fit_encoder(split.filter(F.col("is_train")), SPEC)
    return encoded(split, encoder, SPEC, [KEY, "is_train", LABEL])


def score_subscribers(model: PipelineModel, card: ModelCard, current: DataFrame) -> DataFrame:
    """Churn probability and decision for current subscriber rows (features derived as in training)."""
    rows = with_model_columns(current)
    scored = score(model, card, rows, PROBABILITY, probability=True)
    return scored.select(
        KEY, "export_month", "Contract", "tenure", PROBABILITY, decision(PROBABILITY).alias("predicted_churn_label")
    )
