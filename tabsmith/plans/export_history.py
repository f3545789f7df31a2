"""Jobs over the whole series of monthly subscriber exports: contract history, backtest and model refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.operators.metrics import classification_metrics
from tabsmith.operators.models import fit_logistic, score
from tabsmith.operators.prepare import latest_per_key
from tabsmith.plans.churn_model import KEY, LABEL, PROBABILITY, SPEC, most_at_risk, train_classifier
from tabsmith.plans.churn_profile import with_model_columns
from tabsmith.plans.exports import (
    ARCHIVES,
    CURRENT_COLUMNS,
    MERGE_ORDER,
    classified_lines,
    current_candidates,
    merge_current,
    set_rejects_aside,
)
from tabsmith.workspace import Workspace

MONTH = "export_month"
REFRESHED_MODEL = "churn_classifier_exports"
REFRESHED_SPLIT, REFRESHED_RISKS = "subscribers_current_split", "subscribers_current_at_risk"
METRICS = ["roc_auc", "accuracy", "precision", "recall", "f1_score"]


def monthly_rows(candidates: DataFrame) -> DataFrame:
    """One row per subscriber and export month: the last one delivered for that month."""
    return latest_per_key(candidates, [KEY, MONTH], [c for c in MERGE_ORDER if c != MONTH])


def contract_spells(monthly: DataFrame) -> DataFrame:
    """Each subscriber's runs of export months with the same contract, numbered in time order.

    A month without an export does not end a run.  A subscriber has one row a
    month here, so the window holds as many rows as there are months.
    """
    by_month = Window.partitionBy(KEY).orderBy(MONTH)
    starts = (F.row_number().over(by_month) == 1) | ~F.col("Contract").eqNullSafe(F.lag("Contract").over(by_month))
    marked = monthly.select(KEY, MONTH, "Contract", starts.alias("starts"), F.max(MONTH).over(Window.partitionBy(KEY)).alias("latest"))
    return (
        marked.withColumn("spell", F.count_if("starts").over(by_month).cast("int"))
        .groupBy(KEY, "spell", "Contract", "latest")
        .agg(F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month"), F.count(F.lit(1)).alias("exports"))
        .select(KEY, "spell", "Contract", "first_month", "last_month", "exports", (F.col("last_month") == F.col("latest")).alias("is_current"))
    )


def contract_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which contract each subscriber had from which export month to which."""
    lines = classified_lines(Workspace(spark, source_dir).read_source(ARCHIVES))
    narrow = current_candidates(lines).select(KEY, *MERGE_ORDER, "Contract")
    return contract_spells(monthly_rows(narrow))


def monthly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every export month but the first: a churn model trained on all earlier months, tested on this one.

    Metrics are NULL when the earlier months lack leavers or stayers.
    """
    ws = Workspace(spark, source_dir)
    candidates = current_candidates(classified_lines(ws.read_source(ARCHIVES)))
    rows = ws.checkpoint(with_model_columns(monthly_rows(candidates)))
    months = rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("churned")).orderBy(MONTH).collect()
    out, seen, churned = [], 0, 0
    for month in months:
        if seen:
            metrics = [None] * len(METRICS)
            if 0 < churned < seen:
                model, card = fit_logistic(rows.filter(F.col(MONTH) < month[MONTH]), LABEL, SPEC, "backtest")
                tested = score(model, card, rows.filter(F.col(MONTH) == month[MONTH]), "_s", probability=True)
                metrics = classification_metrics(tested, LABEL, "_s").select(*METRICS).first()
            out.append((month[MONTH], seen, month["rows"], *metrics))
        seen, churned = seen + month["rows"], churned + month["churned"]
    schema = f"{MONTH} string, train_rows bigint, eval_rows bigint, " + ", ".join(f"{m} double" for m in METRICS)
    return spark.createDataFrame(out, schema).orderBy(MONTH)


def refresh_from_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the churn model from all delivered exports and report on the run in one row.

    Rejected lines and unreadable archives are set aside, current subscribers
    are stored with label and split flag, the model is stored as
    ``churn_classifier_exports`` beside the one in use, and the hold-out
    subscribers most at risk are listed in a table.  Without both leavers and
    stayers to train on, no model or list is stored and the metrics are NULL.
    """
    ws = Workspace(spark, source_dir)
    archives = ws.read_source(ARCHIVES)
    lines = ws.checkpoint(classified_lines(archives))
    good, bad, unreadable = set_rejects_aside(ws, lines)
    current = merge_current(current_candidates(lines)).select(*CURRENT_COLUMNS)
    current = ws.save_table(with_model_columns(current), REFRESHED_SPLIT)
    sizes = {r["is_train"]: r for r in current.groupBy("is_train").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("churned")).collect()}
    n_train, n_churned = (sizes[True]["n"], sizes[True]["churned"]) if True in sizes else (0, 0)
    metrics = [None] * len(METRICS)
    if 0 < n_churned < n_train:
        model, card = train_classifier(ws, current, REFRESHED_MODEL)
        scored = score(model, card, current.filter(~F.col("is_train")), PROBABILITY, probability=True)
        ws.save_table(most_at_risk(scored), REFRESHED_RISKS)
        metrics = classification_metrics(scored, LABEL, PROBABILITY).select(*METRICS).first()
    n_holdout = sizes[False]["n"] if False in sizes else 0
    row = (archives.count(), unreadable, good, bad, n_train + n_holdout, n_train, n_holdout, *metrics)
    counts = ["archives", "unreadable_archives", "good_rows", "bad_rows", "subscribers", "train_rows", "holdout_rows"]
    schema = ", ".join([*(f"{c} bigint" for c in counts), *(f"{m} double" for m in METRICS)])
    return spark.createDataFrame([row], schema)
