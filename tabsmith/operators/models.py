"""Model training, storage and scoring.

A stored model is a folder holding the fitted MLlib ``PipelineModel`` (the
encoding stages and the estimator) and a model card: the feature spec, the
name of each vector slot, the training mean of each slot and, for linear
models, the weights.  The card is what explanations and scenario scoring
read, so they never revisit training data.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators.features import FEATURES, FeatureSpec, encoding_stages, slot_names
from tabsmith.workspace import Workspace

PREDICTION = "_prediction"
PROBABILITY = "_probability"


@dataclass
class ModelCard:
    """What a stored model needs besides its fitted stages."""

    name: str
    kind: str
    label: str
    numeric: list[str]
    categorical: list[str]
    slots: list[list] = field(default_factory=list)
    slot_means: list[float] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    intercept: float = 0.0
    train_rows: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec(list(self.numeric), list(self.categorical))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> ModelCard:
        return cls(**json.loads(text))


def _slot_means(model: PipelineModel, train: DataFrame) -> tuple[list[float], int]:
    """Mean of every feature slot over the training rows, and their count, in one aggregate."""
    stats = model.transform(train).select(Summarizer.metrics("mean", "count").summary(F.col(FEATURES)).alias("s"))
    row = stats.first()["s"]
    return [float(v) for v in row["mean"]], int(row["count"])


def class_weight_column(train: DataFrame, label: str) -> tuple[object, dict]:
    """Balancing weight n / (classes x n_class) as a column, from training class counts.

    The class counts (one row per class) are the only thing collected; the
    weight is then a literal CASE expression, so no join is needed.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * m) for c, m in counts.items()}
    expr = None
    for c, w in weights.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr, {"counts": {str(c): int(m) for c, m in counts.items()}, "weights": {str(c): w for c, w in weights.items()}}


def fit_linear(train: DataFrame, label: str, spec: FeatureSpec, name: str, reg_param: float = 1e-6) -> tuple[PipelineModel, ModelCard]:
    """Least squares (normal equations, one distributed pass) with a tiny ridge term.

    The ridge term keeps weights determined when features are collinear, as
    row totals are with their parts.
    """
    rows = train.filter(F.col(label).isNotNull())
    est = LinearRegression(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, solver="normal",
        regParam=reg_param, elasticNetParam=0.0, standardization=True,
    )
    model = Pipeline(stages=[*encoding_stages(spec, rows), est]).fit(rows)
    lin = model.stages[-1]
    means, n = _slot_means(model, rows)
    card = ModelCard(
        name=name, kind="linear", label=label, numeric=spec.numeric, categorical=spec.categorical,
        slots=[list(s) for s in slot_names(model, spec)], slot_means=means,
        weights=[float(w) for w in lin.coefficients], intercept=float(lin.intercept), train_rows=n,
    )
    return model, card


def fit_logistic(
    train: DataFrame,
    label: str,
    spec: FeatureSpec,
    name: str,
    balance: bool = True,
    reg_param: float = 0.0,
    max_iter: int = 100,
) -> tuple[PipelineModel, ModelCard]:
    """Binary logistic regression, optionally weighting classes to balance them."""
    rows = train.filter(F.col(label).isNotNull())
    extra: dict = {}
    est = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, probabilityCol=PROBABILITY,
        rawPredictionCol="_raw", family="binomial", regParam=reg_param, maxIter=max_iter, standardization=True,
    )
    if balance:
        weight, extra = class_weight_column(rows, label)
        rows = rows.withColumn("_weight", weight)
        est = est.setWeightCol("_weight")
    model = Pipeline(stages=[*encoding_stages(spec, rows), est]).fit(rows)
    lr = model.stages[-1]
    means, n = _slot_means(model, rows)
    card = ModelCard(
        name=name, kind="logistic", label=label, numeric=spec.numeric, categorical=spec.categorical,
        slots=[list(s) for s in slot_names(model, spec)], slot_means=means,
        weights=[float(w) for w in lr.coefficients], intercept=float(lr.intercept), train_rows=n, extra=extra,
    )
    return model, card


# ----------------------------------------------------------------- storage
def save_model(ws: Workspace, model: PipelineModel, card: ModelCard) -> str:
    """Store a new version under the card's name; the card comes last, so readers never see half a model."""
    path = ws.new_model_path(card.name)
    model.save(f"{path}/pipeline")
    ws.spark.createDataFrame([(card.to_json(),)], "card string").coalesce(1).write.text(f"{path}/card")
    ws.remove_outdated_models(card.name)
    return path


def load_model(ws: Workspace, name: str) -> tuple[PipelineModel, ModelCard]:
    """The latest stored model of a name and its card (raises when absent)."""
    path = ws.latest_model_path(name)
    if path is None:
        raise LookupError(f"model {name} has not been stored in {ws.database}")
    card = ModelCard.from_json(ws.spark.read.text(f"{path}/card").first()[0])
    return PipelineModel.load(f"{path}/pipeline"), card


def load_or_train(ws: Workspace, name: str, train) -> tuple[PipelineModel, ModelCard]:
    """Load model ``name``; when none is stored, call ``train`` first.

    ``train(ws)`` must fit the model and store it under ``name``. A stored model
    that can't be read raises; it is never replaced for that.
    """
    if not has_model(ws, name):
        train(ws)
    return load_model(ws, name)


def has_model(ws: Workspace, name: str) -> bool:
    return ws.latest_model_path(name) is not None


# ----------------------------------------------------------------- scoring
def score(model: PipelineModel, card: ModelCard, df: DataFrame, out: str, probability: bool = False) -> DataFrame:
    """``df`` with every input column passed through plus the model output ``out``.

    For a classifier, ``out`` is the probability of class 1; for a regressor,
    the prediction.
    """
    scored = model.transform(df)
    value = vector_to_array(F.col(PROBABILITY))[1] if probability else F.col(PREDICTION)
    return scored.select(*[F.col(c) for c in df.columns], value.alias(out))


def decision(probability: str, threshold: float = 0.5):
    """1 when the probability is at least ``threshold``, else 0 (bigint)."""
    return F.when(F.col(probability) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
