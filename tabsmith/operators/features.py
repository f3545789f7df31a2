"""Automatic feature encoding as MLlib pipeline stages.

Every non-label column becomes a feature.  Numbers are cast to double (the
mean imputer would otherwise truncate an integer mean) and NULLs take the
training mean.  Text is a category: NULL is a category of its own, and a
category unseen in training encodes as all zeros, so it contributes nothing.
Of a column with very many values the most frequent ones are categories and the
rest share a fixed number of hashed ones, so free text stays on the executors.
All stages are fitted on training rows only and saved with the model, so
scoring new data needs nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Category label standing for a NULL text value.
NULL_CATEGORY = "\u2400"
FEATURES = "features"
#: Values of a text column that are categories of their own, characters that such a value may have, and hashed categories for others.
MOST_CATEGORIES, MOST_CHARS, HASHED = 1000, 200, 64


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class FeatureSpec:
    """Which columns feed a model, and how."""

    numeric: list[str]
    categorical: list[str] = field(default_factory=list)

    @property
    def sources(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @classmethod
    def infer(cls, df: DataFrame, exclude: Sequence[str]) -> FeatureSpec:
        """Every column not excluded: text is categorical, the rest numeric."""
        numeric, categorical = [], []
        for f in df.schema.fields:
            if f.name in exclude:
                continue
            (categorical if f.dataType.simpleString() == "string" else numeric).append(f.name)
        return cls(numeric, categorical)


def _text(value: str) -> str:
    """A SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def category_columns(train: DataFrame, columns: Sequence[str]) -> list[str]:
    """For each text column a SQL expression of its category.

    Columns with up to ``MOST_CATEGORIES`` values, none of them long, keep all.
    Of others those found most often stay, ties going to the first in order.
    """
    texts = [F.coalesce(F.col(_q(c)).cast("string"), F.lit(NULL_CATEGORY)) for c in columns]
    plain = [f"COALESCE(CAST({_q(c)} AS STRING), '{NULL_CATEGORY}')" for c in columns]
    if not columns:
        return plain
    measured = train.agg(*[m for t in texts for m in (F.approx_count_distinct(t), F.max(F.length(t)))]).first()
    for i, (values, longest) in enumerate(zip(measured[::2], measured[1::2])):
        # The sketched number may be off by a tenth.
        if values <= 0.8 * MOST_CATEGORIES and (longest or 0) <= MOST_CHARS:
            continue
        counts = train.groupBy(texts[i].alias("value")).count().where(F.length("value") <= MOST_CHARS)
        known = [r["value"] for r in counts.orderBy(F.desc("count"), "value").limit(MOST_CATEGORIES + 1).collect()]
        if len(known) > MOST_CATEGORIES or longest > MOST_CHARS:
            kept = ", ".join(map(_text, known[:MOST_CATEGORIES])) or "NULL"
            plain[i] = f"CASE WHEN {plain[i]} IN ({kept}) THEN {plain[i]} ELSE CONCAT('{NULL_CATEGORY}', PMOD(XXHASH64({plain[i]}), {HASHED})) END"
    return plain


def encoding_stages(spec: FeatureSpec, train: DataFrame, out: str = FEATURES) -> list:
    """Unfitted stages turning the spec's columns into one vector column ``out``."""
    num_in = [f"__num_{c}" for c in spec.numeric]
    num_out = [f"__imp_{c}" for c in spec.numeric]
    cat_in = [f"__cat_{c}" for c in spec.categorical]
    cat_idx = [f"__idx_{c}" for c in spec.categorical]
    cat_vec = [f"__ohe_{c}" for c in spec.categorical]
    selects = [f"CAST({_q(c)} AS DOUBLE) AS {_q(n)}" for c, n in zip(spec.numeric, num_in)]
    selects += [f"{category} AS {_q(n)}" for category, n in zip(category_columns(train, spec.categorical), cat_in)]
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(selects)} FROM __THIS__")]
    if spec.numeric:
        stages.append(Imputer(inputCols=num_in, outputCols=num_out, strategy="mean"))
    if spec.categorical:
        stages.append(
            StringIndexer(
                inputCols=cat_in, outputCols=cat_idx, handleInvalid="keep", stringOrderType="alphabetAsc"
            )
        )
        stages.append(OneHotEncoder(inputCols=cat_idx, outputCols=cat_vec, dropLast=True))
    stages.append(VectorAssembler(inputCols=[*num_out, *cat_vec], outputCol=out, handleInvalid="error"))
    return stages


def slot_names(model: PipelineModel, spec: FeatureSpec) -> list[tuple[str, str | None]]:
    """(source column, category or None) of each slot of the feature vector, in order."""
    slots: list[tuple[str, str | None]] = [(c, None) for c in spec.numeric]
    if spec.categorical:
        indexer = next(s for s in model.stages if type(s).__name__ == "StringIndexerModel")
        for c, labels in zip(spec.categorical, indexer.labelsArray):
            slots += [(c, lab) for lab in labels]
    return slots


def fit_encoder(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit only the encoding stages on training rows."""
    return Pipeline(stages=encoding_stages(spec, train)).fit(train)


def encoded(df: DataFrame, model: PipelineModel, spec: FeatureSpec, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the feature vector as ``array<double>``."""
    out = model.transform(df)
    return out.select(*keep, vector_to_array(F.col(FEATURES)).alias(FEATURES))
