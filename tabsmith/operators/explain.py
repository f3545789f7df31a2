"""Explanations of linear and logistic models.

For a linear predictor f(x) = b + sum_k w_k x_k, the Shapley value of slot k
with independent features is w_k (x_k - mean_k) (Lundberg and Lee, 2017).
Summing over the slots of one source column (one slot for a number, one per
category for text) gives that column's contribution, and

    f(x) = baseline + sum of contributions,  baseline = b + sum_k w_k mean_k.

For the logistic model the same holds on the log-odds scale.  Everything is
a column expression over the encoded feature array, so explaining is one
projection and, for the global ranking, one aggregate.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.operators.features import FEATURES
from tabsmith.operators.models import ModelCard


def _slots_by_source(card: ModelCard) -> OrderedDict:
    groups: OrderedDict = OrderedDict((s, []) for s in card.spec.sources)
    for k, (src, _cat) in enumerate(card.slots):
        groups[src].append(k)
    return groups


def baseline(card: ModelCard) -> float:
    """Model output at all training means."""
    return card.intercept + sum(w * m for w, m in zip(card.weights, card.slot_means))


def contribution_columns(card: ModelCard, features: str = FEATURES) -> OrderedDict:
    """Source column -> its contribution, from the encoded feature array."""
    x = F.col(features)
    out: OrderedDict = OrderedDict()
    for src, ks in _slots_by_source(card).items():
        expr: Column = F.lit(0.0)
        for k in ks:
            expr = expr + F.lit(card.weights[k]) * (x[k] - F.lit(card.slot_means[k]))
        out[src] = expr
    return out


def output_column(card: ModelCard, features: str = FEATURES) -> Column:
    """The linear predictor b + w.x (a prediction, or log-odds for a classifier)."""
    x = F.col(features)
    expr: Column = F.lit(card.intercept)
    for k, w in enumerate(card.weights):
        expr = expr + F.lit(w) * x[k]
    return expr


def global_attribution(encoded_rows: DataFrame, card: ModelCard, features: str = FEATURES) -> DataFrame:
    """Per source column: mean absolute contribution over the rows, and its rank (1 = largest).

    Ties rank by feature name.  One aggregate over the rows; the ranking runs
    on one row per feature.
    """
    contribs = contribution_columns(card, features)
    means = encoded_rows.agg(*[F.avg(F.abs(c)).alias(f"a{i}") for i, c in enumerate(contribs.values())])
    per_feature = F.array(
        *[F.struct(F.lit(src).alias("feature"), F.coalesce(F.col(f"a{i}"), F.lit(0.0)).alias("attribution")) for i, src in enumerate(contribs)]
    )
    rows = means.select(F.explode(per_feature).alias("x")).select("x.feature", "x.attribution")
    order = Window.orderBy(F.col("attribution").desc(), F.col("feature").asc())
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


def local_explanations(
    encoded_rows: DataFrame,
    card: ModelCard,
    id_col: str,
    output_name: str,
    with_value: bool = False,
    features: str = FEATURES,
) -> DataFrame:
    """One row per input row and source column: id, feature, [value,] contribution, baseline, output.

    ``value`` (numeric features only) is the encoded value, i.e. the training
    mean where the input was NULL.
    """
    contribs = contribution_columns(card, features)
    groups = _slots_by_source(card)
    x = F.col(features)
    items = []
    for src, c in contribs.items():
        fields = [F.lit(src).alias("feature")]
        if with_value:
            ks = groups[src]
            fields.append((x[ks[0]] if len(ks) == 1 else F.lit(None).cast("double")).alias("value"))
        fields.append(c.alias("contribution"))
        items.append(F.struct(*fields))
    cols = ["x.feature", *(["x.value"] if with_value else []), "x.contribution"]
    return encoded_rows.select(
        F.col(id_col), F.explode(F.array(*items)).alias("x"), output_column(card, features).alias("_out")
    ).select(id_col, *cols, F.lit(baseline(card)).alias("baseline"), F.col("_out").alias(output_name))
