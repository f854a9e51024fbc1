"""Logistic regression on DataFrame columns, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The L2 penalty applies to unscaled features, so a low-variance feature cannot get a large weight.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose log odds are ``intercept`` plus the weighted sum of the feature columns."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str], weight: str
) -> LogisticModel:
    """Fit a model for the boolean ``label_col``. Return an intercept-only model if either class is missing."""
    training_df = examples.select(
        F.col(label_col).cast("double").alias("label"),
        F.col(weight).cast("double").alias("weight"),
        array_to_vector(
            F.array(*(F.col(name).cast("double") for name in feature_cols))
        ).alias("features"),
    )
    weight_by_label = dict(training_df.groupBy("label").sum("weight").collect())
    positive_weight = weight_by_label.get(1.0, 0)
    negative_weight = weight_by_label.get(0.0, 0)
    if not positive_weight or not negative_weight:
        return LogisticModel(
            math.log((positive_weight + 1) / (negative_weight + 1)), {}
        )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        standardization=False,
        tol=1e-4,
        maxIter=50,
    ).fit(training_df)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )
