"""Predict a binary label from high-cardinality keys, such as subscribers and creatives.

Each key is target-encoded on the training data, with rare values smoothed towards the overall
rate. A logistic regression is then fitted on the encoded features. The encoding tables stay on
the cluster; the fitted model has one coefficient per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.models.logistic import fit_logistic
from airtally.sources.workspace import cached, materialize

# Smoothing strength: the example count at which a value's rate and the overall rate weigh equally.
_PRIOR_EXAMPLES = 20


def predict_from_rates(
    examples: DataFrame, label: str, keys: Sequence[str]
) -> DataFrame:
    """Fit ``label`` on the rows marked ``training`` and return the other rows with ``probability``.

    Keys must be integer columns. Null is treated as its own category, and unseen values fall back
    to the overall rate. All training rows are used; identical ones are fitted as one weighted row.
    """
    examples = materialize(examples)
    training_df = examples.where("training")
    positive_count, total_count = training_df.agg(
        F.count_if(label), F.count("*")
    ).first()
    effect = _effect(label, overall=(positive_count + 1) / (total_count + 2))
    target_stats = materialize(
        training_df.unpivot(label, list(keys), "key", "value")
        .groupBy("key", "value")
        .agg(F.count_if(label).alias("hits"), F.count("*").alias("trials"))
    )

    def target_encode(df: DataFrame) -> DataFrame:
        for key in keys:
            df = df.join(
                target_stats.where(F.col("key") == key),
                F.col(key).eqNullSafe(F.col("value")),
                "left",
            )
            df = df.withColumn(f"{key}_effect", effect).drop(*target_stats.columns)
        return df

    features = [f"{key}_effect" for key in keys]
    with cached(
        target_encode(training_df).groupBy(label, *features).count()
    ) as weighted_examples:
        model = fit_logistic(weighted_examples, label, features, weight="count")
    return target_encode(examples.where("NOT training")).withColumn(
        "probability", model.probability()
    )


def _effect(label: str, overall: float) -> Column:
    """Return the smoothed log odds from ``hits`` and ``trials``, minus the overall log odds."""
    # Leave-one-out encoding avoids target leakage, which would make rare values look like perfect predictors.
    positives = F.zeroifnull("hits") - (F.col("training") & F.col(label)).cast("int")
    negatives = F.zeroifnull("trials") - F.col("training").cast("int") - positives
    odds = (positives + _PRIOR_EXAMPLES * overall) / (
        negatives + _PRIOR_EXAMPLES * (1 - overall)
    )
    return F.log(odds) - math.log(overall / (1 - overall))
