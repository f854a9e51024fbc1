"""Reach curves that predict a campaign's household reach from its exposure count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_reach_curves(campaigns: DataFrame) -> DataFrame:
    """Fit ``households = factor * exposures ** exponent`` per product by log-log least squares.

    The coefficients are null if all of a product's campaigns have the same exposure count.
    """
    log_exposures = F.log("exposures")
    log_reach = F.log("households")
    has_variance = F.min("exposures") < F.max("exposures")
    return (
        campaigns.groupBy("product")
        .agg(
            F.count("*").alias("points"),
            F.when(
                has_variance, F.exp(F.regr_intercept(log_reach, log_exposures))
            ).alias("factor"),
            F.when(has_variance, F.regr_slope(log_reach, log_exposures)).alias(
                "exponent"
            ),
        )
        .withColumn("reach_at_1000", F.col("factor") * F.pow(F.lit(1000), "exponent"))
    )
