"""Audience segments by the time of day at which subscribers see linear ads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.members import is_known_key
from airtally.functions.times import quarter_of_day
from airtally.sources.workspace import cached, materialize, run_concurrently

SHARE_COLUMNS = ("share_00", "share_06", "share_12", "share_18")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def assign_viewing_segments(
    tuning_events: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Compute each subscriber's ad share per quarter of the UTC day and assign a k-means segment."""
    quarter = quarter_of_day("ad_evnt_start_ts")
    profiles = materialize(
        tuning_events.where(is_known_key("sbsc_guid_key"))
        .select("sbsc_guid_key", "ad_evnt_start_ts")
        .dropna()
        .distinct()
        .groupBy("sbsc_guid_key")
        .agg(
            *(
                (F.count_if(quarter == index) / F.count("*")).alias(name)
                for index, name in enumerate(SHARE_COLUMNS)
            )
        )
    )
    return profiles.withColumn(
        "segment", _nearest_centroid(_fit_centroids(profiles, num_segments))
    )


def _fit_centroids(profiles: DataFrame, num_segments: int) -> list[Sequence[float]]:
    """Fit centroids on distinct profiles weighted by count, as light viewers often share a profile."""
    with cached(profiles.groupBy(*SHARE_COLUMNS).count()) as profile_counts:
        sample_profiles = profile_counts.select(*SHARE_COLUMNS).take(num_segments + 1)
        if len(sample_profiles) <= num_segments:
            return sorted(sample_profiles)
        training_df = profile_counts.select(
            array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "count"
        )
        estimators = (
            KMeans(k=num_segments, weightCol="count", seed=seed, tol=5e-3)
            for seed in _SEEDS
        )
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(kmeans.fit, training_df) for kmeans in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[Sequence[float]]) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centroid)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
