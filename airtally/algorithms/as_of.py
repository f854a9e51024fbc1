"""As-of join: match each row to the latest marker for its key at or before its timestamp.

Rows and markers are sorted together within time buckets rather than across a whole key, so a hot
key is distributed over as many tasks as it has buckets. Each bucket is first seeded with the
markers it may need from earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.times import HOUR, shift_timestamp, time_bucket_index


def with_latest_as_of(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    marker_column: str,
    tolerance: timedelta,
    bucket_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``latest``: the key's most recent marker at or before the row's time, within ``tolerance``.

    ``marker_column`` is a struct whose first field is ``time_column`` and whose other fields break
    ties; it is null on non-marker rows. ``time_column`` must not be null.
    """
    bucketed = events.withColumns(
        {"_slice": time_bucket_index(time_column, bucket_width), "_own": F.lit(True)}
    )
    if tolerance <= bucket_width:
        seeded = _with_bucket_overlap(
            bucketed, time_column, marker_column, tolerance, bucket_width
        )
    else:
        seeded = bucketed.unionByName(
            _get_prior_bucket_max(bucketed, keys, time_column, marker_column),
            allowMissingColumns=True,
        )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(time_column)
    within_tolerance = F.col("latest")[time_column] >= shift_timestamp(
        time_column, -tolerance
    )
    return (
        seeded.withColumn("latest", F.max(marker_column).over(running_window))
        .where("_own")
        .select(
            *events.columns, F.when(within_tolerance, F.col("latest")).alias("latest")
        )
    )


def _with_bucket_overlap(
    bucketed: DataFrame,
    time_column: str,
    marker_column: str,
    tolerance: timedelta,
    bucket_width: timedelta,
) -> DataFrame:
    """Copy markers near the end of each bucket into the next one. Used for short tolerances."""
    source_bucket = F.col("_slice")
    last_bucket = F.when(
        F.col(marker_column).isNotNull(),
        time_bucket_index(shift_timestamp(time_column, tolerance), bucket_width),
    )
    replicated = bucketed.withColumn(
        "_target",
        F.explode(F.sequence(source_bucket, last_bucket.otherwise(source_bucket))),
    )
    return replicated.withColumns(
        {"_own": F.col("_target") == source_bucket, "_slice": F.col("_target")}
    )


def _get_prior_bucket_max(
    bucketed: DataFrame, keys: Sequence[str], time_column: str, marker_column: str
) -> DataFrame:
    """Return one row per bucket with the latest marker from earlier buckets. Used for long tolerances."""
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.max(marker_column).alias(marker_column))
        .withColumn(marker_column, F.max(marker_column).over(prior_buckets))
        .where(F.col(marker_column).isNotNull())
        .withColumns(
            {time_column: F.col(marker_column)[time_column], "_own": F.lit(False)}
        )
    )
