"""Running totals per key over time, without shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.times import HOUR, time_bucket_index


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    bucket_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``<column>_total`` for each value column: its sum per key up to and including the row's time.

    Rows are sorted within time buckets, each seeded with one row holding the total of earlier buckets.
    Null values count as 0. ``time_column`` must not be null.
    """
    bucketed = df.withColumn("_slice", time_bucket_index(time_column, bucket_width))
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        bucketed.groupBy(*keys, "_slice")
        .agg(*(F.sum(column).alias(column) for column in value_columns))
        .withColumns(
            {column: F.sum(column).over(prior_buckets) for column in value_columns}
        )
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first(time_column)
    )
    return (
        bucketed.unionByName(prior_totals, allowMissingColumns=True)
        .withColumns(
            {
                f"{column}_total": F.zeroifnull(F.sum(column).over(running_window))
                for column in value_columns
            }
        )
        .where(F.col(time_column).isNotNull())
        .drop("_slice")
    )
