"""Sessionize events by key, without sorting all events of a key in one task.

Events in a time bucket as wide as the inactivity gap always share a session. They are therefore
pre-aggregated to one row per bucket, and only those rows, a few dozen per key per day, are sorted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.times import shift_timestamp, time_bucket_index


def with_session_start(
    events: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start``. Inactivity longer than ``gap`` starts a new session."""
    bucketed = events.withColumn("_slot", time_bucket_index(time_column, gap))
    bucket_bounds = bucketed.groupBy(key, "_slot").agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("last")
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("first") <= shift_timestamp(
        F.lag("last").over(key_window), gap
    )
    session_starts = bucket_bounds.withColumn(
        "opens", F.when(is_same_session, None).otherwise(F.col("first"))
    ).select(key, "_slot", F.max("opens").over(key_window).alias("session_start"))
    return bucketed.join(session_starts, [key, "_slot"]).drop("_slot")
