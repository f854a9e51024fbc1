"""Reports on the sequence of ad exposures per client and household.

A bulk account can heavily skew one household, so exposures are sorted within time buckets and
only the per-bucket aggregates are combined per household.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.as_of import with_latest_as_of
from airtally.algorithms.running_totals import with_running_totals
from airtally.functions.times import DAY, HOUR, shift_timestamp, time_bucket_index
from airtally.operators.history import VIEW_TIME, get_timestamped_exposures
from airtally.operators.products import LINEAR, STREAMING_TV

_CLIENT_HOUSEHOLD_KEY = ("client_id", "bgid")


def build_exposure_paths(extract: DataFrame) -> DataFrame:
    """Each household's whole path with a client, like ``LINEAR>STREAMING_TV>LINEAR``."""
    hour_window = Window.partitionBy(
        *_CLIENT_HOUSEHOLD_KEY, time_bucket_index(VIEW_TIME, HOUR)
    ).orderBy(VIEW_TIME, "product")
    is_run_start = ~F.col("product").eqNullSafe(F.lag("product").over(hour_window))
    household_runs = (
        get_timestamped_exposures(extract)
        .withColumn("run", F.when(is_run_start, F.struct(VIEW_TIME, "product")))
        .groupBy(*_CLIENT_HOUSEHOLD_KEY)
        .agg(
            F.sort_array(F.collect_list("run"))["product"].alias("runs"),
            F.count("*").alias("exposures"),
            F.min(VIEW_TIME).alias("first_ts"),
            F.max(VIEW_TIME).alias("last_ts"),
        )
    )
    # A run spanning several hourly buckets appears once per bucket, so drop consecutive duplicates.
    merged_runs = F.filter(
        "runs", lambda product, index: ~product.eqNullSafe(F.get("runs", index - 1))
    )
    return household_runs.withColumn("runs", merged_runs).select(
        *_CLIENT_HOUSEHOLD_KEY,
        F.array_join("runs", ">").alias("path"),
        "exposures",
        (F.size("runs") - 1).cast("bigint").alias("switches"),
        "first_ts",
        "last_ts",
    )


def find_prior_linear_exposures(
    extract: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """As-of join each streaming-TV exposure to the latest linear one for the same client and household."""
    events = get_timestamped_exposures(
        extract.where(F.col("product").isin(LINEAR, STREAMING_TV))
    ).withColumn(
        "linear", F.when(F.col("product") == LINEAR, F.struct(VIEW_TIME, "spot_id"))
    )
    linear_time = F.col("latest")[VIEW_TIME]
    gap = F.timestamp_micros(F.unix_micros(VIEW_TIME) - F.unix_micros(linear_time))
    return (
        with_latest_as_of(events, _CLIENT_HOUSEHOLD_KEY, VIEW_TIME, "linear", lookback)
        .where(F.col("product") == STREAMING_TV)
        .select(
            "client_id",
            "campaign",
            "bgid",
            "spot_id",
            VIEW_TIME,
            linear_time.alias("linear_ts"),
            F.col("latest.spot_id").alias("linear_spot_id"),
            F.unix_seconds(gap).alias("gap_seconds"),
        )
    )


def find_frequency_cap_breaches(
    extract: DataFrame, cap: int = 3, period: timedelta = DAY
) -> DataFrame:
    """Find households with more than ``cap`` exposures to a client within any rolling ``period``.

    Each exposure adds +1 at its timestamp and -1 one period later. A running total of these deltas
    gives the count at every timestamp without re-aggregating a sliding window frame for each row.
    """
    exposure_counts = (
        get_timestamped_exposures(extract)
        .groupBy(*_CLIENT_HOUSEHOLD_KEY, VIEW_TIME)
        .count()
    )
    delta_pair = F.stack(
        F.lit(2),
        VIEW_TIME,
        "count",
        shift_timestamp(VIEW_TIME, period),
        -F.col("count"),
    )
    deltas = exposure_counts.select(
        *_CLIENT_HOUSEHOLD_KEY, delta_pair.alias("time", "entering")
    )
    return (
        with_running_totals(deltas, _CLIENT_HOUSEHOLD_KEY, "time", ["entering"])
        .withColumnRenamed("entering_total", "in_period")
        .where((F.col("entering") > 0) & (F.col("in_period") > cap))
        .groupBy(*_CLIENT_HOUSEHOLD_KEY)
        .agg(
            F.max("in_period").alias("peak"),
            F.sum("entering").alias("over_cap"),
            F.min("time").alias("first_breach_ts"),
        )
    )
