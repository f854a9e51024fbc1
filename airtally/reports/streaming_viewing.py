"""Streaming-TV ad reports: completion funnel and delivery against campaign flight dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.as_of import with_latest_as_of
from airtally.operators.campaigns import filter_booked_campaigns
from airtally.operators.ott import (
    IMPRESSION_BEACON,
    is_countable,
    filter_valid_impressions,
)

# Maps each flag column on a play to the post-impression beacon that sets it.
FOLLOW_UP_BEACONS = {
    "reached_midpoint": "midPoint",
    "completed": "complete",
    "clicked": "click",
}
FOLLOW_UP_WINDOW = timedelta(seconds=300)

PLAYBACK_KEY = ("sbsc_guid_key", "cmpgn_key", "crtv_key")
_EVENT_TIME = "evnt_utc_ts"


def plays(beacons: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per play, with a flag for each follow-up beacon attributed to it.

    Beacons have no play id, so each is attributed to the latest impression with the same subscriber,
    campaign and creative within a five-minute lookback. ``extra_columns`` lists additional columns to
    take from the play's impression rows; if their values conflict, the maximum is kept.
    """
    event_name = F.col("evnt_nm")
    is_impression = event_name == IMPRESSION_BEACON
    events_by_timestamp = (
        beacons.where(
            is_countable()
            & event_name.isin(IMPRESSION_BEACON, *FOLLOW_UP_BEACONS.values())
        )
        .dropna(subset=[*PLAYBACK_KEY, _EVENT_TIME])
        .groupBy(*PLAYBACK_KEY, _EVENT_TIME)
        .agg(
            F.when(F.bool_or(is_impression), F.struct(_EVENT_TIME)).alias("play"),
            *(
                F.bool_or(event_name == beacon).alias(flag)
                for flag, beacon in FOLLOW_UP_BEACONS.items()
            ),
            *(
                F.max(F.when(is_impression, F.col(column))).alias(column)
                for column in extra_columns
            ),
        )
    )
    return (
        with_latest_as_of(
            events_by_timestamp, PLAYBACK_KEY, _EVENT_TIME, "play", FOLLOW_UP_WINDOW
        )
        .where(F.col("latest").isNotNull())
        .groupBy(*PLAYBACK_KEY, F.col("latest")[_EVENT_TIME].alias(_EVENT_TIME))
        .agg(
            *(
                F.max(column).alias(column)
                for column in (*FOLLOW_UP_BEACONS, *extra_columns)
            )
        )
    )


def compute_completion_funnel(beacons: DataFrame) -> DataFrame:
    """Count plays, midpoints, completions and clicks per campaign."""
    return (
        plays(beacons)
        .groupBy("cmpgn_key")
        .agg(
            F.count("*").alias("plays"),
            F.count_if("reached_midpoint").alias("midpoints"),
            F.count_if("completed").alias("completes"),
            F.count_if("clicked").alias("clicked"),
        )
        .withColumn("completion_rate", F.col("completes") / F.col("plays"))
    )


def build_flight_delivery_report(campaigns: DataFrame, beacons: DataFrame) -> DataFrame:
    """Report each booked campaign's impressions before, during and after its flight, and its longest delivery gap."""
    event_date = F.col("evnt_utc_dt")
    daily_impressions = (
        filter_valid_impressions(beacons)
        .dropna(subset=["ad_evnt_key", "evnt_utc_dt"])
        .groupBy("cmpgn_key", "evnt_utc_dt")
        .agg(F.count_distinct("ad_evnt_key").alias("impressions"))
        .withColumn(
            "previous",
            F.lag(event_date).over(Window.partitionBy("cmpgn_key").orderBy(event_date)),
        )
    )
    phase_conditions = {
        "before_flight": event_date < F.col("strt_dt"),
        "in_flight": event_date.between(F.col("strt_dt"), F.col("end_dt")),
        "after_flight": event_date > F.col("end_dt"),
    }
    both_in_flight = phase_conditions["in_flight"] & (
        F.col("previous") >= F.col("strt_dt")
    )
    gap_days = F.when(
        both_in_flight, F.date_diff(event_date, "previous") - 1
    ).otherwise(0)
    return (
        filter_booked_campaigns(campaigns)
        .join(daily_impressions, "cmpgn_key", "left")
        .groupBy("cmpgn_key")
        .agg(
            *(
                F.sum(F.when(in_phase, F.col("impressions")).otherwise(0)).alias(phase)
                for phase, in_phase in phase_conditions.items()
            ),
            F.count_if(phase_conditions["in_flight"]).alias("active_days"),
            F.max(gap_days).alias("longest_pause"),
        )
    )
