"""Audience and second-by-second viewing reports for linear spots.

Watched seconds are encoded as bitmasks, one per 60-second block. Merging overlapping intervals is
then a bitwise OR, which Spark partially aggregates before the shuffle, so a view's intervals are
never sorted or collected, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.labels import first_matching_label
from airtally.functions.members import is_known_key
from airtally.functions.shares import (
    MILLIONTHS_PER_SPOT,
    millionths_to_share,
    tuned_millionths,
)

MAX_SPOT_SECONDS = 300

_VIEW_KEY = ("ad_evnt_key", "sbsc_guid_key")
_SPOT_COLUMNS = ("spot_key", "spot_lgth")
_BLOCK_SECONDS = 60


def compute_airing_audience(airings: DataFrame, tuning_events: DataFrame) -> DataFrame:
    """Compute zones, subscribers and impressions for every airing present in either table.

    Each subscriber contributes the largest share among their tuning events, capped at one full spot.
    """
    subscriber_key = F.when(is_known_key("sbsc_guid_key"), F.col("sbsc_guid_key"))
    clamped_millionths = F.least(
        F.greatest(tuned_millionths(), F.lit(0)), F.lit(MILLIONTHS_PER_SPOT)
    )
    columns = ("ad_evnt_key", "logged", "member", "seen")
    tuning_rows = tuning_events.select(
        "ad_evnt_key", F.lit(False), subscriber_key, clamped_millionths
    ).toDF(*columns)
    airing_rows = airings.select("ad_evnt_key", F.lit(True), "syscode", F.lit(0)).toDF(
        *columns
    )
    is_logged = F.col("logged")
    has_member = F.col("member").isNotNull()
    status = first_matching_label(
        {"unlogged": ~F.bool_or(is_logged), "unwatched": F.bool_and(is_logged)},
        "measured",
    )
    return (
        tuning_rows.unionByName(airing_rows)
        .where(F.col("ad_evnt_key").isNotNull())
        .groupBy("ad_evnt_key", "logged", "member")
        .agg(F.max("seen").alias("seen"))
        .groupBy("ad_evnt_key")
        .agg(
            status.alias("status"),
            F.count_if(has_member & is_logged).alias("zones"),
            F.count_if(has_member & ~is_logged).alias("subscribers"),
            millionths_to_share(
                F.sum(F.when(has_member, F.col("seen")).otherwise(0))
            ).alias("impressions"),
        )
    )


def watched_seconds(tuning_events: DataFrame) -> DataFrame:
    """Compute the total duration and number of merged viewing intervals per airing and subscriber.

    Extending every input interval by one second adds exactly one second to each merged interval,
    so the difference in total duration is the number of merged intervals.
    """
    airing_start = F.unix_seconds("ad_evnt_start_ts")
    start, end = F.col("start"), F.col("end")
    first_block = F.floor(start / _BLOCK_SECONDS)
    last_block = F.floor(F.greatest(start, end) / _BLOCK_SECONDS)
    block_start = F.col("block") * _BLOCK_SECONDS
    extended_end = F.when(end > start, end + 1).otherwise(end)
    total_seconds = F.sum(F.bit_count("seconds"))
    return (
        _get_viewing_intervals(tuning_events.where(F.col("spot_lgth") > 0))
        .withColumns({"start": airing_start + start, "end": airing_start + end})
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy(*_VIEW_KEY, "block")
        .agg(
            F.bit_or(_interval_bitmask(start - block_start, end - block_start)).alias(
                "seconds"
            ),
            F.bit_or(
                _interval_bitmask(start - block_start, extended_end - block_start)
            ).alias("longer"),
            F.max("spot_lgth").alias("spot_lgth"),
        )
        .groupBy(*_VIEW_KEY)
        .agg(
            total_seconds.alias("watched_seconds"),
            (F.sum(F.bit_count("longer")) - total_seconds).alias("stretches"),
            (total_seconds / F.max("spot_lgth")).alias("watched_share"),
        )
    )


def compute_retention_by_second(tuning_events: DataFrame) -> DataFrame:
    """Compute the share of each spot's views that were tuned in at each second."""
    spot_window = Window.partitionBy(*_SPOT_COLUMNS).orderBy("spot_second")
    segment_end = F.coalesce(F.lead("spot_second").over(spot_window), "spot_lgth") - 1
    return (
        _compute_audience_deltas(tuning_events)
        .select(
            *_SPOT_COLUMNS,
            F.sequence("spot_second", segment_end).alias("spot_second"),
            F.sum("views").over(spot_window).alias("views"),
            F.sum("change").over(spot_window).alias("tuned"),
        )
        .withColumn("spot_second", F.explode("spot_second"))
        .withColumn("retention", F.col("tuned") / F.col("views"))
    )


def _compute_audience_deltas(tuning_events: DataFrame) -> DataFrame:
    """Compute each spot's net audience change at tune-in and tune-out seconds, with total ``views`` at second 0.

    Only these rows are shuffled: about two per view instead of one per second.
    """
    blocks = {
        f"from_{offset}": offset
        for offset in range(0, MAX_SPOT_SECONDS, _BLOCK_SECONDS)
    }
    is_valid_spot = F.col("spot_key").isNotNull() & F.col("spot_lgth").between(
        1, MAX_SPOT_SECONDS
    )
    start = F.col("start")
    end = F.col("end")
    spot_second = F.col("spot_second")

    def get_tuned_bit(second: Column) -> Column:
        bit = F.when(second < 0, 0)
        for name, offset in blocks.items():
            bit = bit.when(
                second < offset + _BLOCK_SECONDS, F.getbit(name, second - offset)
            )
        return bit

    return (
        _get_viewing_intervals(tuning_events.where(is_valid_spot))
        .groupBy(*_SPOT_COLUMNS, *_VIEW_KEY)
        .agg(
            *(
                F.bit_or(_interval_bitmask(start - offset, end - offset)).alias(name)
                for name, offset in blocks.items()
            )
        )
        .withColumn(
            "spot_second", F.explode(F.sequence(F.lit(0), F.col("spot_lgth") - 1))
        )
        .withColumn(
            "change", get_tuned_bit(spot_second) - get_tuned_bit(spot_second - 1)
        )
        .where((spot_second == 0) | (F.col("change") != 0))
        .groupBy(*_SPOT_COLUMNS, "spot_second")
        .agg(
            F.count_if(spot_second == 0).alias("views"), F.sum("change").alias("change")
        )
    )


def _get_viewing_intervals(tuning_events: DataFrame) -> DataFrame:
    """Return valid events with ``start`` and ``end`` as whole-second offsets into the spot, clipped to its length."""
    time_columns = [
        "ad_evnt_start_ts",
        "ad_tuning_evnt_start_ts",
        "ad_tuning_evnt_end_ts",
    ]
    airing_start, start, end = map(F.unix_seconds, time_columns)
    return (
        tuning_events.where(is_known_key("sbsc_guid_key"))
        .dropna(subset=["ad_evnt_key", *time_columns])
        .withColumns(
            {
                "start": F.greatest(start - airing_start, F.lit(0)),
                "end": F.least(end - airing_start, F.col("spot_lgth")),
            }
        )
    )


def _interval_bitmask(start: Column, end: Column) -> Column:
    """Return the bitmask of ``[start, end)`` within one block, or 0 if the interval is reversed."""

    def power_of_two(second: Column) -> Column:
        bit_position = F.least(
            F.greatest(second, F.lit(0)), F.lit(_BLOCK_SECONDS)
        ).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return F.greatest(power_of_two(end) - power_of_two(start), F.lit(0))
