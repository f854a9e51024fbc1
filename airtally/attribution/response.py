"""Measure the spike in a client's conversions immediately after each linear airing.

Every metric is a difference of running totals, which avoids a range join of airings to conversions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.running_totals import with_running_totals
from airtally.attribution.credits import deduplicate_conversions
from airtally.functions.times import HOUR, shift_timestamp
from airtally.operators.products import LINEAR
from airtally.sources.workspace import materialize

_SPOT_START_COLUMN = "spot_start_ts_utc"
_AIRING_KEYS = ("client_id", "spot_id", _SPOT_START_COLUMN)
# Use exact decimals for shares so that an unchanged running total gives a difference of exactly 0.
_SHARE_TYPE = "decimal(38,18)"


def compute_response_spikes(
    raw_conversions: DataFrame,
    extract: DataFrame,
    window: timedelta = HOUR / 4,
    baseline: timedelta = HOUR,
) -> DataFrame:
    """Compare conversions within ``window`` after each airing with the rate in the preceding ``baseline``.

    ``shared_responses`` splits a conversion equally among the airings whose windows contain it.
    Intervals are start-inclusive and end-exclusive.
    """
    airings = (
        extract.where(F.col("product") == LINEAR)
        .select(*_AIRING_KEYS)
        .dropna()
        .distinct()
    )
    conversion_counts = (
        deduplicate_conversions(raw_conversions)
        .groupBy("client_id", F.col("conv_ts").alias("time"))
        .count()
    )
    boundary_events = airings.select(
        "client_id",
        F.stack(
            F.lit(2),
            _SPOT_START_COLUMN,
            F.lit(1),
            shift_timestamp(_SPOT_START_COLUMN, window),
            F.lit(-1),
        ).alias("time", "open"),
    )
    shares = materialize(
        with_running_totals(
            conversion_counts.unionByName(boundary_events, allowMissingColumns=True),
            ["client_id"],
            "time",
            ["open"],
        )
        .where(F.col("count").isNotNull())
        .select(
            *conversion_counts.columns,
            F.try_divide("count", "open_total").cast(_SHARE_TYPE).alias("share"),
        )
    )

    probe_times = (
        shift_timestamp(_SPOT_START_COLUMN, offset - timedelta.resolution)
        for offset in (-baseline, timedelta(0), window)
    )
    probes = airings.select(
        *_AIRING_KEYS, F.posexplode(F.array(*probe_times)).alias("edge", "time")
    )

    def compute_delta(total_column: str, boundary_index: int) -> Column:
        return F.sum(
            F.when(F.col("edge") == boundary_index, F.col(total_column)).when(
                F.col("edge") == boundary_index - 1, -F.col(total_column)
            )
        )

    responses = compute_delta("count_total", 2)
    expected_responses = compute_delta("count_total", 1) * (window / baseline)
    timeline = probes.unionByName(shares, allowMissingColumns=True)
    return (
        with_running_totals(timeline, ["client_id"], "time", ["count", "share"])
        .where(F.col("edge").isNotNull())
        .groupBy(*_AIRING_KEYS)
        .agg(
            responses.alias("responses"),
            expected_responses.alias("baseline"),
            (responses - expected_responses).alias("uplift"),
            compute_delta("share_total", 2).cast("double").alias("shared_responses"),
        )
    )
