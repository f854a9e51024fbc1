"""Sketch-based estimates and samples for metrics whose exact computation would require a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import repartition_for_explode
from airtally.algorithms.star_join import fits_broadcast
from airtally.functions.members import is_known_key
from airtally.functions.shares import (
    millionths_to_share,
    share_millionths,
    tuned_seconds,
)
from airtally.functions.times import utc_date
from airtally.operators.history import (
    VIEW_TIME,
    filter_attributable_rows,
    deduplicate_exposures,
)
from airtally.operators.ott import filter_valid_impressions
from airtally.sources.workspace import materialize

# Log2 of the HyperLogLog bucket count. Both give a standard error below 1%.
_REACH_SKETCH_BITS = 14
_AUDIENCE_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# The count error for frequent subscribers is at most 0.035% of all impressions.
_MAX_TRACKED_SUBSCRIBERS = 10_000
_MERGE_TASKS = 128

_PANEL_BUCKETS = 1_000_000


def build_daily_reach_sketches(extract: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of households per client and day, at most 16 KB each."""
    return (
        filter_attributable_rows(extract.where(F.col(VIEW_TIME).isNotNull())).groupBy(
            "client_id", utc_date(VIEW_TIME).alias("view_dt")
        )
        # Hash the ids first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("bgid"), _REACH_SKETCH_BITS).alias("sketch"))
    )


def estimate_reach_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each client's daily, weekly and overall reach using only the daily sketches."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    daily = daily_sketches.withColumnRenamed("view_dt", "period_start")
    weekly = daily.groupBy(
        "client_id", F.trunc("period_start", "week").alias("period_start")
    ).agg(merged_sketch)
    overall = daily.groupBy("client_id").agg(
        F.min("period_start").alias("period_start"), merged_sketch
    )

    def estimate_reach(sketches: DataFrame, grain: str) -> DataFrame:
        households = F.hll_sketch_estimate("sketch").alias("households")
        return sketches.select(
            "client_id", F.lit(grain).alias("grain"), "period_start", households
        )

    return (
        estimate_reach(daily, "day")
        .union(estimate_reach(weekly, "week"))
        .union(estimate_reach(overall, "all"))
    )


def estimate_contribution_quantiles(
    tuning_events: DataFrame, percentiles: Sequence[int] = (5, 10, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of the watched share per station and spot length.

    For a given spot length, the share is monotonic in tuned seconds, so quantiles are computed on
    whole seconds and only the results are converted to shares.
    """
    length_sign = F.when(F.col("spot_lgth") > 0, 1).when(F.col("spot_lgth") < 0, -1)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        tuning_events.select(
            "stn_key", "spot_lgth", (tuned_seconds() * length_sign).alias("seconds")
        )
        .dropna()
        .groupBy("stn_key", "spot_lgth")
        .agg(
            F.count("*").alias("row_cnt"),
            F.percentile_approx("seconds", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode("quantiles").alias("place", "seconds"))
        .select(
            "stn_key",
            "spot_lgth",
            F.get(F.lit(list(percentiles)), "place").alias("pct"),
            "row_cnt",
            millionths_to_share(
                share_millionths(F.col("seconds"), F.abs("spot_lgth"))
            ).alias("share"),
        )
    )


def find_heavy_subscribers(beacons: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find subscribers whose estimated share of all impressions is at least ``min_share``.

    Each task builds a fixed-size frequent-items sketch. The sketches are merged in two stages so that
    no single task has to read all of them.
    """
    if min_share * _MAX_TRACKED_SUBSCRIBERS < 10:
        raise ValueError(
            f"a share below {10 / _MAX_TRACKED_SUBSCRIBERS} is within the sketch's error"
        )
    sketch = F.expr(
        f"approx_top_k_accumulate(sbsc_guid_key, {_MAX_TRACKED_SUBSCRIBERS})"
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_SUBSCRIBERS})")
    top_subscribers = F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    return (
        filter_valid_impressions(beacons)
        .withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows instead of an unusable sketch.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_impressions"))
        .select(
            F.inline(top_subscribers).alias("sbsc_guid_key", "impressions"),
            "total_impressions",
        )
        .where(F.col("impressions") >= min_share * F.col("total_impressions"))
    )


def estimate_station_overlap(tuning_events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of stations.

    The events are scanned once to materialize a fixed-size sketch per station. The sketches are then
    self-joined, so the join cost depends on the number of stations, not viewers. They are broadcast
    if their materialized size allows it; otherwise Spark uses a shuffle-and-replicate nested loop join.
    """
    station_sketches = materialize(
        tuning_events.where(
            F.col("stn_key").isNotNull() & is_known_key("sbsc_guid_key")
        )
        .groupBy("stn_key")
        .agg(F.hll_sketch_agg("sbsc_guid_key", _AUDIENCE_SKETCH_BITS).alias("sketch"))
        .withColumn("size", F.hll_sketch_estimate("sketch"))
    )
    stations_a = station_sketches.toDF("stn_key_a", "sketch_a", "size_a")
    stations_b = repartition_for_explode(station_sketches, "stn_key").toDF(
        "stn_key_b", "sketch_b", "size_b"
    )
    join_hint = "broadcast" if fits_broadcast(stations_a) else "shuffle_replicate_nl"
    overlap = F.col("size_a") + F.col("size_b") - F.col("combined")
    return (
        stations_b.join(
            stations_a.hint(join_hint), F.col("stn_key_a") < F.col("stn_key_b")
        )
        .withColumn(
            "combined", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
        )
        .withColumn("shared", F.greatest(F.least(overlap, "combined"), F.lit(0)))
        .select("stn_key_a", "stn_key_b", "combined", "shared")
    )


def sample_household_panel(extract: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample a ``fraction`` of households and return all their deduplicated exposures.

    Sampling depends only on a hash of the household id, so the panel is deterministic across runs
    and a larger panel is a superset of a smaller one.
    """
    bucket = F.pmod(F.xxhash64("bgid"), F.lit(_PANEL_BUCKETS))
    return deduplicate_exposures(extract.where(bucket < int(fraction * _PANEL_BUCKETS)))
