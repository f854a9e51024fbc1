"""Weights that project the tuning events with a known household onto all tuning events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.members import has_household, is_known_key

_MARGIN_COLUMNS = ("dma_cd_key", "stn_key")


def compute_identified_view_weights(
    tuning_events: DataFrame, households: DataFrame, passes: int = 10
) -> DataFrame:
    """Compute a weight per market and station by raking to the market and station totals.

    Events are scanned once. Raking runs on aggregated counts, so its input size depends on the
    number of markets and stations rather than on event volume.
    """
    identified_subscribers = (
        households.where(has_household()).select("sbsc_guid_key").distinct()
    )
    valid_events = tuning_events.where(
        is_known_key("dma_cd_key") & is_known_key("stn_key")
    )
    cells = (
        join_summary(
            valid_events,
            identified_subscribers.withColumn("identified", F.lit(True)),
            ["sbsc_guid_key"],
            "left",
        )
        .groupBy(*_MARGIN_COLUMNS)
        .agg(
            F.count("*").alias("all_rows"),
            F.count("identified").alias("identified_rows"),
        )
        .withColumn("weight", F.lit(1.0))
    )
    weighted_total = F.sum(F.col("weight") * F.col("identified_rows"))
    for margin_window in map(Window.partitionBy, _MARGIN_COLUMNS * passes):
        scale_factor = F.try_divide(
            F.sum("all_rows").over(margin_window), weighted_total.over(margin_window)
        )
        cells = cells.withColumn("weight", F.col("weight") * scale_factor)
    return cells.where(F.col("identified_rows") > 0)
