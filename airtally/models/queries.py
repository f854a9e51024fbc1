"""Named queries that run the models on the source tables in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally import defaults
from airtally.models import (
    attention,
    lookalikes,
    order_links,
    reach_curve,
    segments,
    station_plan,
    weights,
)
from airtally.operators.subscribers import linear_households
from airtally.reports.reach import compute_campaign_reach
from airtally.sources.warehouse import Warehouse


def tune_away_model(
    spark: SparkSession, data_dir: str, training_end: datetime = defaults.TRAINING_END
) -> DataFrame:
    """Predict the probability of tuning away before the ad ends for the latest linear views."""
    tuning_events = Warehouse.from_folder(spark, data_dir).tuning_events
    return attention.predict_tune_away(tuning_events, training_end)


def ott_completion_model(
    spark: SparkSession, data_dir: str, training_end: datetime = defaults.TRAINING_END
) -> DataFrame:
    """Predict the ad completion probability for the latest streaming-TV plays."""
    return attention.predict_completion(
        Warehouse.from_folder(spark, data_dir).beacons, training_end
    )


def subscriber_viewing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into four segments by the time of day they see linear ads."""
    return segments.assign_viewing_segments(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def reach_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit reach as a function of exposure count for each product."""
    history = Warehouse.from_folder(spark, data_dir).history
    return reach_curve.fit_reach_curves(compute_campaign_reach(history))


def identified_view_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projection weights for tuning events with a known household, by market and station."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return weights.compute_identified_view_weights(
        warehouse.tuning_events, linear_households(warehouse)
    )


def station_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to eight stations per market, ranked by incremental reach."""
    return station_plan.plan_stations(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def campaign_order_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to three orders for each campaign that matches none of its customer's contracts."""
    return order_links.propose_orders(Warehouse.from_folder(spark, data_dir))


def household_lookalike_scores(
    spark: SparkSession, data_dir: str, all_markets: bool = True
) -> DataFrame:
    """Score unreached households by similarity to reached ones, for each client with an audience request."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return lookalikes.score_unreached(
        warehouse.history, warehouse.audience_requests, all_markets
    )


def top_lookalike_prospects(
    spark: SparkSession, data_dir: str, top: int = 50, all_markets: bool = True
) -> DataFrame:
    """Return each client's ``top`` unreached households by viewing similarity to its reached households."""
    return lookalikes.find_lookalike_households(
        Warehouse.from_folder(spark, data_dir).history, top, all_markets
    )
