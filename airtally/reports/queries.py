"""Audience reports exposed as named queries over the source tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally import defaults
from airtally.operators.extract import Load
from airtally.operators.history import select_load
from airtally.operators.subscribers import get_subscriber_households, get_subscriber_geo
from airtally.reports import (
    delivery,
    duplication,
    journeys,
    linear_viewing,
    reach,
    sketches,
    streaming_viewing,
)
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import materialize


def campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household reach and average frequency per campaign."""
    return reach.compute_campaign_reach(Warehouse.from_folder(spark, data_dir).history)


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's households by exposure frequency."""
    return reach.compute_frequency_distribution(
        Warehouse.from_folder(spark, data_dir).history
    )


def cross_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each client's reach into linear only, streaming TV only and both."""
    return reach.compute_product_overlap(Warehouse.from_folder(spark, data_dir).history)


def daily_reach_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative reach per client."""
    return reach.compute_daily_reach(Warehouse.from_folder(spark, data_dir).history)


def weekly_market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market penetration for the weekly load's clients from the raw events."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return reach.compute_market_penetration(
        Load.weekly(warehouse, defaults.WEEKLY_RUN).rows(),
        get_subscriber_households(warehouse),
        get_subscriber_geo(warehouse),
    )


def client_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise household overlap between the 50 largest clients."""
    return duplication.compute_audience_overlap(
        Warehouse.from_folder(spark, data_dir).history
    )


def local_daypart_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest load by the viewer's local date and daypart."""
    return delivery.compute_daypart_delivery(
        select_load(Warehouse.from_folder(spark, data_dir).history)
    )


def market_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each load by product, market and channel, with subtotals."""
    return delivery.compute_market_rollup(
        Warehouse.from_folder(spark, data_dir).history
    )


def top_stations_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations or devices by impressions per client and product in the latest load."""
    return delivery.get_top_stations(
        select_load(Warehouse.from_folder(spark, data_dir).history)
    )


def household_exposure_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of products through which each household was exposed to a client's ads."""
    return journeys.build_exposure_paths(Warehouse.from_folder(spark, data_dir).history)


def prior_linear_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest linear exposure, if any, in the week before each streaming-TV exposure."""
    return journeys.find_prior_linear_exposures(
        Warehouse.from_folder(spark, data_dir).history
    )


def frequency_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households with more than three exposures to one client in 24 hours."""
    return journeys.find_frequency_cap_breaches(
        Warehouse.from_folder(spark, data_dir).history
    )


def airing_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience of every airing, including unwatched and unlogged airings."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return linear_viewing.compute_airing_audience(
        warehouse.airings, warehouse.tuning_events
    )


def watched_seconds_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watched seconds per airing and subscriber, merging overlapping intervals."""
    return linear_viewing.watched_seconds(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def spot_second_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-by-second audience retention for each linear spot."""
    return linear_viewing.compute_retention_by_second(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def ott_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, midpoints, completions and clicks per streaming-TV campaign."""
    return streaming_viewing.compute_completion_funnel(
        Warehouse.from_folder(spark, data_dir).beacons
    )


def campaign_flight_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each streaming-TV campaign's impressions before, during and after its booked flight."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return streaming_viewing.build_flight_delivery_report(
        warehouse.campaigns, warehouse.beacons
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall reach from materialized daily sketches."""
    history = Warehouse.from_folder(spark, data_dir).history
    return sketches.estimate_reach_rollup(
        materialize(sketches.build_daily_reach_sketches(history))
    )


def approx_contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the watched share of a spot, per station and spot length."""
    return sketches.estimate_contribution_quantiles(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers whose impression volume suggests a bulk account or a faulty player."""
    return sketches.find_heavy_subscribers(
        Warehouse.from_folder(spark, data_dir).beacons
    )


def approx_station_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared audience of each pair of stations."""
    return sketches.estimate_station_overlap(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def household_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exposures for a deterministic 10% sample of households."""
    return sketches.sample_household_panel(
        Warehouse.from_folder(spark, data_dir).history
    )
