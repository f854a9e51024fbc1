"""The attribution jobs as named queries on the source tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally import defaults
from airtally.attribution import channels, credits, lift, response
from airtally.config import DateRange
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import create_workspace


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each conversion's credits to the shared workspace and return the totals per campaign."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    table = credits.CreditTable(create_workspace(spark))
    table.replace_weeks(
        credits.compute_conversion_credits(warehouse.conversions, warehouse.history)
    )
    return table.campaign_totals()


def conversion_lift(
    spark: SparkSession,
    data_dir: str,
    ad_dates: DateRange = defaults.LIFT_AD_DATES,
    outcome_dates: DateRange = defaults.LIFT_OUTCOME_DATES,
) -> DataFrame:
    """Compute each client's conversion lift for exposed households over controls in the same markets."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    households = lift.get_household_markets(warehouse)
    return lift.compute_conversion_lift(
        warehouse.conversions, warehouse.history, households, ad_dates, outcome_dates
    )


def airing_response_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a client's conversions in the 15 minutes after each linear airing with the prior hour's rate."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return response.compute_response_spikes(warehouse.conversions, warehouse.history)


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per client and channel, the share of conversions that would be lost without the channel."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return channels.compute_removal_effects(warehouse.conversions, warehouse.history)
