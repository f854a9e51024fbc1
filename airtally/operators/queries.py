"""Named queries for inspecting each step of a load against the source tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally import defaults
from airtally.config import DateRange, RunStamp
from airtally.functions.times import in_date_range
from airtally.operators import (
    advertisers,
    calendar,
    campaigns,
    clients,
    history,
    linear,
    ott,
    subscribers,
)
from airtally.operators.extract import Load
from airtally.sources.client_file import export_requests, read_client_file
from airtally.sources.warehouse import Warehouse


def attributed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM accounts tagged for attribution, with their customer numbers."""
    return clients.get_attributed_accounts(Warehouse.from_folder(spark, data_dir))


def client_list_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client list for the weekly load, including duplicates."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return clients.build_client_list(
        warehouse, clients.get_tagged_customer_numbers(warehouse)
    )


def client_list_requested(
    spark: SparkSession, data_dir: str, client_file: str | None = None
) -> DataFrame:
    """Return the on-demand client list from ``client_file``, defaulting to the CRM requests."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    entries = read_client_file(spark, client_file or export_requests(warehouse))
    return clients.build_client_list(
        warehouse, clients.get_requested_customer_numbers(entries)
    )


def reporting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date range a weekly load would cover for each run date in the calendar."""
    return calendar.build_reporting_windows(
        Warehouse.from_folder(spark, data_dir).calendar
    )


def advertiser_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate customer numbers from each advertiser's external ID and name."""
    return advertisers.extract_advertiser_tokens(
        Warehouse.from_folder(spark, data_dir).advertisers
    )


def advertiser_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each advertiser to its customer number, where known."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return advertisers.match_advertisers_to_customers(
        warehouse.advertisers, warehouse.customers
    )


def campaign_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streaming TV campaign to the orders that fund it."""
    return campaigns.match_campaigns_to_orders(Warehouse.from_folder(spark, data_dir))


def subscriber_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's current household IDs, by product."""
    return subscribers.get_subscriber_households(Warehouse.from_folder(spark, data_dir))


def subscriber_geo_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets and UTC offsets for each subscriber's current address."""
    return subscribers.get_subscriber_geo(Warehouse.from_folder(spark, data_dir))


def impression_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the spot covered by each tuning event."""
    return linear.compute_impression_contributions(
        Warehouse.from_folder(spark, data_dir).tuning_events
    )


def linear_exposures(
    spark: SparkSession, data_dir: str, stamp: RunStamp = defaults.WEEKLY_RUN
) -> DataFrame:
    """Return the linear exposures for the weekly load."""
    return Load.weekly(Warehouse.from_folder(spark, data_dir), stamp).linear_exposures()


def ott_impressions(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return distinct valid streaming TV impressions in the weekly load's date range."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    date_range = calendar.get_weekly_date_range(warehouse.calendar, run_date)
    return ott.distinct_impressions(
        warehouse.beacons.where(in_date_range("evnt_utc_dt", date_range))
    )


def ott_exposures(
    spark: SparkSession, data_dir: str, stamp: RunStamp = defaults.WEEKLY_RUN
) -> DataFrame:
    """Return the streaming TV exposures for the weekly load."""
    return Load.weekly(
        Warehouse.from_folder(spark, data_dir), stamp
    ).streaming_exposures()


def extract_rows(
    spark: SparkSession, data_dir: str, stamp: RunStamp = defaults.WEEKLY_RUN
) -> DataFrame:
    """Return the rows the weekly load would add to the extract table."""
    return Load.weekly(Warehouse.from_folder(spark, data_dir), stamp).rows()


def ondemand_extract_rows(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange = defaults.ON_DEMAND_DATES,
    stamp: RunStamp = defaults.ON_DEMAND_RELOAD,
) -> DataFrame:
    """Return the rows an on-demand load of the CRM requests would add to the extract table."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return Load.on_demand(warehouse, warehouse.requests, date_range, stamp).rows()


def history_cutoff(
    spark: SparkSession, data_dir: str, history_limit: int = defaults.HISTORY_LIMIT
) -> DataFrame:
    """Return the process dates that the next load will expire."""
    return history.history_cutoff(
        Warehouse.from_folder(spark, data_dir).history, history_limit
    )


def latest_load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next unload: return the latest load in the partner's schema without writing files."""
    return history.format_for_delivery(
        history.select_load(Warehouse.from_folder(spark, data_dir).history)
    )
