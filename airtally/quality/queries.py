"""Data quality checks exposed as named queries over the source tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import defaults
from airtally.config import DateRange
from airtally.operators.clients import get_tagged_customer_numbers, weekly_clients
from airtally.operators.extract import Load
from airtally.operators.subscribers import get_subscriber_households
from airtally.quality import (
    arrivals,
    client_lists,
    dimensions,
    drop_reasons,
    identity,
    loads,
    matching,
)
from airtally.sources.client_file import export_requests, read_client_file
from airtally.sources.warehouse import Warehouse


def load_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    history_limit: int = defaults.HISTORY_LIMIT,
) -> DataFrame:
    """Report the client count, event dates and expiring dates of a weekly load before it runs."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return loads.audit_weekly_load(
        warehouse, warehouse.history, run_date, history_limit
    )


def ondemand_load_preflight(
    spark: SparkSession,
    data_dir: str,
    client_file: str | None = None,
    dates: DateRange = defaults.ON_DEMAND_DATES,
    sequence: int = defaults.ON_DEMAND_RELOAD.sequence,
    history_limit: int = defaults.HISTORY_LIMIT,
) -> DataFrame:
    """Report the client count, dates and rows to be deleted for an on-demand load before it runs."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    client_entries = read_client_file(spark, client_file or export_requests(warehouse))
    return loads.audit_on_demand_load(
        warehouse, warehouse.history, client_entries, dates, sequence, history_limit
    )


def client_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each tagged or requested customer number resolves to a client, and if not, why."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    tagged = get_tagged_customer_numbers(warehouse).select(
        F.lit("tagged").alias("list"), "cust_nbr"
    )
    requested = warehouse.requests.select(F.lit("requested").alias("list"), "cust_nbr")
    return client_lists.classify_customer_numbers(warehouse, tagged.union(requested))


def extract_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and ids that are truncated or lost when the weekly load is cast to the extract schema."""
    return loads.find_conversion_losses(
        Load.weekly(Warehouse.from_folder(spark, data_dir), defaults.WEEKLY_RUN)
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, placeholders and distinct values per load and column."""
    return loads.profile_columns(Warehouse.from_folder(spark, data_dir).history)


def load_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's row count between the latest and previous loads."""
    return loads.detect_volume_drift(Warehouse.from_folder(spark, data_dir).history)


def load_overlap_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest load against the previous load on their overlapping dates."""
    return loads.diff_overlapping_loads(Warehouse.from_folder(spark, data_dir).history)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag, in days, of each event table."""
    return arrivals.compute_arrival_lags(Warehouse.from_folder(spark, data_dir))


def weekly_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per event date that arrive too late for every weekly load covering that date."""
    return arrivals.compute_schedule_coverage(
        Warehouse.from_folder(spark, data_dir), defaults.WEEKLY_RUN
    )


def linear_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tuning events dropped from the weekly load, by day and failed lookup."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return drop_reasons.count_linear_drop_reasons(warehouse, weekly_clients(warehouse))


def ott_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beacons dropped from the weekly load, by day and by filter or failed lookup."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return drop_reasons.count_ott_drop_reasons(warehouse, weekly_clients(warehouse))


def campaign_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each campaign matches zero, one or multiple customers."""
    return matching.classify_campaign_matches(Warehouse.from_folder(spark, data_dir))


def campaign_match_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that fixing the matching rule's known issues would add or remove."""
    return matching.compare_matching_rules(Warehouse.from_folder(spark, data_dir))


def advertiser_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a customer by fuzzy name match for each advertiser without a known customer number."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return matching.suggest_customers_by_name(
        warehouse.advertisers, warehouse.customers
    )


def current_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current rows for each member of the slowly changing dimensions."""
    return dimensions.count_current_rows(Warehouse.from_folder(spark, data_dir))


def ott_fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out in the weekly load inflates each client's streaming-TV views."""
    weekly_load = Load.weekly(
        Warehouse.from_folder(spark, data_dir), defaults.WEEKLY_RUN
    )
    return dimensions.compute_fanout_inflation(weekly_load.streaming_exposures())


def ott_zip_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the subscriber's ZIP code as of each impression with their current ZIP code."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return dimensions.compare_as_of_and_current_zip(
        warehouse.beacons, warehouse.addresses
    )


def household_route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers whose linear and streaming-TV household ids differ."""
    return identity.find_household_conflicts(
        get_subscriber_households(Warehouse.from_folder(spark, data_dir))
    )


def household_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers that are transitively linked by accounts and household ids."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return identity.build_identity_clusters(warehouse.crosswalk, warehouse.xref)


def customer_account_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related customer numbers to find accounts that are missing the attribution tag."""
    return identity.build_account_families(Warehouse.from_folder(spark, data_dir))
