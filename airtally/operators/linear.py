"""Derive household exposures to linear (cable) ads from set-top box tuning events."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.star_join import distinct_join, prefilter_by_lookup_keys
from airtally.config import ALL_DATES, STANDARD_OPTIONS, DateRange, LoadOptions
from airtally.functions.members import is_known_key, number_or_unknown
from airtally.functions.shares import (
    millionths_to_share,
    share_millionths,
    tuned_millionths,
    tuned_seconds,
)
from airtally.functions.times import in_date_range
from airtally.operators import dimensions
from airtally.operators.dimensions import AIRING_KEY, ORDER_KEY, SPOT_KEY
from airtally.operators.products import EXPOSURE_COLUMNS, LINEAR, LINEAR_CHANNEL
from airtally.operators.subscribers import linear_households
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import run_concurrently


class LinearLookups(NamedTuple):
    """Lookup tables that a tuning event must match to produce an exposure."""

    client_keys: DataFrame
    client_spots: DataFrame
    contracts: DataFrame
    airing_offsets: DataFrame
    households: DataFrame
    stations: DataFrame
    markets: DataFrame


def build_linear_lookups(
    warehouse: Warehouse, clients: DataFrame, dates: DateRange | None = ALL_DATES
) -> LinearLookups:
    """Build the lookup tables for the given distinct clients and event dates."""
    spots, airings, households = run_concurrently(
        warehouse.spark,
        lambda: warehouse.derived(client_spots, clients),
        lambda: warehouse.derived(airing_offsets, dates),
        lambda: warehouse.derived(linear_households),
    )
    return LinearLookups(
        client_keys=clients.select("cust_key"),
        client_spots=spots,
        contracts=dimensions.build_contract_lookup(warehouse),
        airing_offsets=airings,
        households=households,
        stations=dimensions.build_station_lookup(warehouse),
        markets=dimensions.build_market_lookup(warehouse),
    )


def client_spots(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Pre-join spots to client names and ids, so a single join enriches events with both."""
    return dimensions.build_spot_lookup(warehouse).join(
        clients.drop("list_rows"), "cust_key"
    )


def airing_offsets(warehouse: Warehouse, dates: DateRange | None) -> DataFrame:
    """Return each airing's distinct UTC offsets, a small set regardless of its number of zones."""
    return (
        warehouse.airings.where(in_date_range("ad_evnt_start_dt", dates))
        .join(dimensions.build_zone_offset_lookup(warehouse), "syscode")
        .select(*AIRING_KEY, "spot_local_utc_offset")
        .distinct()
    )


def linear_exposures(
    tuning_events: DataFrame,
    lookups: LinearLookups,
    options: LoadOptions = STANDARD_OPTIONS,
) -> DataFrame:
    """Derive distinct exposures from ``tuning_events``, dropping events that fail any lookup."""
    views = prefilter_by_lookup_keys(
        tuning_events.where(is_known_key("sbsc_guid_key")),
        lookups.client_spots,
        lookups.client_keys,
    )
    column_exprs = {
        "product": F.lit(LINEAR),
        "channel": F.lit(LINEAR_CHANNEL),
        "spot_id": F.col("ad_evnt_key"),
        "spot_length": number_or_unknown("spot_lgth"),
        "spot_start_ts_utc": F.col("ad_evnt_start_ts"),
        "viewership_start_ts_utc": F.col("ad_evnt_start_ts"),
        "millionths": share_millionths(
            F.col("seconds"), F.col("spot_lgth"), options.fail_on_zero_length
        ),
    }
    exposures = distinct_join(
        views.withColumn("seconds", tuned_seconds()),
        members=(lookups.households, ["sbsc_guid_key"]),
        details=[
            (lookups.client_spots, SPOT_KEY),
            (lookups.contracts, ORDER_KEY),
            (lookups.airing_offsets, AIRING_KEY),
            (lookups.stations, ["stn_key"]),
            (lookups.markets, ["dma_cd_key"]),
        ],
        columns=[
            column_exprs.get(name, F.col(name)).alias(name)
            for name in (*EXPOSURE_COLUMNS, "cust_key", "millionths")
        ],
        group="ad_evnt_key",
        member="bgid",
    )
    return exposures.withColumn(
        "impression_contribution", millionths_to_share(F.col("millionths"))
    ).drop("millionths")


def compute_impression_contributions(tuning_events: DataFrame) -> DataFrame:
    """Compute the seconds tuned and the fraction of the spot viewed for each tuning event."""
    return tuning_events.select(
        "ad_evnt_key",
        "sbsc_guid_key",
        "spot_lgth",
        tuned_seconds().alias("tuned_seconds"),
        millionths_to_share(tuned_millionths()).alias("impression_contribution"),
    )
