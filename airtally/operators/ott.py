"""Build household-level streaming TV (OTT) ad exposures from player beacons."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.star_join import join_lookups, prefilter_by_lookup_keys
from airtally.config import STANDARD_OPTIONS, LoadOptions, MatchRule
from airtally.functions.members import UNKNOWN_KEY, is_known_key, number_or_unknown
from airtally.operators import dimensions
from airtally.operators.campaigns import campaign_customers
from airtally.operators.products import EXPOSURE_COLUMNS, STREAMING_TV
from airtally.operators.subscribers import streaming_households, get_subscriber_geo
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import run_concurrently

# The name of the beacon that a player fires when an ad starts.
IMPRESSION_BEACON = "defaultImpression"

IMPRESSION_COLUMNS = (
    "ad_evnt_key",
    "site_key",
    "sbsc_guid_key",
    "stn_key",
    "dma_key",
    "evnt_utc_ts",
    "evnt_dur",
    "crtv_key",
    "site_sctn_key",
    "advtsr_key",
    "cmpgn_key",
)


class OttLookups(NamedTuple):
    """Lookup tables that an impression must match to count as an exposure."""

    client_campaigns: DataFrame
    creatives: DataFrame
    viewers: DataFrame
    devices: DataFrame
    apps: DataFrame


def is_countable() -> Column:
    """Return a predicate for beacons that are not excluded and have a known subscriber."""
    return (F.col("exclude_rec") == 0) & is_known_key("sbsc_guid_key")


def filter_valid_impressions(beacons: DataFrame) -> DataFrame:
    """Filter to countable ad-start beacons, keeping duplicates."""
    return beacons.where((F.col("evnt_nm") == IMPRESSION_BEACON) & is_countable())


def distinct_impressions(beacons: DataFrame) -> DataFrame:
    """Return valid impressions, deduplicated on ``IMPRESSION_COLUMNS``."""
    return filter_valid_impressions(beacons).select(*IMPRESSION_COLUMNS).distinct()


def build_ott_lookups(
    warehouse: Warehouse, clients: DataFrame, options: LoadOptions = STANDARD_OPTIONS
) -> OttLookups:
    """Build a lookup table for each beacon join key, given deduplicated ``clients``."""
    campaigns, viewers = run_concurrently(
        warehouse.spark,
        lambda: warehouse.derived(client_campaigns, clients, options.match_rule),
        lambda: warehouse.derived(placed_households),
    )
    return OttLookups(
        client_campaigns=campaigns,
        creatives=dimensions.build_creative_lookup(warehouse),
        viewers=viewers,
        devices=dimensions.build_device_lookup(warehouse),
        apps=dimensions.build_app_lookup(warehouse),
    )


def client_campaigns(
    warehouse: Warehouse, clients: DataFrame, match_rule: MatchRule
) -> DataFrame:
    """Return distinct campaign-client pairs where the campaign matches one of the client's orders."""
    return (
        campaign_customers(warehouse, match_rule)
        .join(clients, "cust_key")
        .select(
            "cmpgn_key", F.col("cmpgn_id").alias("campaign"), "client_name", "client_id"
        )
        .distinct()
    )


def placed_households(warehouse: Warehouse) -> DataFrame:
    """Pre-join subscriber households, markets and UTC offsets so beacons can be enriched in one join."""
    subscriber_geo = get_subscriber_geo(warehouse).withColumnRenamed(
        "utc_offset", "spot_local_utc_offset"
    )
    return streaming_households(warehouse).join(subscriber_geo, "sbsc_guid_key")


def ott_exposures(
    beacons: DataFrame, lookups: OttLookups, options: LoadOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Build distinct exposures from ``beacons``, one per viewer market and UTC offset.

    Streaming ads have no scheduled start time; the partner expects Unix timestamp -1 as a sentinel.
    """
    spot_start = F.lit(None if options.null_streaming_spot_start else UNKNOWN_KEY)
    campaigns = lookups.client_campaigns
    client_impressions = join_lookups(
        prefilter_by_lookup_keys(
            filter_valid_impressions(beacons), campaigns, campaigns.select("cmpgn_key")
        ),
        (campaigns, ["cmpgn_key"]),
        (lookups.creatives, ["crtv_key"]),
    )
    return (
        client_impressions.join(lookups.viewers, "sbsc_guid_key")
        .join(lookups.devices, "site_sctn_key")
        .join(lookups.apps, "site_key")
        .withColumns(
            {
                "product": F.lit(STREAMING_TV),
                "spot_length": number_or_unknown("evnt_dur"),
                "spot_start_ts_utc": F.timestamp_seconds(spot_start.cast("bigint")),
                "viewership_start_ts_utc": F.col("evnt_utc_ts"),
            }
        )
        .select(*EXPOSURE_COLUMNS)
        .distinct()
    )
