"""Diagnose why events are missing from the extract. Loads use inner joins, which drop rows silently.

Each check that an event passes sets one bit in a bitmask, and the first unset bit is its drop reason.
This lets lookups run in the cheapest order: subscriber lookups run first, then events are
pre-aggregated by their remaining join keys, which leaves far fewer rows for the other joins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.labels import first_matching_label
from airtally.functions.members import is_known_key
from airtally.operators import dimensions
from airtally.operators.campaigns import campaign_customers
from airtally.operators.dimensions import AIRING_KEY, ORDER_KEY, SPOT_KEY
from airtally.operators.ott import IMPRESSION_BEACON
from airtally.operators.subscribers import (
    linear_households,
    streaming_households,
    get_subscriber_geo,
)
from airtally.sources.warehouse import Warehouse

_SUBSCRIBER_KEY = "sbsc_guid_key"


def count_linear_drop_reasons(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Count tuning events by event date and first drop reason (``kept`` if not dropped)."""
    zoned_airings = warehouse.airings.join(
        dimensions.build_zone_offset_lookup(warehouse), "syscode", "left_semi"
    )
    return _count_by_first_failure(
        warehouse.tuning_events,
        "ad_evnt_start_dt",
        filters={"unknown_subscriber": is_known_key(_SUBSCRIBER_KEY)},
        lookups={
            "not_client": clients.select("cust_key"),
            "no_order": warehouse.orders.select(*ORDER_KEY),
            "no_station": dimensions.build_station_lookup(warehouse).select("stn_key"),
            "no_spot": warehouse.spots.select(*SPOT_KEY),
            "no_airing": warehouse.airings.select(*AIRING_KEY),
            "no_zone": zoned_airings.select(*AIRING_KEY),
            "no_market": warehouse.markets.select("dma_cd_key"),
            "no_household": linear_households(warehouse).select(_SUBSCRIBER_KEY),
        },
    )


def count_ott_drop_reasons(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Count beacons by event date and first drop reason (``kept`` if not dropped)."""
    campaign_links = warehouse.derived(campaign_customers)
    return _count_by_first_failure(
        warehouse.beacons,
        "evnt_utc_dt",
        filters={
            "not_impression": F.col("evnt_nm") == IMPRESSION_BEACON,
            "excluded": F.col("exclude_rec") == 0,
            "unknown_subscriber": is_known_key(_SUBSCRIBER_KEY),
        },
        lookups={
            "no_order": campaign_links.select("cmpgn_key"),
            "not_client": campaign_links.join(clients, "cust_key", "left_semi").select(
                "cmpgn_key"
            ),
            "no_household": streaming_households(warehouse).select(_SUBSCRIBER_KEY),
            "no_geography": get_subscriber_geo(warehouse).select(_SUBSCRIBER_KEY),
            "no_section": dimensions.build_device_lookup(warehouse).select(
                "site_sctn_key"
            ),
            "no_creative": warehouse.creatives.select("crtv_key"),
            "no_site": warehouse.sites.select("site_key"),
        },
    )


def _count_by_first_failure(
    events: DataFrame,
    date_col: str,
    filters: Mapping[str, Column],
    lookups: Mapping[str, DataFrame],
) -> DataFrame:
    """Count ``events`` by date and by their first failed filter or unmatched lookup."""
    reason_bits = {
        reason: 1 << index for index, reason in enumerate([*filters, *lookups])
    }
    lookup_bitmasks = _build_lookup_bitmasks(lookups, reason_bits)
    subscriber_bitmasks = lookup_bitmasks.pop((_SUBSCRIBER_KEY,))

    filter_bits = sum(
        F.when(condition, reason_bits[reason]).otherwise(0)
        for reason, condition in filters.items()
    )
    flagged = events.withColumn("passed", filter_bits)
    passes_filters = F.col("passed") == sum(reason_bits[reason] for reason in filters)

    group_cols = dict.fromkeys([date_col, *chain(*lookup_bitmasks)])
    event_counts = (
        _join_lookup_bitmask(flagged.where(passes_filters), subscriber_bitmasks)
        .groupBy(*group_cols, "passed")
        .count()
    )
    failure_rules = {
        reason: F.col("passed").bitwiseAND(bit) == 0
        for reason, bit in reason_bits.items()
    }
    return (
        reduce(_join_lookup_bitmask, lookup_bitmasks.values(), event_counts)
        .select(date_col, "passed", "count")
        .union(flagged.where(~passes_filters).select(date_col, "passed", F.lit(1)))
        .groupBy(date_col, first_matching_label(failure_rules, "kept").alias("reason"))
        .agg(F.sum("count").alias("row_cnt"))
    )


def _build_lookup_bitmasks(
    lookups: Mapping[str, DataFrame], reason_bits: Mapping[str, int]
) -> dict[tuple[str, ...], DataFrame]:
    """Merge lookups that share key columns; ``found`` is a bitmask of the lookups containing each key."""
    lookups_by_key = defaultdict(list)
    for reason, lookup in lookups.items():
        lookups_by_key[tuple(lookup.columns)].append(
            lookup.withColumn("found", F.lit(reason_bits[reason]))
        )
    return {
        join_key: reduce(DataFrame.union, dfs)
        .groupBy(*join_key)
        .agg(F.bit_or("found").alias("found"))
        for join_key, dfs in lookups_by_key.items()
    }


def _join_lookup_bitmask(rows: DataFrame, found: DataFrame) -> DataFrame:
    joined = join_summary(rows, found, found.drop("found").columns, "left")
    return joined.withColumn("passed", F.col("passed") + F.zeroifnull("found")).drop(
        "found"
    )
