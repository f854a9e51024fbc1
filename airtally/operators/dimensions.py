"""Dimension lookups containing only the columns that the extract needs.

Each function returns distinct rows of a key and its attributes, using the extract's column names
and defaults. Deduplicating here, while the data is small, avoids fan-out when joining to events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.members import (
    is_active_section,
    is_known_key,
    is_current_version,
    text_or_unknown,
)
from airtally.sources.warehouse import Warehouse

ORDER_KEY = ["ord_nbr", "regn_nm"]
SPOT_KEY = ["spot_key", "cust_key"]
AIRING_KEY = ["ad_evnt_key", "stn_key", "ad_evnt_start_dt"]


def build_contract_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each order to its contract number, used as ``campaign`` in linear rows."""
    return warehouse.orders.select(
        *ORDER_KEY, F.col("ctrc_nbr").alias("campaign")
    ).distinct()


def build_spot_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each customer's spots to ``spot_name``."""
    return _build_name_lookup(warehouse.spots, SPOT_KEY, "spot_ttl", "spot_name")


def build_station_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each current station record to ``station``."""
    return _build_name_lookup(
        warehouse.stations.where(is_current_version()),
        ["stn_key"],
        "stn_norm_nm",
        "station",
    )


def build_market_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each market to ``geography``."""
    return _build_name_lookup(warehouse.markets, ["dma_cd_key"], "dma_cd", "geography")


def build_zone_offset_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each current ad zone's ``syscode`` to its UTC offset, including inactive zones and null offsets."""
    offset = F.col("utc_offst_num").alias("spot_local_utc_offset")
    return (
        warehouse.zones.where(is_current_version()).select("syscode", offset).distinct()
    )


def build_app_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each streaming app to ``channel``."""
    return _build_name_lookup(warehouse.sites, ["site_key"], "site_nm", "channel")


def build_device_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each active app section to its device, used as ``station`` in streaming-TV rows."""
    sections = warehouse.sections.where(
        is_active_section() & is_known_key("site_sctn_key")
    )
    return _build_name_lookup(sections, ["site_sctn_key"], "parsed_dvic_nm", "station")


def build_creative_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each creative to ``spot_id`` and ``spot_name``."""
    creatives = warehouse.creatives.withColumnRenamed("crtv_id", "spot_id")
    return _build_name_lookup(
        creatives, ["crtv_key", "spot_id"], "crtv_nm", "spot_name"
    )


def build_zip_geo_lookup(warehouse: Warehouse) -> DataFrame:
    """Map each ZIP to every combination of its markets and its active zones' UTC offsets."""
    zones = warehouse.zones.where(
        is_current_version()
        & (F.col("inact_ind") != 1)
        & F.col("utc_offst_num").isNotNull()
    )
    offsets = (
        warehouse.zip_zones.where(is_current_version())
        .join(zones.select("syscode_key", "utc_offst_num").distinct(), "syscode_key")
        .select("zip_key", F.col("utc_offst_num").alias("utc_offset"))
    )
    markets = (
        warehouse.zip_markets.where(is_current_version())
        .join(build_market_lookup(warehouse), "dma_cd_key")
        .select("zip_key", "geography")
    )
    return markets.distinct().join(offsets.distinct(), "zip_key")


def _build_name_lookup(
    df: DataFrame, key_columns: list[str], source_column: str, output_column: str
) -> DataFrame:
    return df.select(
        *key_columns, text_or_unknown(source_column).alias(output_column)
    ).distinct()
