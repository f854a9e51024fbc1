"""Map subscribers to household IDs, markets and UTC offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.members import (
    is_current_xref,
    is_known_key,
    is_current_version,
    text_or_unknown,
)
from airtally.operators import dimensions
from airtally.operators.products import LINEAR, STREAMING_TV
from airtally.sources.warehouse import Warehouse


def linear_households(warehouse: Warehouse) -> DataFrame:
    """Return distinct subscriber-household pairs for linear TV, joined via the service account."""
    service_accounts = warehouse.crosswalk.where(is_known_key("sbsc_guid_key"))
    households = _get_current_xref(warehouse).select("sia_id", "bgid").distinct()
    return (
        service_accounts.join(households, "sia_id")
        .select("sbsc_guid_key", "bgid")
        .distinct()
    )


def streaming_households(warehouse: Warehouse) -> DataFrame:
    """Return distinct subscriber-household pairs for streaming TV, directly from the xref table."""
    subscriber_xref = _get_current_xref(warehouse).where(is_known_key("sbsc_guid_key"))
    return subscriber_xref.select("sbsc_guid_key", "bgid").distinct()


def get_subscriber_households(warehouse: Warehouse) -> DataFrame:
    """Union the linear and streaming household mappings, labeled by ``product``."""
    linear = linear_households(warehouse).select(F.lit(LINEAR).alias("product"), "*")
    streaming = streaming_households(warehouse).select(
        F.lit(STREAMING_TV).alias("product"), "*"
    )
    return linear.unionByName(streaming)


def get_subscriber_geo(warehouse: Warehouse) -> DataFrame:
    """Return all market and UTC offset combinations for each subscriber's current ZIP code."""
    addresses = warehouse.addresses.where(
        is_current_version() & F.col("sbsc_guid_key").isNotNull()
    )
    return (
        join_summary(addresses, dimensions.build_zip_geo_lookup(warehouse), ["zip_key"])
        .select("sbsc_guid_key", "geography", "utc_offset")
        .distinct()
    )


def _get_current_xref(warehouse: Warehouse) -> DataFrame:
    return warehouse.xref.where(is_current_xref()).withColumn(
        "bgid", text_or_unknown("bgid")
    )
