"""Checks on the dimensions that determine an exposure's geography and join fan-out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.members import (
    is_active_section,
    is_current_xref,
    is_current_version,
)
from airtally.operators.ott import filter_valid_impressions
from airtally.operators.products import EXPOSURE_COLUMNS
from airtally.sources.warehouse import Warehouse


def count_current_rows(warehouse: Warehouse) -> DataFrame:
    """Count total and current rows for each dimension member.

    Joins drop the events of a member with no current row and can fan out if it has several.
    """
    master_key = F.concat("src_regn_nm", F.lit(":"), F.trim("cust_nbr"))
    sources = {
        "master": (warehouse.customer_master, master_key, is_current_version()),
        "station": (warehouse.stations, F.col("stn_key"), is_current_version()),
        "zone": (warehouse.zones, F.col("syscode"), is_current_version()),
        "zip_market": (warehouse.zip_markets, F.col("zip_key"), is_current_version()),
        "zip_zone": (warehouse.zip_zones, F.col("zip_key"), is_current_version()),
        "section": (warehouse.sections, F.col("site_sctn_key"), is_active_section()),
        "address": (warehouse.addresses, F.col("sbsc_guid_key"), is_current_version()),
        "xref": (warehouse.xref, F.col("sia_id"), is_current_xref()),
    }
    versions = (
        df.select(F.lit(source), key.cast("string"), is_current).toDF(
            "source", "member", "current"
        )
        for source, (df, key, is_current) in sources.items()
    )
    return (
        reduce(DataFrame.union, versions)
        .where(F.col("member").isNotNull())
        .groupBy("source", "member")
        .agg(F.count("*").alias("row_cnt"), F.count_if("current").alias("current_cnt"))
    )


def compute_fanout_inflation(ott_exposures: DataFrame) -> DataFrame:
    """Measure per-client fan-out of streaming-TV rows caused by ZIPs with several markets or offsets."""
    view_key = [
        name
        for name in EXPOSURE_COLUMNS
        if name not in ("geography", "spot_local_utc_offset")
    ]
    return (
        ott_exposures.groupBy(*view_key)
        .count()
        .groupBy("client_id")
        .agg(
            F.sum("count").alias("row_cnt"),
            F.count("*").alias("views"),
            F.count_if(F.col("count") > 1).alias("multiplied_views"),
            F.max("count").alias("max_rows"),
        )
        .withColumn("inflation", F.col("row_cnt") / F.col("views"))
    )


def compare_as_of_and_current_zip(
    beacons: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compare each impression's ZIP as of its event date with the current ZIP that the load uses.

    Addresses are looked up once per subscriber and day, not once per impression.
    """
    subscriber_day_key = ["sbsc_guid_key", "evnt_utc_dt"]
    impressions = (
        filter_valid_impressions(beacons)
        .select("ad_evnt_key", *subscriber_day_key)
        .dropna()
        .distinct()
    )
    versions = (
        addresses.where(F.col("zip_key").isNotNull())
        .groupBy("sbsc_guid_key", "eff_start_dt", "eff_end_dt")
        .agg(F.max("zip_key").alias("zip_key"))
    )
    version_filters = {
        "zip_then": F.col("evnt_utc_dt").between(
            F.col("eff_start_dt"), F.col("eff_end_dt")
        ),
        "zip_now": is_current_version(),
    }
    version = F.struct("eff_start_dt", "zip_key")
    zips = (
        impressions.select(*subscriber_day_key)
        .distinct()
        .join(versions, "sbsc_guid_key")
        .where(version_filters["zip_then"] | version_filters["zip_now"])
        .groupBy(*subscriber_day_key)
        .agg(
            *(
                F.max(F.when(condition, version))["zip_key"].alias(name)
                for name, condition in version_filters.items()
            )
        )
    )
    return join_summary(impressions, zips, subscriber_day_key, "left").select(
        *impressions.columns,
        *version_filters,
        (F.col("zip_then") != F.col("zip_now")).alias("moved"),
    )
