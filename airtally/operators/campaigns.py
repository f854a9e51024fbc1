"""Match streaming-TV campaigns to the orders that pay for them.

The ad server and the traffic system share no join key. A campaign matches an order if its advertiser
references the order's customer and its number or name contains the order's contract number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.containment import join_on_substring
from airtally.config import STANDARD_MATCH, MatchRule
from airtally.functions.times import utc_date
from airtally.operators.advertisers import get_candidate_customer_numbers
from airtally.sources.warehouse import Warehouse

CAMPAIGN_TEXT_COLUMNS = ("cmpgn_nbr", "cmpgn_nm")


def is_booked() -> Column:
    """Return whether a campaign has valid flight dates. Cancelled campaigns end before they start."""
    return utc_date("cmpgn_end_ts") >= utc_date("cmpgn_start_ts")


def filter_booked_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep booked campaigns and add their flight dates as ``strt_dt`` and ``end_dt``."""
    return campaigns.where(is_booked()).withColumns(
        {"strt_dt": utc_date("cmpgn_start_ts"), "end_dt": utc_date("cmpgn_end_ts")}
    )


def get_campaign_candidates(warehouse: Warehouse, rule: MatchRule) -> DataFrame:
    """Return one row per booked campaign and candidate customer number of its advertiser."""
    return (
        filter_booked_campaigns(warehouse.campaigns)
        .join(get_candidate_customer_numbers(warehouse.advertisers, rule), "advtsr_key")
        .select(
            "cust_nbr",
            "cmpgn_key",
            "cmpgn_id",
            *CAMPAIGN_TEXT_COLUMNS,
            "strt_dt",
            "end_dt",
        )
    )


def get_customer_orders(
    warehouse: Warehouse, rule: MatchRule, *order_columns: str
) -> DataFrame:
    """Join customers to their distinct contract numbers and any additional ``order_columns``."""
    customer_number = (
        F.trim("cust_nbr") if rule.trim_customer_number else F.col("cust_nbr")
    )
    customers = warehouse.customers.select(
        "cust_key", "cust_id", "regn_nm", customer_number.alias("cust_nbr")
    )
    orders = warehouse.orders.select("cust_id", "regn_nm", "ctrc_nbr", *order_columns)
    if rule.literal_contracts:
        orders = orders.where(F.col("ctrc_nbr") != "")
    return orders.distinct().join(customers, ["cust_id", "regn_nm"])


def match_campaigns_to_orders(
    warehouse: Warehouse, rule: MatchRule = STANDARD_MATCH
) -> DataFrame:
    """Return one row per matching campaign, customer, order and contract number."""
    return _join_campaigns_to_orders(warehouse, rule, "ord_nbr").select(
        "cmpgn_key",
        "cust_key",
        "ord_nbr",
        "ctrc_nbr",
        "cmpgn_id",
        "cust_id",
        "regn_nm",
        "strt_dt",
        "end_dt",
    )


def campaign_customers(
    warehouse: Warehouse, rule: MatchRule = STANDARD_MATCH
) -> DataFrame:
    """Return distinct campaign-customer pairs.

    Uses the same matching as ``match_campaigns_to_orders`` without expanding contracts to orders.
    """
    return (
        _join_campaigns_to_orders(warehouse, rule)
        .select("cmpgn_key", "cmpgn_id", "cust_key")
        .distinct()
    )


def _join_campaigns_to_orders(
    warehouse: Warehouse, rule: MatchRule, *order_columns: str
) -> DataFrame:
    return join_on_substring(
        get_campaign_candidates(warehouse, rule),
        get_customer_orders(warehouse, rule, *order_columns),
        group="cust_nbr",
        text_columns=CAMPAIGN_TEXT_COLUMNS,
        pattern_column="ctrc_nbr",
        wildcards=not rule.literal_contracts,
    )
