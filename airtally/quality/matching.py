"""Checks on matching between advertisers, campaigns and customers, with suggested fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.near_text import join_on_edit_distance
from airtally.algorithms.spreading import join_summary
from airtally.config import REPAIRED_MATCH, STANDARD_MATCH, MatchRule
from airtally.functions.labels import first_matching_label
from airtally.functions.text import normalize_name
from airtally.operators.advertisers import (
    match_advertisers_to_customers,
    get_candidate_customer_numbers,
)
from airtally.operators.campaigns import campaign_customers, is_booked
from airtally.operators.ott import filter_valid_impressions
from airtally.sources.warehouse import Warehouse


def classify_campaign_matches(warehouse: Warehouse) -> DataFrame:
    """Return each campaign's match status, matched customer count and impression count."""
    customer_numbers = warehouse.customers.select("cust_nbr").distinct()
    matched_advertisers = join_summary(
        get_candidate_customer_numbers(warehouse.advertisers),
        customer_numbers,
        ["cust_nbr"],
    )
    advertisers = (
        warehouse.advertisers.select("advtsr_key", F.lit(False).alias("has_customer"))
        .union(matched_advertisers.select("advtsr_key", F.lit(True)))
        .groupBy("advtsr_key")
        .agg(F.bool_or("has_customer").alias("has_customer"))
    )
    customer_counts = (
        campaign_customers(warehouse)
        .groupBy("cmpgn_key")
        .agg(F.count("*").alias("customers"))
    )
    impression_counts = (
        filter_valid_impressions(warehouse.beacons)
        .groupBy("cmpgn_key")
        .agg(F.count_distinct("ad_evnt_key").alias("impressions"))
    )
    rules = {
        "no_advertiser": F.col("has_customer").isNull(),
        "bad_dates": ~is_booked().eqNullSafe(True),
        "no_customer": ~F.col("has_customer"),
        "no_contract": F.col("customers") == 0,
        "ambiguous": F.col("customers") > 1,
    }
    return (
        join_summary(warehouse.campaigns, advertisers, ["advtsr_key"], "left")
        .join(customer_counts, "cmpgn_key", "left")
        .join(impression_counts, "cmpgn_key", "left")
        .fillna(0, ["customers", "impressions"])
        .select(
            "cmpgn_key",
            first_matching_label(rules, "matched").alias("status"),
            "customers",
            "impressions",
        )
    )


def compare_matching_rules(
    warehouse: Warehouse, proposed_rule: MatchRule = REPAIRED_MATCH
) -> DataFrame:
    """Return the campaign-customer links that switching to ``proposed_rule`` would gain, lose or keep."""
    current_links = campaign_customers(warehouse, STANDARD_MATCH).withColumn(
        "proposed", F.lit(False)
    )
    proposed_links = campaign_customers(warehouse, proposed_rule).withColumn(
        "proposed", F.lit(True)
    )
    change = first_matching_label(
        {"gained": F.bool_and("proposed"), "lost": ~F.bool_or("proposed")}, "same"
    )
    return (
        current_links.union(proposed_links)
        .groupBy("cmpgn_key", "cust_key")
        .agg(change.alias("change"))
    )


def suggest_customers_by_name(
    advertisers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fuzzy-match advertisers with no known customer number to customer names within edit distance 2.

    Names are normalized to letters only. The closest match is chosen, with ties broken by lowest key.
    """
    unmatched = (
        match_advertisers_to_customers(advertisers, customers)
        .where(F.col("cust_nbr").isNull())
        .select("advtsr_key", "advtsr_nm")
        .dropna()
        .distinct()
        .withColumn("letters", normalize_name("advtsr_nm"))
    )
    customer_names = (
        customers.groupBy(normalize_name("cust_nm").alias("customer_letters"))
        .agg(F.min("cust_key").alias("cust_key"))
        .where(F.col("customer_letters") != "")
    )
    advertiser_names = (
        unmatched.select("letters").where(F.col("letters") != "").distinct()
    )
    best_matches = (
        join_on_edit_distance(
            advertiser_names,
            customer_names,
            "letters",
            "customer_letters",
            max_distance=2,
        )
        .groupBy("letters")
        .agg(F.min(F.struct("distance", "cust_key")).alias("best"))
    )
    return join_summary(unmatched, best_matches, ["letters"], "left").select(
        "advtsr_key", "advtsr_nm", "best.cust_key", "best.distance"
    )
