"""Identity resolution checks that group subscribers into households and customers into businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.components import with_linked_group_id
from airtally.algorithms.spreading import join_summary
from airtally.functions.labels import first_matching_label
from airtally.functions.members import has_household, household_or_null, is_known_key
from airtally.operators.clients import (
    get_account_customer_links,
    get_tagged_customer_numbers,
)
from airtally.operators.products import LINEAR, STREAMING_TV
from airtally.sources.warehouse import Warehouse

_SUBSCRIBER_KEY = "sbsc_guid_key"


def find_household_conflicts(households: DataFrame) -> DataFrame:
    """Find subscribers whose household ids differ between the two products, which inflates reach."""
    linear_count = F.col("linear_ids")
    streaming_count = F.col("streaming_ids")
    shared_count = F.col("shared_ids")
    rules = {
        "linear_only": streaming_count == 0,
        "streaming_only": linear_count == 0,
        "disjoint": shared_count == 0,
    }
    return (
        households.where(has_household())
        .groupBy(_SUBSCRIBER_KEY, "bgid")
        .agg(
            F.bool_or(F.col("product") == LINEAR).alias("linear"),
            F.bool_or(F.col("product") == STREAMING_TV).alias("streaming"),
        )
        .groupBy(_SUBSCRIBER_KEY)
        .agg(
            F.count_if("linear").alias("linear_ids"),
            F.count_if("streaming").alias("streaming_ids"),
            F.count_if(F.col("linear") & F.col("streaming")).alias("shared_ids"),
        )
        .where(F.greatest(linear_count, streaming_count) > shared_count)
        .withColumn("conflict", first_matching_label(rules, "partial"))
    )


def build_identity_clusters(crosswalk: DataFrame, xref: DataFrame) -> DataFrame:
    """Cluster subscribers by shared service accounts and current or historical household ids."""
    subscriber_key = F.when(is_known_key(_SUBSCRIBER_KEY), F.col(_SUBSCRIBER_KEY))
    records = (
        xref.unionByName(crosswalk, allowMissingColumns=True)
        .select(
            subscriber_key.alias(_SUBSCRIBER_KEY),
            "sia_id",
            household_or_null().alias("bgid"),
        )
        .distinct()
    )
    linked = with_linked_group_id(records, records.columns)
    clusters = linked.groupBy("group_id").agg(
        F.min(_SUBSCRIBER_KEY).alias("cluster_key"),
        F.count_distinct(_SUBSCRIBER_KEY).alias("subscribers"),
        F.count_distinct("bgid").alias("households"),
    )
    members = linked.select("group_id", _SUBSCRIBER_KEY).dropna().distinct()
    return join_summary(members, clusters, ["group_id"]).drop("group_id")


def build_account_families(warehouse: Warehouse) -> DataFrame:
    """Group customer numbers by shared CRM accounts and flag groups that contain a tagged number."""
    account_links = get_account_customer_links(warehouse).select(
        F.trim("trfc_id").alias("cust_nbr"), "acct_id"
    )
    records = account_links.dropna().where(F.col("cust_nbr") != "").distinct()
    tagged_numbers = (
        get_tagged_customer_numbers(warehouse)
        .distinct()
        .withColumn("tagged", F.lit(True))
    )
    flagged = join_summary(records, tagged_numbers, ["cust_nbr"], "left").fillna(False)
    linked = with_linked_group_id(flagged, records.columns)
    families = linked.groupBy("group_id").agg(
        F.min("cust_nbr").alias("family_nbr"),
        F.count_distinct("cust_nbr").alias("numbers"),
        F.count_distinct("acct_id").alias("accounts"),
        F.bool_or("tagged").alias("family_tagged"),
    )
    members = linked.select("group_id", "cust_nbr", "tagged").distinct()
    return join_summary(members, families, ["group_id"]).select(
        "cust_nbr", "family_nbr", "numbers", "accounts", "tagged", "family_tagged"
    )
