"""Build the client list for a load.

A load starts from customer numbers: those tagged in the CRM (weekly) or those on a supplied list
(on demand). A number resolves to a client when the traffic system and the billing master match on
customer number and region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.functions.members import is_current_version
from airtally.functions.text import contains_ignore_case
from airtally.sources.warehouse import Warehouse

# The CRM's attribution tag and open-ended date sentinel (in both formats), the region name mapping
# for the billing master, and the length of the customer number prefix used in a client id.
ATTRIBUTION_TAG = "#SITEATTRIBUTION"
CRM_OPEN_END_DATES = ("2099-12-31", "2099/12/31")
MASTER_REGION_NAMES = {"STLOUIS": "SAINTLOUIS"}
CLIENT_ID_NUMBER_LENGTH = 10

CUSTOMER_REGION_KEY = ["cust_nbr", "regn_nm"]


def get_account_customer_links(warehouse: Warehouse) -> DataFrame:
    """Return the current mapping from CRM accounts to the customer numbers they advertise under."""
    is_current_account_link = (F.col("current_flg") == "Y") & (
        F.col("trfc_typ") == "Account"
    )
    return warehouse.traffic_ids.where(is_current_account_link).select(
        "acct_id", "trfc_id"
    )


def get_attributed_accounts(warehouse: Warehouse) -> DataFrame:
    """Return active CRM accounts with a non-deleted tagged opportunity, once per customer number and name."""
    tagged_opportunities = warehouse.opportunities.where(
        (F.col("src_del_flg") == 0) & contains_ignore_case("opp_desc", ATTRIBUTION_TAG)
    )
    is_active = F.col("eff_end_dt").isin(*CRM_OPEN_END_DATES) & (F.col("use_flg") == 1)
    account_names = (
        warehouse.accounts.where(is_active).select("acct_id", "acct_nm").distinct()
    )
    accounts = join_summary(
        account_names, tagged_opportunities.select("acct_id").distinct(), ["acct_id"]
    )
    links = get_account_customer_links(warehouse).distinct()
    return join_summary(links, accounts, ["acct_id"]).select(
        "trfc_id", "acct_id", "acct_nm"
    )


def get_tagged_customer_numbers(warehouse: Warehouse) -> DataFrame:
    """Return the customer numbers for the weekly load, once per attributed account."""
    return get_attributed_accounts(warehouse).select(
        F.trim("trfc_id").alias("cust_nbr")
    )


def get_requested_customer_numbers(entries: DataFrame) -> DataFrame:
    """Return the distinct customer numbers for an on-demand load, without normalizing them."""
    return entries.select("cust_nbr").distinct()


def build_client_list(warehouse: Warehouse, numbers: DataFrame) -> DataFrame:
    """Join ``numbers`` to current billing master rows and customers, preserving duplicates."""
    return (
        get_current_master_rows(warehouse)
        .join(numbers, "cust_nbr")
        .join(get_customer_keys(warehouse), CUSTOMER_REGION_KEY)
        .select("cust_key", "client_name", "cust_nbr", "regn_nm", "client_id")
    )


def distinct_clients(warehouse: Warehouse, numbers: DataFrame) -> DataFrame:
    """Return the deduplicated client list, with the original row counts in ``list_rows``.

    Events are joined to this form so that duplicates cannot cause join fan-out.
    """
    return (
        join_summary(
            get_current_master_rows(warehouse),
            numbers.groupBy("cust_nbr").count(),
            ["cust_nbr"],
        )
        .groupBy(*CUSTOMER_REGION_KEY, "client_name", "client_id")
        .agg(F.sum("count").alias("list_rows"))
        .join(get_customer_keys(warehouse), CUSTOMER_REGION_KEY)
        .select("cust_key", "client_name", "client_id", "list_rows")
    )


def weekly_clients(warehouse: Warehouse) -> DataFrame:
    """Return the distinct clients for the weekly load."""
    return distinct_clients(warehouse, get_tagged_customer_numbers(warehouse))


def count_client_rows(clients: DataFrame) -> DataFrame:
    """Return a single row with ``client_rows``, the client list's row count before deduplication."""
    return clients.agg(F.coalesce(F.sum("list_rows"), F.lit(0)).alias("client_rows"))


def get_customer_keys(warehouse: Warehouse) -> DataFrame:
    """Return traffic system customers with number and region normalized to match the billing master."""
    customers = warehouse.customers.replace(MASTER_REGION_NAMES, subset=["regn_nm"])
    return customers.select("cust_key", F.trim("cust_nbr").alias("cust_nbr"), "regn_nm")


def get_current_master_rows(warehouse: Warehouse) -> DataFrame:
    """Return current billing master rows with the client name and id used in the extract."""
    customer_number = F.trim("cust_nbr")
    client_id = F.concat(
        "src_cd", F.lit("-"), F.substring(customer_number, 1, CLIENT_ID_NUMBER_LENGTH)
    )
    return warehouse.customer_master.where(is_current_version()).select(
        customer_number.alias("cust_nbr"),
        F.col("src_regn_nm").alias("regn_nm"),
        F.col("cust_nm").alias("client_name"),
        client_id.alias("client_id"),
    )
