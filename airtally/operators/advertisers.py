"""Match streaming-TV advertisers to customers. The only link is a customer number in free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.config import STANDARD_MATCH, MatchRule
from airtally.functions.text import ampersand_piece, last_piece

_TOKEN_COLUMNS = ("cust_nbr_eid", "cust_nbr_anm")


def extract_advertiser_tokens(
    advertisers: DataFrame, rule: MatchRule = STANDARD_MATCH
) -> DataFrame:
    """Deduplicate advertisers and parse candidate customer numbers from the external id and name."""
    return _with_tokens(advertisers.distinct(), rule)


def get_candidate_customer_numbers(
    advertisers: DataFrame, rule: MatchRule = STANDARD_MATCH
) -> DataFrame:
    """Return one row per ``advtsr_key`` and candidate ``cust_nbr``.

    This turns "either token equals the customer's number" into an equi-join.
    """
    return (
        _with_tokens(advertisers, rule)
        .select("advtsr_key", F.explode(F.array(*_TOKEN_COLUMNS)).alias("cust_nbr"))
        .dropna()
        .distinct()
    )


def match_advertisers_to_customers(
    advertisers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``cust_nbr``, the first of each advertiser's two tokens that matches a customer number."""
    customer_numbers = customers.select(F.trim("cust_nbr").alias("number")).distinct()
    resolved = (
        _with_tokens(advertisers, STANDARD_MATCH).drop("advtsr_xtrn_id").distinct()
    )
    columns = resolved.columns
    for token in _TOKEN_COLUMNS:
        token_lookup = customer_numbers.select("number", "number").toDF(
            token, f"known_{token}"
        )
        resolved = join_summary(resolved, token_lookup, [token], "left")
    first_match = F.coalesce(*(f"known_{token}" for token in _TOKEN_COLUMNS))
    return resolved.select(*columns, first_match.alias("cust_nbr"))


def _with_tokens(advertisers: DataFrame, rule: MatchRule) -> DataFrame:
    extract_name_token = last_piece if rule.name_token_like_id else ampersand_piece
    return advertisers.withColumns(
        {
            "cust_nbr_eid": last_piece("advtsr_xtrn_id"),
            "cust_nbr_anm": extract_name_token("advtsr_nm"),
        }
    )
